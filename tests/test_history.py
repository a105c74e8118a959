"""Answered requests, sentences to label, themes and erasing a person."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from lexitag.operators import replies, themes, training
from lexitag.plans import history as H
from lexitag.plans import training as TR
from lexitag.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replies_and_sentences_to_label_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(H.email_request_replies(spark, d), d, H.EMAIL_REQUEST_REPLIES_SQL)
    assert_same(TR.sentences_to_label(spark, d), d, TR.SENTENCES_TO_LABEL_SQL)


def test_replies_equal_a_search_by_hand(spark):
    draw = random.Random(3)
    time = lambda: draw.choice([None] + [dt.datetime(2023, 1, d, h) for d in (1, 2, 3, 9) for h in (0, 5, 23)] * 3)
    asked = [(i, draw.choice([None, 1, 1, 1, 2, 3]), time()) for i in range(150)]
    sent = [(draw.choice([None, 1, 2]), f"r{draw.randrange(10**4)}", time()) for _ in range(25)]
    got = replies.next_replies(spark.createDataFrame(asked, "id int, person_id long, asked_at timestamp_ntz"),
                               spark.createDataFrame(sent, "person_id long, reply_id string, replied_at timestamp_ntz")).collect()
    want = {}
    for i, person, at in asked:
        later = [(t, r) for p, r, t in sent if None not in (person, at, t) and p == person and t > at]
        want[i] = min(later, default=(None, None))
    assert len(got) == len(asked) and {r.id: (r.replied_at, r.reply_id) for r in got} == want


def test_each_text_is_offered_once_and_not_after_labelling(spark):
    rows = [("MENTOR", str(i), 0, f"text {i % 30}", "request" if i % 3 else "statement", i % 7 / 7) for i in range(90)]
    rows += [("MENTOR", "x", 0, "no score", "request", None), ("MENTOR", "y", 0, "odd score", "request", float("nan"))]
    df = spark.createDataFrame(rows, "source string, source_id string, sentence_pos int, sentence_text string, intent_type string, intent_score float")
    labelled = spark.createDataFrame([("text 1", "request"), ("text 2", None)], "sentence_text string, intent_type string")
    seen = ["text 1"]
    while found := training.sentences_to_label(df, labelled, 4).collect():
        texts = [r.sentence_text for r in found]
        assert len(set(texts)) == len(texts) and not set(texts) & set(seen)
        seen += texts
        labelled = spark.createDataFrame([(t, "request") for t in seen], "sentence_text string, intent_type string")
    assert sorted(seen) == sorted(f"text {i}" for i in range(30))


def _check_themes(rows, vectors, k):
    """``rows`` has (key, theme, similarity), ``vectors`` the stored vector of each key."""
    keys = [key for key, v in vectors.items() if v is not None and any(v)]
    got = {key: (theme, similarity) for key, theme, similarity in rows}
    assert len(rows) == len(got) and set(got) == set(keys)
    units = np.array([vectors[key] for key in keys], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    theme = np.array([got[key][0] for key in keys])
    assert set(theme) == set(range(1, k + 1))
    centres = np.array([units[theme == t].sum(axis=0) for t in range(1, k + 1)])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    scores = units @ centres.T
    own = scores[np.arange(len(keys)), theme - 1]
    assert np.abs(own - [got[key][1] for key in keys]).max() < 1e-9
    assert (scores.max(axis=1) <= own + 1e-6).mean() >= 0.95


def test_themes_of_history(spark, sf001):
    rows = H.sentence_themes(spark, sf001).collect()
    stored = read_table(spark, sf001, "sentence_history").select("source", "source_id", "sentence_pos", "embedding").collect()
    _check_themes([(tuple(r)[:3], r.theme, r.similarity) for r in rows], {tuple(r)[:3]: r.embedding for r in stored}, 20)


def test_fewer_vectors_than_themes(spark):
    vectors = {0: [1.0, 0.0], 1: [5.0, 0.0], 2: [0.0, 2.0], 3: [0.0, 0.0], 4: None, 5: [0.0, 2.0], 6: [-1.0, 0.0]}
    df = spark.createDataFrame(list(vectors.items()), "id int, v array<float>")
    rows = themes.with_themes(df, "v", 20).collect()
    _check_themes([(r.id, r.theme, r.similarity) for r in rows], vectors, 3)
    assert themes.with_themes(df.where("id in (3, 4)"), "v", 20).collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_erased_person_is_gone(spark, request, tmp_path, folder):
    d = request.getfixturevalue(folder)
    assert_same(H.erase_person(spark, d, target=str(tmp_path / "sql")), d, H.ERASE_PERSON_SQL)
    person = read_table(spark, d, "sentence_history").where("person_id is not null").groupBy("person_id").count().orderBy("count").tail(1)[0][0]
    report = H.erase_person(spark, d, person, str(tmp_path / "without")).collect()
    assert report
    gone = {(r.source, r.source_id) for r in report}
    for name in H.SENTENCE_TABLES:
        kept = read_table(spark, str(tmp_path / "without"), name)
        assert not gone & {tuple(r) for r in kept.select("source", "source_id").collect()}
        assert kept.count() + sum(r.erased_rows for r in report if r.table_name == name) == read_table(spark, d, name).count()
    served = spark.read.parquet(str(tmp_path / "without" / "serving_copy.parquet"))
    assert served.count() and not gone & {tuple(r) for r in served.select("source", "source_id").collect()}
    assert H.erase_person(spark, str(tmp_path / "without"), person, str(tmp_path / "again")).count() == 0
