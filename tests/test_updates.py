"""Whole updates: enriched backfill, nightly run, history enrichment, rule texts and what conditions select."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from lexitag.operators import topics as T
from lexitag.operators.rules import leaves_of, parse_tree
from lexitag.operators.search import rule_column
from lexitag.plans import ingestion, tagging, updates
from lexitag.plans.training import fit_intent_model
from lexitag.sources.tables import read_table

KEY = ["source", "source_id", "sentence_pos"]


def _sorted(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def model_path(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "intent")
    fit_intent_model(spark, sf0001, model_path=path)
    return path


def test_condition_hits_equal_single_filters(spark, sf0001):
    history, catalog, vectors = (read_table(spark, sf0001, n) for n in ("sentence_history", "topic_rulesets", "query_embeddings"))
    got = {(r.topic_id, r.path): r for r in tagging.topic_condition_hits(spark, sf0001).collect()}
    valid = {r.name for r in tagging.validate_topic_rulesets(spark, sf0001).where("is_valid").collect()}
    seen = 0
    for row in [r for r in catalog.collect() if r.name in valid]:
        tree = parse_tree(row.expression)
        whole = history.where(rule_column(tree, vectors)).count()
        for path, leaf in leaves_of(tree):
            hit = got[row.id, ".".join(map(str, path))]
            assert (hit.name, hit.condition, hit.topic_rows) == (row.name, leaf["id"], whole)
            if seen % 4 == 0:
                assert hit.condition_rows == history.where(rule_column(
                    {"condition": "AND", "not": False, "rules": [leaf]}, vectors)).count()
            seen += 1
    assert seen == len(got) > 50
    assert T.condition_hits(history, catalog.limit(0), vectors).count() == 0


def test_new_hits_follow_from_tags(spark, sf0001):
    got = tagging.new_topic_hits(spark, sf0001).collect()
    catalog, vectors = T.checked_active_topics(read_table(spark, sf0001, "topic_rulesets"), read_table(spark, sf0001, "query_embeddings"))
    history, batch = read_table(spark, sf0001, "sentence_history"), read_table(spark, sf0001, "sentence_batch")

    def raised(df):
        first = {}
        for r in T.tag_topics(df, catalog, vectors).select(*KEY, "topics").collect():
            for name in r.topics:
                key = (name, r.source, r.source_id)
                first[key] = min(first.get(key, r.sentence_pos), r.sentence_pos)
        return first

    old, new = raised(history.drop("topics")), raised(batch)
    assert {(r.name, r.source, r.source_id): r.sentence_pos for r in got} == {k: v for k, v in new.items() if k not in old}
    assert got and T.new_hits(batch, batch, catalog, vectors).count() == 0
    assert T.new_hits(history.limit(0), batch, catalog, vectors).count() == len(new)


def test_enriched_backfill_keeps_to_one_model(spark, sf0001, model_path, tmp_path):
    target = str(tmp_path / "backfill")
    period = ("2023-01-01", "2023-03-31")
    part = updates.backfill_enriched(spark, sf0001, *period, 3, target, model_path, max_ranges=1).count()
    rows = updates.backfill_enriched(spark, sf0001, *period, 3, target, model_path)
    plain = ingestion.backfill_ingest(spark, sf0001, *period, 3)
    assert 0 < part < rows.count() and _sorted(rows.select(*plain.columns)) == _sorted(plain)
    assert rows.where(F.size("agent") != 0).count() == 0
    labels = rows.groupBy("sentence_text").agg(F.count_distinct("sentiment", "intent_type", "intent_score").alias("n"))
    assert labels.where("n > 1").count() == 0
    done = lambda version: ingestion._completed_ranges(spark, f"{target}_ranges", *period, 3, version)
    assert done(model_path) == {1, 2, 3} and done("another") == set()


def test_nightly_update(spark, sf0001, model_path):
    day = spark.read.parquet(f"{sf0001}/mentor_notes.parquet").where("note_type = 'Phone Call'").agg(F.min("created_at")).first()[0].date()
    first = updates.daily_topic_update(spark, sf0001, day, model_path=model_path)
    new = ingestion.daily_ingest(spark, sf0001, day).distinct()
    assert new.count() > 0 and first.join(new, KEY, "left_semi").select(*new.columns).exceptAll(new).count() == 0
    kept = read_table(spark, sf0001, "sentence_history").join(new, ["source", "source_id"], "left_anti")
    assert first.count() == new.count() + kept.count()
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    again = updates.daily_topic_update(spark, sf0001, day, history_path=path, model_path=model_path)
    assert _sorted(again) == _sorted(first)
