"""URL lists, quality, toxicity, nearest neighbours and piece encoding, against brute force or held-out labels."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from lexitag.llm import neighbours, pieces, quality, toxicity, url_filter

DAY = dt.datetime(2023, 1, 1)


def test_lists_apply_as_of_the_fetch_time(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    log = spark.createDataFrame([
        ("spam", "Bad.example.org", False, True, day(10)), ("spam", "bad.example.org", False, False, day(20)),
        ("spam", "bad.example.org", False, True, day(30)), ("spam", "bad.example.org", False, True, day(30)),
        ("safe", "bad.example.org/good", True, True, day(0)), ("zeta", "bad.example.org", False, True, day(10)),
        (None, "other.org", None, True, day(0)), ("spam", None, False, True, day(0)), ("spam", "x.org", False, None, day(0)),
    ], "list_name string, pattern string, allows boolean, listed boolean, changed_at timestamp")
    rows = [(1, "http://www.bad.example.org:80/x?q=1#f", day(9)), (2, "http://www.bad.example.org/x", day(10)),
            (3, "HTTPS://bad.example.org./x", day(25)), (4, "bad.example.org", day(40)),
            (5, "https://bad.example.org/good/page", day(40)), (6, "https://bad.example.org/goods", day(40)),
            (7, "https://notbad.example.org", day(40)), (8, None, day(40)), (9, "http://bad.example.org", None),
            (10, "https://u@other.org//a", day(1)), (10, "https://u@other.org//a", day(1)), (11, "", day(1))]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, fetched_at timestamp, Blocked string")
    got = url_filter.judge_captures(pages, log).collect()
    assert len(got) == len(rows)
    assert {r.page_id for r in got if r.blocked} == {2, 3, 4, 6, 10}
    by = {r.page_id: r for r in got}
    assert by[2].matched_list == "spam" and by[3].matched_list == "zeta" and by[5].matched_pattern == "bad.example.org/good"
    assert url_filter.judge_captures(pages, log.limit(0)).where("blocked").count() == 0
    assert url_filter.judge_captures(pages.limit(0), log).count() == 0


def _kneser_ney(texts: list[str]):
    """A plain dictionary version of the same model."""
    n = quality.ORDER
    counts = {n: Counter(p[i:i + n] for t in texts for p in [quality.START * (n - 1) + t] for i in range(len(t)))}
    return counts


def test_probabilities_sum_to_one_and_match_counts(spark):
    """For a context, the probabilities of all letters add up to one, less what is kept for unseen letters."""
    r = random.Random(3)
    texts = ["".join(r.choice("aab bc") for _ in range(300)) for _ in range(20)]
    frame = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    counts = quality.count_runs(frame)
    assert {x.run: x.n for x in counts.collect()} == dict(_kneser_ney(texts)[quality.ORDER])
    letters = "abc \x02"
    asked = [c + x for c in ("aaba", "\x02\x02\x02\x02", "cccc") for x in letters]
    got = {x.run: math.exp(x.logp) for x in quality.log_probabilities(
        counts, spark.createDataFrame([(a,) for a in asked], "run string")).collect()}
    for context in ("aaba", "\x02\x02\x02\x02", "cccc"):
        total = sum(got[context + x] for x in letters)
        assert 0.9 < total < 1.0001
    assert got["aabaa"] > got["aabac"]


def test_quality_keeps_clean_documents(spark, sf001):
    got = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rate = {r.quality: r.kept for r in got.join(labels, "doc_id").groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert got.count() == 1000 and rate[1] > 0.97 and rate[0] < 0.2


def test_quality_keeps_good_documents_it_has_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where("quality = 1").withColumn("seen", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    new = quality.judge_quality(docs, good.where("seen")).join(good.where("not seen"), "doc_id")
    assert new.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.9


@pytest.mark.parametrize("shared", [10**6, 0])
def test_quality_on_odd_rows(spark, monkeypatch, shared):
    monkeypatch.setattr(quality, "SHARED_RUNS", shared)
    docs = spark.createDataFrame([(1, "en", "good words here"), (2, None, "good words"), (3, "en", None), (4, "fr", ""),
                                  (None, "en", "###"), (1, "en", "good words here")], "doc_id long, lang string, text string")
    got = quality.judge_quality(docs, docs.where("doc_id = 1")).collect()
    kept = defaultdict(list)
    for row in got:
        kept[row.doc_id].append(row.kept)
    assert len(got) == 6 and kept[1] == [True, True] and kept[3] == kept[4] == kept[None] == [False]
    assert quality.judge_quality(docs, docs.limit(0)).where("kept").count() == 4
    assert quality.judge_quality(docs.limit(0), docs).count() == 0


def test_shared_and_joined_answers_give_the_same_perplexities(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 200")
    monkeypatch.setattr(quality, "BLOCK_BYTES", 50_000)
    found = []
    for shared in (10**6, 0):
        monkeypatch.setattr(quality, "SHARED_RUNS", shared)
        found.append({r.doc_id: (r.perplexity, r.unseen) for r in quality.perplexities(docs, docs.where("doc_id % 3 = 0")).collect()})
    assert len(found[0]) == docs.count() and found[0].keys() == found[1].keys()
    assert all(found[1][i] == pytest.approx(found[0][i]) for i in found[0])


def test_only_likely_texts_meet_the_list_of_trusted_documents(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("id * 977 as doc_id", "'en' as lang", "'text' as text")
    docs = docs.union(docs.where("doc_id = 977")).union(spark.createDataFrame([(None, "en", "text")], "doc_id long, lang string, text string"))
    ids = docs.where("doc_id % 5 = 0").select("doc_id").distinct()
    got = quality.likely_listed(docs, ids)
    listed = docs.join(ids, "doc_id", "left_semi")
    assert listed.exceptAll(got).count() == 0 and got.exceptAll(docs).count() == 0
    assert got.count() - listed.count() < 0.1 * docs.count()
    assert quality.likely_listed(docs, ids.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, data_root):
    path = str(data_root / "sf0.1")
    got = toxicity.document_toxicity(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    rows = Counter((r.toxic, r.predicted) for r in got.where("held_out").collect())
    assert rows[1, 1] / (rows[1, 1] + rows[1, 0]) > 0.9 and rows[1, 1] / (rows[1, 1] + rows[0, 1]) > 0.9


def test_lexicon_matching():
    own = toxicity.Lexicon({"idiot": 2.0, "clown": 1.0, "scum*": 3.0}, exceptions=["clown fish"])
    # disguised insults made up for this test
    for text in ("an idiot.", "1D10T", "іdіоt", "id\u00adiot", "sCum", "$cumbag", "c1own"):
        assert own.density(text) > 0, text
    for text in ("idiotic", "viscum", "a clown fish", "", None, "10107 $5 a@b"):
        assert own.density(text) == 0, text
    assert own.density("idiot " + "word " * 500) < own.density("idiot word")
    assert toxicity.Lexicon({}).score("anything") < 0.3


def test_toxicity_on_odd_rows(spark):
    rows = [("you idiot", 1), ("nice day", 0), (None, 0), ("", None), ("nice idiot", 1)] * 8
    labelled = spark.createDataFrame([(i, t, y, "clash") for i, (t, y) in enumerate(rows)],
                                     "doc_id long, text string, toxic int, SCORE string")
    lexicon = toxicity.learn_lexicon(labelled)
    got = toxicity.score_toxicity(labelled, lexicon).collect()
    assert len(got) == 40 and all((r.score >= 0.3) == ("idiot" in (r.text or "")) for r in got)
    assert toxicity.learn_lexicon(labelled.limit(0)).weights == {}
    assert toxicity.score_toxicity(labelled.limit(0), lexicon).count() == 0


def test_exact_tree_equals_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(1500, 8)) * r.uniform(0.1, 3, size=(1500, 1))
    vectors[500:900] = vectors[499]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [1.0] * 7 + [float("nan")]), (9004, [1.0] * 7 + [None]), (9005, [1.0]),
           (9006, [float("inf")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for row in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, k=7).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    assert set(got) == set(range(0, 1500, 50))
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        want = sorted((i for i in range(1500) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert [f[0] for f in found] == want
        assert [f[1] for f in found] == pytest.approx(scores[want])
    assert len(neighbours.nearest_neighbours(df.limit(4), F.col("vec_id") == 0).collect()) == 3
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_relaxed_search_finds_most(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    exact, relaxed = ({(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, relax=f).collect()}
                      for f in (1.0, 2.0))
    assert len(exact & relaxed) >= 0.95 * len(exact)


def test_one_long_vector_hides_no_neighbours(spark, data_root, tmp_path):
    df = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    longer = F.when(F.col("vec_id") == 7, F.transform("embedding", lambda x: x * 3)).otherwise(F.col("embedding"))
    df.withColumn("embedding", longer.cast("array<float>")).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = spark.read.parquet(str(tmp_path / "embeddings.parquet")).orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    got = defaultdict(list)
    for row in neighbours.embedding_neighbours(spark, str(tmp_path)).collect():
        got[row.query_id].append(row.score)
    assert set(got) == set(ids[ids % 20 == 0].tolist())
    for query, scores in got.items():
        want = np.sort((vectors[ids != query] @ vectors[ids == query][0]))[::-1][:20]
        assert sorted(scores, reverse=True) == pytest.approx(want)


def test_pieces_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", " a", "a  b   c ", " " * 40, "tabs\tand\n\nlines", "日本語 𓀀 é", "<s> <0x0A>", "a" * 5000, "the the the"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, PIECE_IDS string")
    rows = pieces.encode_pieces(df, path)
    got = pieces.decode_pieces(rows, path).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        assert row.piece_ids == own.encode(row.text or "") and row.decoded == (row.text or "")
    assert pieces.encode_pieces(df.limit(0), path).count() == 0


def test_pipeline_keeps_columns_and_ends_in_pieces(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, name)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert corpus_pipeline.run(spark, sf001).where("restored").count() == counts[4]
