"""Tagging: one projection equals per-topic filters; refresh merging and idempotence."""

import pytest

from lexitag.operators.search import rule_column
from lexitag.operators.topics import checked_active_topics, merge_sentence_history, tag_topics
from lexitag.plans import tagging as P
from lexitag.sources.tables import read_table
from tests.oracle import assert_same


def test_active_topics_sql(spark, sf001):
    assert_same(P.active_topics(spark, sf001), sf001, P.ACTIVE_TOPICS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_history_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(P.merge_sentence_history(spark, d), d, P.MERGE_SENTENCE_HISTORY_SQL)


def test_tags_equal_single_topic_filters(spark, sf001):
    catalog = read_table(spark, sf001, "topic_rulesets")
    q = read_table(spark, sf001, "query_embeddings")
    topics, vectors = checked_active_topics(catalog, q)
    tagged = {(r["source"], r["source_id"], r["sentence_pos"]): list(r["topics"])
              for r in P.tag_topics(spark, sf001).collect()}
    batch = read_table(spark, sf001, "sentence_batch")
    for name, tree in topics:
        selected = {(r[0], r[1], r[2]) for r in
                    batch.where(rule_column(tree, q)).select("source", "source_id", "sentence_pos").collect()}
        assert selected == {k for k, v in tagged.items() if name in v}, name
    assert all(v == sorted(set(v)) for v in tagged.values())


def test_no_topics_gives_empty_arrays(spark, sf001):
    batch = read_table(spark, sf001, "sentence_batch").limit(5)
    out = tag_topics(batch, [], {}).select("topics").collect()
    assert all(r["topics"] == [] for r in out)


def test_edited_document_replaces_old_sentences(spark):
    # note sentences made up for the test
    schema = "source string, source_id string, sentence_pos int, sentence_text string"
    history = spark.createDataFrame([("MENTOR", "n1", i, f"old {i}") for i in range(3)] +
                                    [("MENTOR", "n2", 0, "kept")], schema)
    batch = spark.createDataFrame([("MENTOR", "n1", i, f"new {i}") for i in range(2)] * 2, schema)
    out = sorted(tuple(r[:4]) for r in merge_sentence_history(history, batch).collect())
    assert out == [("MENTOR", "n1", 0, "new 0"), ("MENTOR", "n1", 1, "new 1"), ("MENTOR", "n2", 0, "kept")]


def test_refresh_is_idempotent(spark, sf001, tmp_path):
    first = P.refresh_topic_tags(spark, sf001, target=str(tmp_path / "t1"))
    # Rerun on its own output as the history, with an empty batch.
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("topic_rulesets", "query_embeddings"):
        read_table(spark, sf001, name).write.parquet(str(folder / f"{name}.parquet"))
    first.write.parquet(str(folder / "sentence_history.parquet"))
    read_table(spark, sf001, "sentence_batch").limit(0).write.parquet(str(folder / "sentence_batch.parquet"))
    second = P.refresh_topic_tags(spark, str(folder), target=str(tmp_path / "t2"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_tagging_is_one_scan_with_one_python_step(spark, sf001):
    plan = P.tag_topics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") <= 1
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_topic_reports_match_python(spark, sf001):
    rows = P.refreshed_rows(spark, sf001).collect()
    names = [r["name"] for r in P.active_topics(spark, sf001).collect()]
    counts = {r["name"]: r for r in P.topic_document_counts(spark, sf001).collect()}
    for name in names:
        hit = [r for r in rows if name in r["topics"]]
        assert counts[name]["sentences"] == len(hit)
        assert counts[name]["documents"] == len({(r["source"], r["source_id"]) for r in hit})
        assert counts[name]["persons"] == len({r["person_id"] for r in hit if r["person_id"] is not None})
    approx = {r["name"]: r["persons_estimate"] for r in P.approx_topic_person_counts(spark, sf001).collect()}
    for name in names:
        exact = counts[name]["persons"]
        assert abs(approx[name] - exact) <= 0.05 * exact
    mix = P.sentiment_mix_per_topic(spark, sf001).collect()
    assert len(mix) == 5 * len(names)
    per_person = P.topic_hits_per_person(spark, sf001).collect()
    expected = {}
    for r in rows:
        if r["person_id"] is None:
            continue
        for name in set(r["topics"]):
            docs, first = expected.get((r["person_id"], name), (set(), r["createdatetime"]))
            docs.add((r["source"], r["source_id"]))
            expected[(r["person_id"], name)] = (docs, min(first, r["createdatetime"]))
    got = {(r["person_id"], r["name"]): (r["documents"], r["first_seen"]) for r in per_person}
    assert got == {k: (len(v[0]), v[1]) for k, v in expected.items()}


def test_added_reports(spark, sf001):
    assert_same(P.intent_mix_by_day(spark, sf001), sf001, P.INTENT_MIX_BY_DAY_SQL)
    rows = P.refreshed_rows(spark, sf001).collect()
    mix = {(r["name"], r["source"]): r["sentences"] for r in P.topic_source_mix(spark, sf001).collect()}
    for (name, source), n in mix.items():
        assert n == sum(1 for r in rows if name in r["topics"] and r["source"] == source)


def test_unchanged_catalog_reuses_history_tags(spark, sf001, tmp_path):
    from lexitag.plans.tagging import run_refresh, read_fingerprint
    catalog = read_table(spark, sf001, "topic_rulesets")
    q = read_table(spark, sf001, "query_embeddings")
    batch = read_table(spark, sf001, "sentence_batch")
    first, second = str(tmp_path / "v1"), str(tmp_path / "v2")
    fp = run_refresh(spark, f"{sf001}/sentence_history.parquet", batch, catalog, q, first)
    assert read_fingerprint(spark, first) == fp
    # The next day's batch under the same catalog: history tags are reused, result equals a full re-tag.
    next_batch = batch.limit(40)
    run_refresh(spark, first, next_batch, catalog, q, second)
    full = str(tmp_path / "full")
    spark.read.parquet(first).drop("topics").write.parquet(str(tmp_path / "untagged"))
    run_refresh(spark, str(tmp_path / "untagged"), next_batch, catalog, q, full)
    a, b = spark.read.parquet(second), spark.read.parquet(full)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Rows that another job appends without tags end the reuse.
    assert P.tags_are_current(spark, first, fp) and not P.tags_are_current(spark, first, "other")
    spark.read.parquet(first).limit(3).write.mode("append").parquet(first)
    assert not P.tags_are_current(spark, first, fp)


def test_reports_read_a_tagged_table(spark, sf001, tmp_path):
    target = str(tmp_path / "tagged")
    P.refresh_topic_tags(spark, sf001, target=target, table_name=None)
    for report in (P.topic_document_counts, P.topic_daily_counts, P.topic_hits_per_person, P.sentiment_mix_per_topic,
                   P.topic_source_mix):
        read = report(spark, sf001, tagged=target)
        assert "ArrowEvalPython" not in read._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, read.collect())) == sorted(map(str, report(spark, sf001).collect()))


def test_validation_reports_and_refuses(spark, sf001):
    from lexitag.operators.rules import RuleError
    report = {r["name"]: r for r in P.validate_topic_rulesets(spark, sf001).collect()}
    assert report["ZUNIPAIMEI"]["is_valid"] is False
    assert sum(1 for r in report.values() if not r["is_valid"]) == 1
    bad = spark.createDataFrame(
        [("1", "o", "BROKEN_TOPIC", None, '{"condition": "AND", "not": false, "rules": []}', "1.0", True)],
        read_table(spark, sf001, "topic_rulesets").schema)
    with pytest.raises(RuleError):
        checked_active_topics(bad, read_table(spark, sf001, "query_embeddings"))
