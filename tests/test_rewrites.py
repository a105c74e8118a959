"""Every rewrite leaves exactly the new rows, and no catalog or class size changes a result."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexitag.operators import rules, topics, training
from lexitag.plans import ingestion, tagging
from lexitag.sources import sinks


def test_smaller_second_export_replaces_all(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/sentence_history.parquet")
    target = str(tmp_path / "serving")
    sinks.export_serving_copy(rows, target, by_month=True)
    few = rows.where("createdatetime < '2022-08-01'")
    assert 0 < few.count() < rows.count()
    sinks.export_serving_copy(few, target, by_month=True)
    assert spark.read.parquet(target).count() == few.count()


def test_empty_rerun_empties_one_partition(spark, tmp_path):
    target = str(tmp_path / "days")
    for day in ("2023-01-01", "2023-01-02"):
        sinks.write_partition(spark.range(3), target, "day", day)
    sinks.write_partition(spark.range(0), target, "day", "2023-01-01")
    assert {str(r.day) for r in spark.read.parquet(target).collect()} == {"2023-01-02"}


def test_backfill_of_other_period_and_back(spark, sf0001, tmp_path):
    target = str(tmp_path / "backfill")
    first = ("2023-01-01", "2023-02-28")
    want = sorted(map(str, ingestion.backfill_ingest(spark, sf0001, *first, n=2).collect()))
    for period in (first, ("2023-03-01", "2023-04-30"), first, first):
        assert ingestion.run_backfill(spark, sf0001, target, *period, n=2) == [1, 2]
    assert want and sorted(map(str, ingestion.read_sentences(spark, target).collect())) == want


def test_refresh_registers_its_table(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS rewrites")
    for _ in range(2):
        rows = tagging.refresh_topic_tags(spark, sf0001, table_name="rewrites.tagged")
        assert spark.table("rewrites.tagged").count() == rows.count()
        assert set(spark.table("rewrites.tagged").inputFiles()) == set(rows.inputFiles())
    spark.sql("DROP TABLE rewrites.tagged")
    spark.sql("DROP DATABASE rewrites")


def test_large_catalogs_are_tagged(spark, monkeypatch):
    monkeypatch.setattr(topics, "TOPIC_BLOCK", 7)
    rule = lambda word: {"condition": "AND", "not": False, "rules": [{"id": "Regex", "operator": "match", "value": word}]}
    names = ["TOPIC_" + "".join(chr(65 + int(d)) for d in f"{i:04}") for i in range(40)]
    catalog = [(n, rule("yes" if i % 3 else "no")) for i, n in enumerate(names)]
    df = spark.createDataFrame([("yes",), ("none",)], "sentence_text string")
    got = {r.sentence_text: r.topics for r in topics.tag_topics(df, catalog).collect()}
    assert got == {"yes": sorted(n for i, n in enumerate(names) if i % 3), "none": sorted(names[::3])}
    listed = spark.createDataFrame([(f"N{i}", "{}", True) for i in range(5001)], "name string, expression string, is_active boolean")
    assert len(topics.collect_topics(listed)) == 5001


JSON = st.recursive(st.none() | st.booleans() | st.integers() | st.text(max_size=5), lambda x: st.lists(x, max_size=3) | st.dictionaries(
    st.sampled_from(["id", "rules", "condition", "not", "operator", "value", "text", "threshold"]), x, max_size=5), max_leaves=12)


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(JSON, st.sampled_from(["Similarity", "Regex", "Lemma", "Date", "Source", None]))
def test_any_json_gets_a_reason(tree, kind):
    if kind and isinstance(tree, dict):
        tree = {"condition": "AND", "not": False, "rules": [{**tree, "id": kind}]}
    text = json.dumps(tree)
    topics.referenced_texts([("NAME_NAME", text, True)])
    reason = rules.topic_problem("NAME_NAME", text)
    assert reason is None or isinstance(reason, str)


def test_ranks_within_labels_are_exact(spark):
    df = spark.createDataFrame([(f"{i:05}", "big" if i % 50 else "small", "t") for i in range(5000)],
                               "id string, label string, sentence_text string")
    draw = training.seeded_uniform(1, "x")
    rows = training.ranked_in_label(df.repartition(5), draw).withColumn("u", draw).collect()
    for label in ("big", "small"):
        own = sorted((r for r in rows if r.label == label), key=lambda r: (r.u, r.id))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))


def test_tag_changes_equal_a_count_by_hand(spark, sf0001):
    from collections import Counter
    from lexitag.sources.tables import read_table
    catalog, vectors = topics.checked_active_topics(read_table(spark, sf0001, "topic_rulesets"),
                                                    read_table(spark, sf0001, "query_embeddings"))
    history = read_table(spark, sf0001, "sentence_history").withColumnRenamed("topics", "old")
    kept, added, removed = Counter(), Counter(), Counter()
    for row in topics.tag_topics(history, catalog, vectors).select("old", "topics").collect():
        old, new = set(row.old) - {None}, set(row.topics)
        kept.update(old & new)
        added.update(new - old)
        removed.update(old - new)
    active = {name for name, _ in catalog}
    want = {(n, n in active, kept[n], added[n], removed[n]) for n in active | set(kept) | set(removed)}
    got = tagging.topic_tag_changes(spark, sf0001).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
