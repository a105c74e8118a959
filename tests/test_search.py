"""Rule matches and document search, checked against SQL over the same tables."""

import pytest

from lexitag.plans import search as P
from tests.oracle import assert_same

CASES = [
    ("rule_source_match", P.RULE_SOURCE_MATCH_SQL),
    ("rule_sentiment_match", P.RULE_SENTIMENT_MATCH_SQL),
    ("rule_intent_match", P.RULE_INTENT_MATCH_SQL),
    ("rule_lemma_match", P.RULE_LEMMA_MATCH_SQL),
    ("rule_regex_match", P.RULE_REGEX_MATCH_SQL),
    ("rule_date_match", P.RULE_DATE_MATCH_SQL),
    ("rule_negated_leaves", P.RULE_NEGATED_LEAVES_SQL),
    ("rule_tree_match", P.RULE_TREE_MATCH_SQL),
    ("rule_similarity_match", P.RULE_SIMILARITY_MATCH_SQL),
    ("first_match_position", P.FIRST_MATCH_POSITION_SQL),
    ("document_context", P.DOCUMENT_CONTEXT_SQL),
    ("rule_search", P.RULE_SEARCH_SQL),
    ("highlight_first_match", P.HIGHLIGHT_FIRST_MATCH_SQL),
    ("similarity_search", P.SIMILARITY_SEARCH_SQL),
    ("person_rule_search", P.PERSON_RULE_SEARCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), odd, sql)


def test_month_partitions_are_pruned(spark, sf001, tmp_path):
    from lexitag.operators import search as S
    from lexitag.sources.sinks import export_serving_copy
    from lexitag.sources.tables import read_table
    history = read_table(spark, sf001, "sentence_history")
    target = str(tmp_path / "serving")
    assert export_serving_copy(history, target, by_month=True)
    served = spark.read.parquet(target)
    for tree in (P.SEARCH_RULE, P.TREE_RULE, P.group(P.DATE_RULE), P.NEGATED_RULE):
        pruned = S.rule_matches(served, tree)
        plain = S.rule_matches(history, tree)
        assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, plain.collect()))
    plan = S.rule_matches(served, P.SEARCH_RULE)._jdf.queryExecution().executedPlan().toString()
    assert "created_month" in plan.split("PartitionFilters")[1].split("]")[0]
    got = S.rule_search(served, P.SEARCH_RULE).select("source", "source_id", "sentence_pos", "full_text")
    want = P.rule_search(spark, sf001)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_nearest_does_not_depend_on_batches(spark, sf001):
    from lexitag.operators import search as S
    from lexitag.sources.tables import read_table
    q = read_table(spark, sf001, "query_embeddings")
    texts = [r[0] for r in q.select("query_text").collect()]
    queries = sorted(S.load_query_vectors(q, texts).items())
    history = read_table(spark, sf001, "sentence_history")
    one = S.nearest_sentences(history, queries, 10)
    other = S.nearest_sentences(history.repartition(7), queries * 1, 10)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
    assert "Generate" not in one._jdf.queryExecution().toString()


def test_nearest_with_many_queries_and_odd_vectors(spark):
    from lexitag.operators import search as S
    rows = [("a", str(i), 0, [float(i), 1.0]) for i in range(5)] + [("b", "0", 0, [4.0, 1.0]), (None, "0", 0, [4.0, 1.0]),
            ("x", "0", 0, None), ("x", "1", 0, [1.0]), ("x", "2", 0, [9.0, None]), ("x", "3", 0, [])]
    df = spark.createDataFrame(rows, "source string, source_id string, sentence_pos int, embedding array<float>")
    queries = [(f"q{i:04}", [1.0, float(i)]) for i in range(600)]
    got = S.nearest_sentences(df.coalesce(1), queries, 3).where("query_text = 'q0599'").orderBy("rank").collect()
    assert [(r.source, r.source_id) for r in got] == [(None, "0"), ("a", "4"), ("b", "0")]
    assert S.nearest_sentences(df, queries, 3).count() == 1800


def test_context_scan_is_filtered_by_the_winners(spark, sf001):
    plan = P.rule_search(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(source_id" in plan.split("PushedFilters")[1]
    from lexitag.operators import search as S
    none = S.rule_search(P._history(spark, sf001), P.group({"id": "Date", "operator": "after", "value": "2999-01-01"}))
    assert none.collect() == []
