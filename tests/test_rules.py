"""Rule leaves and trees on small hand-built sentences, including NULLs and edge cases."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st

from lexitag.operators.rules import RuleError, compile_rule, topic_problem, validate_tree, vector_scorer

COLS = ["source", "source_id", "sentence_pos", "createdatetime", "sentence_text", "sentiment",
        "intent_type", "lemma", "embedding"]


@pytest.fixture(scope="module")
def rows(spark):
    # sentences made up for the test, with a NULL text, a NULL lemma element and a NULL vector
    data = [
        ("EMAIL", "a", 0, dt.datetime(2023, 1, 15, 0, 0), "We met with the advisor", "neutral", "statement", ["meet"], [1.0, 0.0]),
        ("EMAIL", "a", 1, dt.datetime(2023, 1, 15, 9, 0), "With the form", "positive", "request", ["owe"], [0.0, 1.0]),
        ("MENTOR", "b", 0, dt.datetime(2023, 1, 14, 23, 0), "Pay the fee", "negative", "action-request", ["Pay", None], None),
        ("ENROLLMENT", "c", 0, dt.datetime(2023, 2, 1), "withthe words", "very negative", "statement", [], [0.0, 0.0]),
        ("MENTOR", "d", 0, dt.datetime(2023, 3, 1), None, "very positive", "yes-no-question", None, [0.6, 0.8]),
    ]
    schema = ("source string, source_id string, sentence_pos int, createdatetime timestamp_ntz, "
              "sentence_text string, sentiment string, intent_type string, lemma array<string>, embedding array<float>")
    return spark.createDataFrame(data, schema).cache()


def select(df, tree, vectors=None):
    rule = compile_rule(tree, vector_scorer(vectors) if vectors else None)
    return sorted((r["source_id"], r["sentence_pos"]) for r in df.where(rule).collect())


def group(*rules, condition="AND", negate=False):
    return {"condition": condition, "not": negate, "rules": list(rules)}


def test_source_uses_stored_tags(rows):
    assert select(rows, group({"id": "Source", "operator": "in", "value": ["email"]})) == [("a", 0), ("a", 1)]
    assert select(rows, group({"id": "Source", "operator": "not_in", "value": ["email", "mentor note"]})) == [("c", 0)]


def test_lemma_terms_are_trimmed_and_case_sensitive(rows):
    leaf = {"id": "Lemma", "operator": "in", "value": "pay, owe"}
    assert select(rows, group(leaf)) == [("a", 1)]
    negated = {"id": "Lemma", "operator": "not_in", "value": "pay, owe"}
    assert select(rows, group(negated)) == [("a", 0), ("b", 0), ("c", 0)]


def test_regex_is_unanchored_case_sensitive_java(rows):
    leaf = {"id": "Regex", "operator": "match", "value": r"\bwith the\b"}
    assert select(rows, group(leaf)) == [("a", 0)]
    assert select(rows, group({"id": "Regex", "operator": "match", "value": r"(?i)\bwith the\b"})) == [("a", 0), ("a", 1)]


def test_date_is_strict_at_midnight(rows):
    after = {"id": "Date", "operator": "after", "value": "2023-01-15"}
    before = {"id": "Date", "operator": "before", "value": "2023-01-15"}
    assert ("a", 0) not in select(rows, group(after)) and ("a", 0) not in select(rows, group(before))
    assert ("a", 1) in select(rows, group(after)) and ("b", 0) in select(rows, group(before))


def test_similarity_both_encodings_and_nulls(rows):
    vectors = {"refund": [0.6, 0.8]}
    flat = {"id": "Similarity", "operator": "greater", "text": "refund", "threshold": 0.3}
    packed = {"id": "Similarity", "operator": "greater", "value": '{"text": "refund", "threshold": "0.3"}'}
    less = {"id": "Similarity", "operator": "less", "text": "refund", "threshold": 0.3}
    assert select(rows, group(flat), vectors) == select(rows, group(packed), vectors) == [("a", 0), ("a", 1), ("d", 0)]
    # the zero vector scores 0: it fails "greater" and passes "less"; the NULL vector matches neither
    assert select(rows, group(less), vectors) == [("c", 0)]


def test_not_is_three_valued(rows):
    vectors = {"refund": [0.6, 0.8]}
    sim = {"id": "Similarity", "operator": "greater", "text": "refund", "threshold": 0.3}
    matched = select(rows, group(sim), vectors)
    negated = select(rows, group(sim, negate=True), vectors)
    assert ("b", 0) not in matched and ("b", 0) not in negated


def test_same_sentence_semantics(rows):
    a = {"id": "Regex", "operator": "match", "value": "met"}
    b = {"id": "Regex", "operator": "match", "value": "form"}
    assert select(rows, group(a, b)) == []
    assert select(rows, group(a, b, condition="OR")) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("tree", [
    {"condition": "AND", "not": False, "rules": []},
    group({"id": "Sentiment", "operator": "in", "value": []}),
    group({"id": "Sentiment", "operator": "in", "value": ["angry"]}),
    group({"id": "Lemma", "operator": "in", "value": " , "}),
    group({"id": "Regex", "operator": "match", "value": "(unclosed"}),
    group({"id": "Date", "operator": "after", "value": "15/01/2023"}),
    group({"id": "Similarity", "operator": "greater", "text": "x", "threshold": 1.5}),
    group({"id": "Source", "operator": "equals", "value": ["email"]}),
    {"id": "Regex", "operator": "match", "value": "x"},
])
def test_invalid_trees_are_rejected(spark, tree):
    with pytest.raises(RuleError):
        validate_tree(tree, known_texts={"x"})


def test_topic_names_and_unknown_texts():
    ok = '{"condition": "OR", "not": false, "rules": [{"id": "Intent", "operator": "in", "value": ["request"]}]}'
    assert topic_problem("GOOD_NAME", ok) is None
    assert topic_problem("short", ok) is not None
    sim = '{"condition": "OR", "not": false, "rules": [{"id": "Similarity", "operator": "less", "text": "q", "threshold": "0.2"}]}'
    assert topic_problem("GOOD_NAME", sim, known_texts=set()) is not None
    assert topic_problem("GOOD_NAME", sim, known_texts={"q"}) is None


LEAVES = [
    {"id": "Sentiment", "operator": "in", "value": ["neutral", "positive"]},
    {"id": "Intent", "operator": "not_in", "value": ["statement"]},
    {"id": "Lemma", "operator": "in", "value": "owe"},
    {"id": "Regex", "operator": "match", "value": "the"},
    {"id": "Similarity", "operator": "greater", "text": "refund", "threshold": 0.5},
]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from(range(len(LEAVES))), min_size=1, max_size=4))
def test_de_morgan(rows, picks):
    vectors = {"refund": [0.6, 0.8]}
    leaves = [LEAVES[i] for i in picks]
    not_and = group(*leaves, negate=True)
    or_of_nots = group(*[group(leaf, negate=True) for leaf in leaves], condition="OR")
    assert select(rows, not_and, vectors) == select(rows, or_of_nots, vectors)
    not_or = group(*leaves, condition="OR", negate=True)
    and_of_nots = group(*[group(leaf, negate=True) for leaf in leaves])
    assert select(rows, not_or, vectors) == select(rows, and_of_nots, vectors)


def test_rule_plan_has_no_python(spark, sf001):
    from lexitag.plans import search
    plan = search.rule_tree_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_similarity_backends_agree(spark, sf001):
    from lexitag.operators.search import load_query_vectors
    from lexitag.sources.tables import read_table
    q = read_table(spark, sf001, "query_embeddings")
    texts = [r[0] for r in q.select("query_text").collect()]
    vectors = load_query_vectors(q, texts)
    hist = read_table(spark, sf001, "sentence_history")
    for backend in ("arrow", "jvm"):
        score = vector_scorer(vectors, backend=backend)
        hist = hist.withColumn(f"s_{backend}", score(texts[0]))
    rows = hist.select("s_arrow", "s_jvm").collect()
    assert all((a is None and b is None) or abs(a - b) < 1e-9 for a, b in rows)


def test_windows_ignore_session_time_zone(spark, rows):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = {"id": "Date", "operator": "after", "value": "2023-01-15"}
        assert ("a", 0) not in select(rows, group(after)) and ("a", 1) in select(rows, group(after))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


PRUNE_LEAVES = [
    {"id": "Source", "operator": "in", "value": ["email"]},
    {"id": "Source", "operator": "not_in", "value": ["mentor note"]},
    {"id": "Date", "operator": "after", "value": "2023-01-20"},
    {"id": "Date", "operator": "before", "value": "2023-02-01"},
    {"id": "Regex", "operator": "match", "value": "the"},
    {"id": "Sentiment", "operator": "in", "value": ["neutral", "negative"]},
]


def _tree(draw_ids, conditions, negations):
    it = iter(draw_ids)
    children = [PRUNE_LEAVES[next(it)] for _ in range(2)]
    inner = {"condition": conditions[0], "not": negations[0], "rules": children}
    rest = [PRUNE_LEAVES[i] for i in it]
    return {"condition": conditions[1], "not": negations[1], "rules": [inner, *rest]}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, len(PRUNE_LEAVES) - 1), min_size=2, max_size=4),
       st.lists(st.sampled_from(["AND", "OR"]), min_size=2, max_size=2),
       st.lists(st.booleans(), min_size=2, max_size=2))
def test_implied_filter_never_drops_a_match(rows, ids, conditions, negations):
    from pyspark.sql import functions as F
    from lexitag.operators.rules import implied_filter
    tree = _tree(ids, conditions, negations)
    dated = rows.withColumn("created_month", F.trunc(F.to_date("createdatetime"), "month"))
    implied = implied_filter(tree)
    matched = dated.where(compile_rule(tree))
    if implied is not None:
        assert matched.where(~F.coalesce(implied, F.lit(False))).count() == 0


def test_scores_unpack_few_vectors_at_a_time():
    """Scoring a large batch holds a small part of it as numbers, and gives unknown scores for unusable vectors."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from lexitag.functions.vectors import dot_products
    matrix = np.eye(2, 384)
    flat = np.zeros((20_000, 384), dtype=np.float32)
    flat[:, 0] = np.arange(20_000)
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), 384).cast(pa.list_(pa.float32()))
    tracemalloc.start()
    scores = dot_products(vectors, matrix)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.to_pylist() == [[float(i), 0.0] for i in range(20_000)]
    assert peak < 15_000_000  # all vectors in double precision take 61 MB
    odd = pa.array([[1, 2], None, [1, None], [float("nan"), 1], [1, 2, 3], [], [0, 3]], pa.list_(pa.float32()))
    assert dot_products(odd, np.array([[1.0, 1.0], [2.0, 0.0]])).to_pylist() == [[3, 2], None, None, None, None, None, [3, 0]]
    assert dot_products(odd, np.array([])).to_pylist() == [None] * 7
