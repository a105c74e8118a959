"""Topic catalog, tagging and history merging.

Tagging evaluates every active topic in one projection over one scan. All distinct Similarity
texts are scored together, once per row, by one matrix product per Arrow batch, and every topic
that uses a text reads its score from that array, so the dot products never repeat per topic.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.functions.vectors import batch_dot
from lexitag.operators.rules import (
    RuleError, compile_leaf, compile_rule, leaves_of, parse_tree, similarity_texts, topic_problem, vector_scorer,
)
from lexitag.operators.search import load_query_vectors

SENTENCE_KEY = ("source", "source_id", "sentence_pos")
DOC_KEY = ("source", "source_id")
# Topics whose labels are computed in one array expression; larger catalogs join several such arrays.
TOPIC_BLOCK = 500
# Part of every catalog fingerprint. Raise it whenever a rule's meaning changes, so that old tags are made anew.
RULES_VERSION = 1


def active_topics(catalog: DataFrame) -> DataFrame:
    """Active topics with their stored expression."""
    return catalog.where(F.col("is_active")).select("name", "expression")


def collect_topics(catalog: DataFrame, only_active: bool = True) -> list[tuple[str, str, bool]]:
    """The catalog's (name, expression, is_active) rows. The catalog is a small settings table."""
    df = catalog.where(F.col("is_active")) if only_active else catalog
    rows = df.select("name", "expression", "is_active").collect()
    return [(r["name"], r["expression"], bool(r["is_active"])) for r in rows]


def referenced_texts(topics: Sequence[tuple[str, str, bool]]) -> set[str]:
    texts: set[str] = set()
    for _, expression, _ in topics:
        try:
            texts |= similarity_texts(parse_tree(expression))
        except (RuleError, RecursionError):
            pass
    return texts


def known_query_texts(query_embeddings: DataFrame, texts: set[str]) -> set[str]:
    if not texts:
        return set()
    rows = (query_embeddings.where(F.col("query_text").isin(sorted(texts)) & F.col("embedding").isNotNull())
            .select("query_text").collect())
    return {r[0] for r in rows}


def validate_topics(spark, catalog: DataFrame, query_embeddings: DataFrame) -> DataFrame:
    """``name, is_active, is_valid, reason`` for every catalog row."""
    topics = collect_topics(catalog, only_active=False)
    known = known_query_texts(query_embeddings, referenced_texts(topics))
    rows = []
    for name, expression, is_active in topics:
        problem = topic_problem(name, expression, known)
        rows.append((name, is_active, problem is None, problem))
    return spark.createDataFrame(rows, "name string, is_active boolean, is_valid boolean, reason string")


def checked_active_topics(catalog: DataFrame, query_embeddings: DataFrame
                          ) -> tuple[list[tuple[str, dict]], dict[str, list[float]]]:
    """Active topics parsed and validated, sorted by name, plus the vectors they need.

    Raises RuleError naming every invalid active topic: tagging with a broken topic would
    silently produce wrong tags.
    """
    topics = collect_topics(catalog, only_active=True)
    texts = referenced_texts(topics)
    vectors = load_query_vectors(query_embeddings, texts) if texts else {}
    problems = {}
    for name, expression, _ in topics:
        problem = topic_problem(name, expression, set(vectors))
        if problem:
            problems[name] = problem
    if problems:
        raise RuleError(f"invalid active topics: {problems}")
    names = [n for n, _, _ in topics]
    if len(set(names)) != len(names):
        raise RuleError("topic names repeat")
    parsed = sorted((name, parse_tree(expression)) for name, expression, _ in topics)
    return parsed, vectors


def _with_scores(sentences: DataFrame, trees: Sequence[Mapping], vectors: Mapping[str, Sequence[float]]
                 ) -> tuple[DataFrame, Callable[[str], Column]]:
    """Sentences with their scores for all Similarity texts of ``trees``, and a function that gives the score of a text."""
    texts = sorted(set().union(*[similarity_texts(tree) for tree in trees]))
    if texts:
        sentences = sentences.select("*", batch_dot(F.col("embedding"), [vectors[t] for t in texts]).alias("__sims"))
    return sentences, lambda text: F.get(F.col("__sims"), texts.index(text))


def _leaf_key(leaf: Mapping) -> str:
    return json.dumps(leaf, sort_keys=True)


def with_conditions(sentences: DataFrame, trees: Sequence[Mapping], vectors: Mapping[str, Sequence[float]]
                    ) -> tuple[DataFrame, Callable[[Mapping], Column]]:
    """Sentences with the value of every distinct leaf of valid ``trees``, each evaluated once per row.

    The values are in one array column, ``__conditions``; the returned function gives a leaf's place in it.
    """
    scored, score = _with_scores(sentences, trees, vectors)
    leaves = {_leaf_key(leaf): leaf for tree in trees for _, leaf in leaves_of(tree)}
    place = {key: i for i, key in enumerate(leaves)}
    values = F.array(*[compile_leaf(leaf, score) for leaf in leaves.values()]).cast("array<boolean>")
    return scored.select(*sentences.columns, values.alias("__conditions")), lambda leaf: F.get("__conditions", place[_leaf_key(leaf)])


def tag_topics(sentences: DataFrame, topics: Sequence[tuple[str, Mapping]],
               vectors: Mapping[str, Sequence[float]] | None = None) -> DataFrame:
    """Add ``topics``: the names (ascending) of all topics whose rule is true for the row.

    All rows are kept; no match, or no topics, gives an empty array. Each tree stops at the first condition that
    settles it, which takes half the time of evaluating every distinct condition first.
    """
    topics = sorted(topics, key=lambda t: t[0])
    vector_scorer(vectors or {})  # validates dimensions and rejects zero query vectors
    base, score = _with_scores(sentences, [tree for _, tree in topics], vectors or {})
    if topics:
        labels = [topic_label(name, compile_rule(tree, score, validate=False)) for name, tree in topics]
        blocks = [F.array_compact(F.array(*labels[i:i + TOPIC_BLOCK])) for i in range(0, len(labels), TOPIC_BLOCK)]
        tags = F.concat(*blocks) if len(blocks) > 1 else blocks[0]
    else:
        tags = F.array().cast("array<string>")
    return base.select(*sentences.columns, tags.alias("topics"))


def condition_hits(sentences: DataFrame, catalog: DataFrame, query_embeddings: DataFrame) -> DataFrame:
    """``topic_id, name, path, condition, condition_rows, topic_rows`` for each leaf of every valid topic of the catalog.

    ``condition_rows`` counts the sentences for which the leaf alone is true, ``topic_rows`` those for which its whole
    tree is. ``path`` has the positions that lead to the leaf. One scan serves all topics: a sentence gives the numbers of
    the conditions and topics that are true for it, which are counted in each task before the shuffle.
    """
    rows = catalog.select("id", "name", "expression").collect()  # a settings table
    vectors = load_query_vectors(query_embeddings, referenced_texts([(r["name"], r["expression"], True) for r in rows]))
    topics = [(r["id"], r["name"], parse_tree(r["expression"])) for r in rows
              if topic_problem(r["name"], r["expression"], set(vectors)) is None]
    base, value = with_conditions(sentences, [tree for *_, tree in topics], vectors)
    conditions, listed = {}, []
    for number, (topic_id, name, tree) in enumerate(topics):
        for path, leaf in leaves_of(tree):
            place = conditions.setdefault(_leaf_key(leaf), (len(conditions), leaf))[0]
            listed.append((topic_id, name, ".".join(map(str, path)), leaf["id"], f"c{place}", f"t{number}"))
    spark = sentences.sparkSession
    listing = spark.createDataFrame(listed, "topic_id string, name string, path string, condition string, c string, t string")
    if not listed:
        return listing.select("topic_id", "name", "path", "condition", *[F.lit(0).cast("long").alias(c) for c in ("condition_rows", "topic_rows")])
    true = [topic_label(f"c{place}", value(leaf)) for place, leaf in conditions.values()]
    true += [topic_label(f"t{i}", compile_rule(tree, validate=False, leaf=value)) for i, (*_, tree) in enumerate(topics)]
    blocks = [F.array_compact(F.array(*true[i:i + TOPIC_BLOCK])) for i in range(0, len(true), TOPIC_BLOCK)]
    counts = base.select(F.explode(F.concat(*blocks)).alias("what")).groupBy("what").agg(F.count(F.lit(1)).alias("n"))
    found = {r["what"]: r["n"] for r in counts.collect()}  # one number for each condition and topic
    return spark.createDataFrame([(*row[:4], found.get(row[4], 0), found.get(row[5], 0)) for row in listed],
                                 "topic_id string, name string, path string, condition string, condition_rows long, topic_rows long")


def new_hits(history: DataFrame, batch: DataFrame, topics: Sequence[tuple[str, Mapping]],
             vectors: Mapping[str, Sequence[float]]) -> DataFrame:
    """``name`` of each topic that a document of ``batch`` raises and no ``history`` row of that document does.

    The other columns are those of the raising sentence with the lowest position. Of the history, only documents of the
    batch are tagged. Tagged rows are narrow, and each task keeps one sentence per topic and document before the shuffle.
    """
    shown = ["sentence_pos", "createdatetime", "person_id", "sentence_text"]
    first = (tag_topics(batch, topics, vectors).select(F.explode("topics").alias("name"), *DOC_KEY, *shown)
             .groupBy("name", *DOC_KEY).agg(F.min(F.struct(*shown)).alias("first")))
    old = history.join(batch.select(*DOC_KEY).distinct(), list(DOC_KEY), "left_semi")
    raised = tag_topics(old.drop("topics"), topics, vectors).select(F.explode("topics").alias("name"), *DOC_KEY).distinct()
    return first.join(raised, ["name", *DOC_KEY], "left_anti").select("name", *DOC_KEY, "first.*")


def merge_sentence_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows plus history rows of documents the batch does not touch.

    An edited document arrives whole in the batch, so it replaces all its old sentences even
    when it got shorter. The anti-join reads only the batch's distinct document keys.
    """
    new = batch.distinct().withColumn("from_batch", F.lit(True))
    touched = batch.select(*DOC_KEY).distinct()
    old = (history.join(touched, list(DOC_KEY), "left_anti").withColumn("from_batch", F.lit(False)))
    return new.unionByName(old, allowMissingColumns=True)


def catalog_fingerprint(topics: Sequence[tuple[str, Mapping]], vectors: Mapping[str, Sequence[float]]) -> str:
    """Digest of the active topics and the query vectors they use.

    Two runs with the same fingerprint tag every row identically, so tags made under one
    fingerprint stay valid for the next run with the same one.
    """
    payload = {
        "rules": RULES_VERSION,
        "topics": [[name, tree] for name, tree in sorted(topics, key=lambda t: t[0])],
        "vectors": {text: [float(x) for x in vec] for text, vec in sorted(vectors.items())},
    }
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode("utf-8")).hexdigest()


def refresh_tags(history: DataFrame, batch: DataFrame, topics: Sequence[tuple[str, Mapping]],
                 vectors: Mapping[str, Sequence[float]], history_is_current: bool = False) -> DataFrame:
    """Merged history with tags from the given topics.

    ``history_is_current`` says the history's ``topics`` were made by these same topics (equal
    fingerprints): then only the batch rows are tagged and the kept history rows keep their tags,
    which gives the same rows as re-tagging everything without evaluating any rule on old rows.
    """
    if history_is_current and "topics" in history.columns:
        touched = batch.select(*DOC_KEY).distinct()
        old = history.join(touched, list(DOC_KEY), "left_anti")
        new = tag_topics(batch.distinct(), topics, vectors)
        return new.unionByName(old.select(*new.columns))
    merged = merge_sentence_history(history.drop("topics"), batch).drop("from_batch")
    return tag_topics(merged, topics, vectors)


def topic_label(name: str, rule):
    """The topic name where ``rule`` is true; NULL where it is false or unknown."""
    return F.when(rule, F.lit(name))
