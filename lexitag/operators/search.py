"""Document search: matching sentences, first match per document, context and highlighting.

A document is ``(source, source_id)`` and is rebuilt from its sentences. Search filters
sentences with the compiled rule, keeps the lowest matching position per document, takes the
oldest ``limit`` documents with a top-k (no global sort), and only then fetches the context of
those few winners by their ids, so the whole-document aggregation never runs over the full table. On a month-partitioned table, partitions the rule cannot match are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.functions.vectors import best_of_batch
from lexitag.operators.rules import (
    RuleError, compile_rule, implied_filter, parse_tree, similarity_texts, vector_scorer,
)

DOC_KEY = ("source", "source_id")


def load_query_vectors(query_embeddings: DataFrame, texts: Iterable[str]) -> dict[str, list[float]]:
    """Vectors of the given query texts. Only the texts a rule names are fetched, a bounded set."""
    wanted = sorted(set(texts))
    if not wanted:
        return {}
    rows = query_embeddings.where(F.col("query_text").isin(wanted)).select("query_text", "embedding").collect()
    return {r["query_text"]: list(r["embedding"]) for r in rows if r["embedding"] is not None}


def rule_column(tree, query_embeddings: DataFrame | None = None) -> Column:
    """Compile ``tree``, loading vectors for its Similarity texts when it has any."""
    tree = parse_tree(tree)
    texts = similarity_texts(tree)
    scorer = None
    if texts:
        if query_embeddings is None:
            raise RuleError("a Similarity rule needs the query vector table")
        scorer = vector_scorer(load_query_vectors(query_embeddings, texts))
    return compile_rule(tree, scorer)


MONTH_COLUMN = "created_month"


def with_month(df: DataFrame, month_col: str = MONTH_COLUMN) -> DataFrame:
    """Add the first day of the creation month, the partition column of month-partitioned tables."""
    return df.withColumn(month_col, F.trunc(F.to_date("createdatetime"), "month"))


def prune_for(sentences: DataFrame, tree, month_col: str = MONTH_COLUMN) -> DataFrame:
    """Restrict a month-partitioned sentence table to the partitions and sources ``tree`` can match."""
    if month_col not in sentences.columns:
        return sentences
    cond = implied_filter(tree, month_col)
    return sentences if cond is None else sentences.where(cond)


def matching_sentences(sentences: DataFrame, rule: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Sentences where ``rule`` is true (unknown counts as not matched)."""
    return sentences.where(rule).select(*keep) if keep else sentences.where(rule)


def document_context(sentences: DataFrame) -> DataFrame:
    """Each document's sentences in position order, as ``full_text``.

    Sorting the collected (position, text) pairs happens inside the aggregate, per document;
    only the two narrow columns are shuffled.
    """
    pairs = F.array_sort(F.collect_list(F.struct("sentence_pos", "sentence_text")))
    return (sentences.select(*DOC_KEY, "createdatetime", "sentence_pos", "sentence_text")
            .groupBy(*DOC_KEY)
            .agg(F.min("createdatetime").alias("createdatetime"), pairs.alias("pairs"))
            .select(*DOC_KEY, "createdatetime",
                    F.transform("pairs", lambda p: p["sentence_text"]).alias("full_text")))


def first_match_position(sentences: DataFrame, rule: Column) -> DataFrame:
    """One row per document with a matching sentence and its lowest matching position."""
    return (sentences.where(rule)
            .groupBy(*DOC_KEY)
            .agg(F.min("createdatetime").alias("createdatetime"), F.min("sentence_pos").alias("sentence_pos"))
            .select(*DOC_KEY, "createdatetime", "sentence_pos"))


def earliest_matches(hits: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` oldest hits, ties broken by source then source_id (a top-k, not a sort)."""
    return hits.orderBy("createdatetime", *DOC_KEY).limit(limit)


def rule_search(sentences: DataFrame, tree: Mapping | str, query_embeddings: DataFrame | None = None,
                limit: int = 50) -> DataFrame:
    """The ``limit`` oldest documents with a sentence that ``tree`` selects, with first match and full text.

    On a month-partitioned table the partitions the tree cannot match are skipped. The winners, at most
    ``limit`` rows, are found when this is called. Their ids then become a filter of the second scan, so Parquet
    skips row groups without them; ``full_text`` is always whole.
    """
    hits = first_match_position(prune_for(sentences, tree), rule_column(tree, query_embeddings))
    winners = earliest_matches(hits, limit).select(*DOC_KEY, "sentence_pos", "createdatetime")
    rows = winners.collect()
    found = sentences.sparkSession.createDataFrame(rows, winners.schema)
    ids = sorted({r["source_id"] for r in rows if r["source_id"] is not None})
    texts = document_context(sentences.where(F.col("source_id").isin(ids))).drop("createdatetime")
    return (texts.join(F.broadcast(found), list(DOC_KEY))
            .select(*DOC_KEY, "sentence_pos", "full_text", "createdatetime"))


def highlight(full_text: Column, position: Column, open_mark: str = "[[", close_mark: str = "]]") -> Column:
    """Sentences each followed by '.', joined with spaces; the one at ``position`` is marked."""
    marked = F.transform(full_text, lambda s, i: F.when(
        i == position, F.concat(F.lit(open_mark), s, F.lit(close_mark), F.lit("."))
    ).otherwise(F.concat(s, F.lit("."))))
    return F.array_join(marked, " ")


def highlight_first_match(results: DataFrame, open_mark: str = "[[", close_mark: str = "]]") -> DataFrame:
    return results.select(*DOC_KEY, highlight(F.col("full_text"), F.col("sentence_pos"),
                                              open_mark, close_mark).alias("text"))


def rule_matches(sentences: DataFrame, tree: Mapping | str, query_embeddings: DataFrame | None = None,
                 keep: Sequence[str] = ("source", "source_id", "sentence_pos")) -> DataFrame:
    """Rows of ``sentences`` selected by ``tree``; the key columns by default.

    On a month-partitioned table the partitions the tree cannot match are skipped first.
    """
    return matching_sentences(prune_for(sentences, tree), rule_column(tree, query_embeddings), keep)


def nearest_sentences(sentences: DataFrame, queries: list[tuple[str, list[float]]], k: int = 10) -> DataFrame:
    """For each query vector, the ``k`` sentences with the highest dot product (exact).

    One pass scores every sentence against all queries, with one matrix product per Arrow batch. A batch
    hands on only its own ``k`` best sentences per query, so neither a sort nor the shuffle sees a row per sentence and
    query. Ties go to the smaller ``(source, source_id, sentence_pos)``. Sentences whose embedding is missing,
    of another length or has missing numbers take no part.
    """
    from pyspark.sql import Window

    out = "query_text string, rank int, source string, source_id string, sentence_pos int, score double"
    if not queries:
        return sentences.sparkSession.createDataFrame([], out)
    shared = sentences.sparkSession.sparkContext.broadcast(
        ([t for t, _ in queries], np.array([v for _, v in queries], dtype=np.float64)))
    base = sentences.where(F.col("embedding").isNotNull()).select("source", "source_id", "sentence_pos", "embedding")
    found = base.mapInArrow(best_of_batch(shared, k), "query_text string, source string, source_id string, "
                                                      "sentence_pos int, score double")
    order = Window.partitionBy("query_text").orderBy(F.desc("score"), "source", "source_id", "sentence_pos")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_text", "rank", "source", "source_id", "sentence_pos", "score"))
