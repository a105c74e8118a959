"""Search jobs over the tagged sentence history: rule matches, first matches, context and hits."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators import search as S
from lexitag.operators.rules import compile_rule, vector_scorer
from lexitag.sources.tables import read_table

KEY = ["source", "source_id", "sentence_pos"]

# Example rules for the single-leaf match jobs.
SOURCE_RULE = {"id": "Source", "operator": "in", "value": ["email", "mentor note"]}
SENTIMENT_RULE = {"id": "Sentiment", "operator": "not_in", "value": ["negative", "very negative"]}
INTENT_RULE = {"id": "Intent", "operator": "in", "value": ["request", "action-request"]}
LEMMA_RULE = {"id": "Lemma", "operator": "in", "value": "pay, owe"}
REGEX_RULE = {"id": "Regex", "operator": "match", "value": r"\bwith the\b"}
DATE_RULE = {"id": "Date", "operator": "after", "value": "2023-01-15"}
NEGATED_RULE = {"condition": "AND", "not": False, "rules": [
    {"id": "Lemma", "operator": "not_in", "value": "pay, owe"},
    {"id": "Regex", "operator": "not_match", "value": r"\bthe\b"}]}
TREE_RULE = {"condition": "OR", "not": False, "rules": [
    {"id": "Regex", "operator": "match", "value": r"\bpay\b"},
    {"condition": "AND", "not": True, "rules": [
        {"id": "Sentiment", "operator": "in", "value": ["neutral"]},
        {"id": "Lemma", "operator": "in", "value": "send"}]}]}
# Emails or mentor notes after mid-January with a sentence containing "with the".
SEARCH_RULE = {"condition": "AND", "not": False, "rules": [SOURCE_RULE, DATE_RULE, REGEX_RULE]}
SIMILARITY_THRESHOLD = 0.2


def group(*rules) -> dict:
    return {"condition": "AND", "not": False, "rules": list(rules)}


def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "sentence_history")


def first_query_text(query_embeddings: DataFrame) -> str:
    """The smallest query text in binary order (one scalar)."""
    row = query_embeddings.agg(F.min("query_text")).first()
    if row is None or row[0] is None:
        raise ValueError("query_embeddings is empty")
    return row[0]


def similarity_leaf(text: str, threshold: float = SIMILARITY_THRESHOLD, packed: bool = False) -> dict:
    if packed:
        return {"id": "Similarity", "operator": "greater",
                "value": json.dumps({"text": text, "threshold": str(threshold)})}
    return {"id": "Similarity", "operator": "greater", "text": text, "threshold": threshold}


def rule_source_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences from emails or mentor notes (Source rule by display labels)."""
    return S.rule_matches(_history(spark, tables_dir), group(SOURCE_RULE))


def rule_sentiment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences whose sentiment is neither negative nor very negative."""
    return S.rule_matches(_history(spark, tables_dir), group(SENTIMENT_RULE))


def rule_intent_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences whose intent is a request or an action request."""
    return S.rule_matches(_history(spark, tables_dir), group(INTENT_RULE))


def rule_lemma_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences whose verb lemmas include pay or owe."""
    return S.rule_matches(_history(spark, tables_dir), group(LEMMA_RULE))


def rule_regex_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences containing the words "with the"."""
    return S.rule_matches(_history(spark, tables_dir), group(REGEX_RULE))


def rule_date_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of documents created after 2023-01-15 00:00."""
    return S.rule_matches(_history(spark, tables_dir), group(DATE_RULE))


def rule_negated_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences selected by the negative Lemma and Regex operators together."""
    return S.rule_matches(_history(spark, tables_dir), NEGATED_RULE)


def rule_tree_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nested AND / OR / NOT tree evaluated on every sentence."""
    q = read_table(spark, tables_dir, "query_embeddings")
    return S.rule_matches(_history(spark, tables_dir), TREE_RULE, q)


def rule_similarity_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences more similar than 0.2 to the first saved query text, with their score."""
    q = read_table(spark, tables_dir, "query_embeddings")
    text = first_query_text(q)
    score = vector_scorer(S.load_query_vectors(q, [text]))(text)
    rule = compile_rule(group(similarity_leaf(text)), lambda _: F.col("score"))
    return _history(spark, tables_dir).select(*KEY, score.alias("score")).where(rule)


def first_match_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest matching position of every document that matches the example search rule."""
    return S.first_match_position(_history(spark, tables_dir), S.rule_column(SEARCH_RULE))


def document_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the history as its ordered sentences."""
    return S.document_context(_history(spark, tables_dir))


def rule_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 oldest documents matching the example search rule, with first match and full text."""
    out = S.rule_search(_history(spark, tables_dir), SEARCH_RULE)
    return out.select("source", "source_id", "sentence_pos", "full_text")


def highlight_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example search's hits rendered with the first matching sentence marked."""
    return S.highlight_first_match(rule_search(spark, tables_dir))


def similarity_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 oldest documents with a non-statement sentence similar to the first query text."""
    q = read_table(spark, tables_dir, "query_embeddings")
    tree = group(similarity_leaf(first_query_text(q), packed=True),
                 {"id": "Intent", "operator": "not_in", "value": ["statement"]})
    out = S.rule_search(_history(spark, tables_dir), tree, q)
    return out.select("source", "source_id", "sentence_pos", "full_text")


RULE_SOURCE_MATCH_SQL = """
SELECT source, source_id, sentence_pos FROM sentence_history WHERE source IN ('EMAIL', 'MENTOR')
"""
RULE_SENTIMENT_MATCH_SQL = """
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE sentiment NOT IN ('negative', 'very negative')
"""
RULE_INTENT_MATCH_SQL = """
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE intent_type IN ('request', 'action-request')
"""
RULE_LEMMA_MATCH_SQL = """
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE len(list_filter(lemma, lambda x: x IN ('pay', 'owe'))) > 0
"""
RULE_REGEX_MATCH_SQL = r"""
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE regexp_matches(sentence_text, '\bwith the\b')
"""
RULE_DATE_MATCH_SQL = """
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE createdatetime > TIMESTAMP '2023-01-15 00:00:00'
"""
RULE_NEGATED_LEAVES_SQL = r"""
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE NOT (len(list_filter(lemma, lambda x: x IN ('pay', 'owe'))) > 0)
  AND NOT regexp_matches(sentence_text, '\bthe\b')
"""
RULE_TREE_MATCH_SQL = r"""
SELECT source, source_id, sentence_pos FROM sentence_history
WHERE regexp_matches(sentence_text, '\bpay\b')
   OR NOT (sentiment IN ('neutral') AND len(list_filter(lemma, lambda x: x = 'send')) > 0)
"""
RULE_SIMILARITY_MATCH_SQL = """
WITH q AS (SELECT embedding AS qv FROM query_embeddings ORDER BY query_text LIMIT 1),
s AS (
  SELECT source, source_id, sentence_pos,
         list_inner_product(CAST(h.embedding AS DOUBLE[]), CAST(q.qv AS DOUBLE[])) AS score
  FROM sentence_history h, q WHERE h.embedding IS NOT NULL)
SELECT source, source_id, sentence_pos, score FROM s WHERE score > 0.2
"""
FIRST_MATCH_POSITION_SQL = r"""
SELECT source, source_id, min(createdatetime) AS createdatetime, min(sentence_pos) AS sentence_pos
FROM sentence_history
WHERE source IN ('EMAIL', 'MENTOR') AND createdatetime > TIMESTAMP '2023-01-15 00:00:00'
  AND regexp_matches(sentence_text, '\bwith the\b')
GROUP BY source, source_id
"""
DOCUMENT_CONTEXT_SQL = """
SELECT source, source_id, min(createdatetime) AS createdatetime,
       list(sentence_text ORDER BY sentence_pos) AS full_text
FROM sentence_history GROUP BY source, source_id
"""
RULE_SEARCH_SQL = r"""
WITH hits AS (
  SELECT source, source_id, min(createdatetime) AS createdatetime, min(sentence_pos) AS sentence_pos
  FROM sentence_history
  WHERE source IN ('EMAIL', 'MENTOR') AND createdatetime > TIMESTAMP '2023-01-15 00:00:00'
    AND regexp_matches(sentence_text, '\bwith the\b')
  GROUP BY source, source_id
  ORDER BY createdatetime, source, source_id LIMIT 50),
ctx AS (
  SELECT source, source_id, list(sentence_text ORDER BY sentence_pos) AS full_text
  FROM sentence_history GROUP BY source, source_id)
SELECT h.source, h.source_id, h.sentence_pos, c.full_text
FROM hits h JOIN ctx c USING (source, source_id)
"""
HIGHLIGHT_FIRST_MATCH_SQL = r"""
WITH hits AS (
  SELECT source, source_id, min(createdatetime) AS createdatetime, min(sentence_pos) AS sentence_pos
  FROM sentence_history
  WHERE source IN ('EMAIL', 'MENTOR') AND createdatetime > TIMESTAMP '2023-01-15 00:00:00'
    AND regexp_matches(sentence_text, '\bwith the\b')
  GROUP BY source, source_id
  ORDER BY createdatetime, source, source_id LIMIT 50)
SELECT h.source, h.source_id,
       string_agg(CASE WHEN s.sentence_pos = h.sentence_pos THEN '[[' || s.sentence_text || ']].'
                       ELSE s.sentence_text || '.' END, ' ' ORDER BY s.sentence_pos) AS text
FROM hits h JOIN sentence_history s USING (source, source_id)
GROUP BY h.source, h.source_id
"""
SIMILARITY_SEARCH_SQL = """
WITH q AS (SELECT embedding AS qv FROM query_embeddings ORDER BY query_text LIMIT 1),
m AS (
  SELECT h.source, h.source_id, h.createdatetime, h.sentence_pos
  FROM sentence_history h, q
  WHERE h.intent_type NOT IN ('statement')
    AND list_inner_product(CAST(h.embedding AS DOUBLE[]), CAST(q.qv AS DOUBLE[])) > 0.2),
hits AS (
  SELECT source, source_id, min(createdatetime) AS createdatetime, min(sentence_pos) AS sentence_pos
  FROM m GROUP BY source, source_id ORDER BY createdatetime, source, source_id LIMIT 50),
ctx AS (
  SELECT source, source_id, list(sentence_text ORDER BY sentence_pos) AS full_text
  FROM sentence_history GROUP BY source, source_id)
SELECT h.source, h.source_id, h.sentence_pos, c.full_text
FROM hits h JOIN ctx c USING (source, source_id)
"""


def nearest_sentences(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten history sentences most similar to each saved query text."""
    q = read_table(spark, tables_dir, "query_embeddings")
    saved = q.where("query_text is not null and embedding is not null").select("query_text", "embedding").collect()
    return S.nearest_sentences(_history(spark, tables_dir), sorted((r[0], list(r[1])) for r in saved), k)


NEAREST_SENTENCES_SQL = """
WITH s AS (
  SELECT q.query_text, h.source, h.source_id, h.sentence_pos,
         list_inner_product(CAST(h.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])) AS score
  FROM query_embeddings q, sentence_history h WHERE h.embedding IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY query_text ORDER BY score DESC, source, source_id, sentence_pos) AS rank FROM s)
SELECT query_text, CAST(rank AS INTEGER) AS rank, source, source_id, sentence_pos, score FROM r WHERE rank <= 10
"""


# The shared records mailbox, which holds the most documents of any person.
EXAMPLE_PERSON = 7


def person_rule_search(spark: SparkSession, tables_dir: str, person_id: int = EXAMPLE_PERSON,
                       limit: int = 50) -> DataFrame:
    """The example search limited to one person's documents, oldest first (person filter reaches the scan)."""
    sentences = _history(spark, tables_dir).where(F.col("person_id") == F.lit(person_id))
    out = S.rule_search(sentences, SEARCH_RULE, limit=limit)
    return out.select("source", "source_id", "sentence_pos", "full_text")


PERSON_RULE_SEARCH_SQL = r"""
WITH p AS (SELECT * FROM sentence_history WHERE person_id = 7),
hits AS (
  SELECT source, source_id, min(createdatetime) AS createdatetime, min(sentence_pos) AS sentence_pos
  FROM p
  WHERE source IN ('EMAIL', 'MENTOR') AND createdatetime > TIMESTAMP '2023-01-15 00:00:00'
    AND regexp_matches(sentence_text, '\bwith the\b')
  GROUP BY source, source_id
  ORDER BY createdatetime, source, source_id LIMIT 50),
ctx AS (
  SELECT source, source_id, list(sentence_text ORDER BY sentence_pos) AS full_text
  FROM p GROUP BY source, source_id)
SELECT h.source, h.source_id, h.sentence_pos, c.full_text
FROM hits h JOIN ctx c USING (source, source_id)
"""
