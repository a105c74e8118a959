"""Topic jobs: catalog checks, tagging, history refresh, serving export and topic reports."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators import reports as R
from lexitag.operators import topics as T
from lexitag.session import new_run_dir, path_exists
from lexitag.sources.sinks import export_serving_copy as write_serving_copy
from lexitag.sources.sinks import SERVING_COLUMNS, register_table, write_overwrite
from lexitag.sources.tables import SCHEMAS, TAGGED_SCHEMA, empty_table, read_table, table_path

log = logging.getLogger(__name__)

TAGGED_COLUMNS = [f.name for f in TAGGED_SCHEMA.fields]
KEY = ["source", "source_id", "sentence_pos"]


def active_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics that tagging runs apply, with their stored rule trees."""
    return T.active_topics(read_table(spark, tables_dir, "topic_rulesets"))


def validate_topic_rulesets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every saved topic; invalid ones are logged with the reason."""
    report = T.validate_topics(spark, read_table(spark, tables_dir, "topic_rulesets"),
                               read_table(spark, tables_dir, "query_embeddings"))
    for row in report.where(~F.col("is_valid")).collect():
        log.warning("topic %s (active=%s) is invalid: %s", row["name"], row["is_active"], row["reason"])
    return report.select("name", "is_active", "is_valid")


def _catalog(spark, tables_dir):
    return T.checked_active_topics(read_table(spark, tables_dir, "topic_rulesets"),
                                   read_table(spark, tables_dir, "query_embeddings"))


def tag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct batch sentence with the names of the active topics it satisfies."""
    topics, vectors = _catalog(spark, tables_dir)
    # Repeated batch rows are exact copies and get identical tags, so the narrow tagged rows
    # are deduplicated instead of the wide input rows.
    batch = read_table(spark, tables_dir, "sentence_batch")
    return T.tag_topics(batch, topics, vectors).select(*KEY, "topics").distinct()


def _history_or_empty(spark, tables_dir):
    path = table_path(tables_dir, "sentence_history")
    if path_exists(spark, path):
        return read_table(spark, tables_dir, "sentence_history")
    return empty_table(spark, SCHEMAS["sentence_history"])


def merge_sentence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus the batch, where a document in the batch replaces all its old sentences."""
    merged = T.merge_sentence_history(_history_or_empty(spark, tables_dir).drop("topics"),
                                      read_table(spark, tables_dir, "sentence_batch"))
    return merged.select(*KEY, "createdatetime", "sentence_text", "from_batch")


def _refresh(spark, tables_dir, tagged: str | None = None) -> tuple[DataFrame, list[str]]:
    """Rows with tags, and the names of the active topics. ``tagged`` is the path of a table that ``run_refresh``
    wrote; without it, the merged history is tagged now."""
    if tagged:
        names = sorted(r["name"] for r in active_topics(spark, tables_dir).select("name").collect())
        return spark.read.schema(TAGGED_SCHEMA).parquet(tagged), names
    topics, vectors = _catalog(spark, tables_dir)
    rows = T.refresh_tags(_history_or_empty(spark, tables_dir), read_table(spark, tables_dir, "sentence_batch"),
                          topics, vectors)
    return rows.select(*TAGGED_COLUMNS), [name for name, _ in topics]


def refreshed_rows(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """Merged history re-tagged with the active topics (lazy; nothing is written), or the table at ``tagged``."""
    return _refresh(spark, tables_dir, tagged)[0]


def fingerprint_path(table_path_: str) -> str:
    """Where the catalog fingerprint of a tagged table is kept (a sibling folder)."""
    return f"{table_path_.rstrip('/')}_catalog"


def read_fingerprint(spark: SparkSession, table_path_: str) -> str | None:
    path = fingerprint_path(table_path_)
    if not path_exists(spark, path):
        return None
    row = spark.read.schema("fingerprint string").json(path).first()
    return row["fingerprint"] if row else None


def files_digest(spark: SparkSession, path: str) -> str:
    """Digest of the names of a table's files. Spark names files anew, so any later write changes it."""
    names = sorted(f.rsplit("/", 1)[-1] for f in spark.read.schema(TAGGED_SCHEMA).parquet(path).inputFiles())
    return hashlib.sha256("\n".join(names).encode()).hexdigest()


def tags_are_current(spark: SparkSession, path: str, fingerprint: str) -> bool:
    """True when the tagged table at ``path`` was made with this catalog and nothing has written to it since."""
    if read_fingerprint(spark, path) != fingerprint:
        return False
    row = spark.read.schema("files string").json(fingerprint_path(path)).first()
    return row["files"] == files_digest(spark, path)


def run_refresh(spark: SparkSession, history_path: str | None, batch: DataFrame, catalog: DataFrame,
                query_embeddings: DataFrame, target: str, table_name: str | None = None) -> str:
    """Validate topics, merge the batch into the tagged history and write the result to ``target``.

    When the history was tagged under the same catalog fingerprint and not written to since, only the batch is tagged.
    The fingerprint is written next to ``target``; ``table_name``, when given, is pointed at the
    new location once it is complete. Returns the fingerprint.
    """
    if history_path and history_path.rstrip("/") == target.rstrip("/"):
        raise ValueError("the refreshed table must go to a new location, not over the history it reads")
    topics, vectors = T.checked_active_topics(catalog, query_embeddings)
    fingerprint = T.catalog_fingerprint(topics, vectors)
    if history_path and path_exists(spark, history_path):
        history = spark.read.schema(TAGGED_SCHEMA).parquet(history_path)
        current = tags_are_current(spark, history_path, fingerprint)
    else:
        history, current = empty_table(spark, TAGGED_SCHEMA), False
    rows = T.refresh_tags(history, batch, topics, vectors, history_is_current=current).select(*TAGGED_COLUMNS)
    write_overwrite(rows, target)
    state = [(fingerprint, files_digest(spark, target))]
    spark.createDataFrame(state, "fingerprint string, files string").coalesce(1).write.mode("overwrite").json(
        fingerprint_path(target))
    if table_name:
        register_table(spark, table_name, target)
    log.info("refreshed tags into %s (history tags reused: %s)", target, current)
    return fingerprint


def refresh_topic_tags(spark: SparkSession, tables_dir: str, target: str | None = None,
                       table_name: str | None = "tagged_sentences") -> DataFrame:
    """Validate topics, merge the batch, re-tag with the active topics, write anew and swap it in.

    The result never overwrites the history being read. Catalog table ``table_name`` then points at it.
    """
    target = target or new_run_dir(spark, "tagged")
    run_refresh(spark, table_path(tables_dir, "sentence_history"), read_table(spark, tables_dir, "sentence_batch"),
                read_table(spark, tables_dir, "topic_rulesets"), read_table(spark, tables_dir, "query_embeddings"),
                target, table_name)
    return spark.read.parquet(target).select(*TAGGED_COLUMNS)


def topic_tag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What re-tagging the history with the active topics changes: sentences per topic that keep, gain or lose its tag.

    Lists every active topic and every name among the old tags, also with counts of 0.
    """
    topics, vectors = _catalog(spark, tables_dir)
    history = read_table(spark, tables_dir, "sentence_history").withColumnRenamed("topics", "old")
    tagged = T.tag_topics(history, topics, vectors).select(
        F.array_compact(F.array_distinct(F.coalesce("old", F.array().cast("array<string>")))).alias("old"), "topics")

    def marked(names, mark: str):
        return F.transform(names, lambda name: F.struct(name.alias("name"), F.lit(mark).alias("mark")))

    marks = F.concat(marked(F.array_intersect("old", "topics"), "kept"), marked(F.array_except("topics", "old"), "added"),
                     marked(F.array_except("old", "topics"), "removed"))
    counts = tagged.select(F.explode(marks).alias("m")).groupBy("m.name").agg(
        *[F.count_if(F.col("m.mark") == mark).alias(mark) for mark in ("kept", "added", "removed")])
    active = spark.createDataFrame([(name, True) for name, _ in topics], "name string, is_active boolean")
    return (active.join(counts, "name", "full").select(
        "name", F.coalesce("is_active", F.lit(False)).alias("is_active"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("kept", "added", "removed")]))


def topic_condition_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History sentences that each single condition of every valid topic selects, beside those of the whole topic."""
    return T.condition_hits(*[read_table(spark, tables_dir, name) for name in ("sentence_history", "topic_rulesets", "query_embeddings")])


def new_topic_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the batch that raise an active topic which their stored version did not, with the first sentence that does."""
    catalog = read_table(spark, tables_dir, "topic_rulesets")
    topics, vectors = T.checked_active_topics(catalog, read_table(spark, tables_dir, "query_embeddings"))
    owners = active_owners(catalog)
    return T.new_hits(_history_or_empty(spark, tables_dir), read_table(spark, tables_dir, "sentence_batch"), topics, vectors).join(
        F.broadcast(owners), "name").select("name", "owner_id", "source", "source_id", "sentence_pos", "createdatetime", "person_id",
                                            "sentence_text")


def active_owners(catalog: DataFrame) -> DataFrame:
    """Name and owner of each active topic."""
    return catalog.where("is_active").select("name", "owner_id")


def export_serving_copy(spark: SparkSession, tables_dir: str, target: str | None = None,
                        tagged: str | None = None) -> DataFrame:
    """Fully refresh the serving copy from the refreshed rows; empty input leaves it untouched.

    The copy is partitioned by creation month so searches can skip partitions.
    """
    target = target or new_run_dir(spark, "serving")
    written = write_serving_copy(refreshed_rows(spark, tables_dir, tagged), target, by_month=True)
    if not written:
        log.info("no rows to export; serving copy left as it was")
    return spark.read.parquet(target).select(*SERVING_COLUMNS)


def topic_document_counts(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """Sentences, documents and people each active topic reaches after the refresh."""
    return R.topic_document_counts(*_refresh(spark, tables_dir, tagged))


def approx_topic_person_counts(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """Estimated distinct people per active topic, with fixed memory per topic."""
    return R.approx_topic_person_counts(*_refresh(spark, tables_dir, tagged))


def topic_daily_counts(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """Tagged sentences and documents per active topic and creation day."""
    return R.topic_daily_counts(refreshed_rows(spark, tables_dir, tagged))


def topic_hits_per_person(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """Documents per person and topic, with the first time the person raised it."""
    return R.topic_hits_per_person(refreshed_rows(spark, tables_dir, tagged))


def sentiment_mix_per_topic(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """Sentiment distribution inside each active topic."""
    return R.sentiment_mix_per_topic(*_refresh(spark, tables_dir, tagged))


ACTIVE_TOPICS_SQL = "SELECT name, expression FROM topic_rulesets WHERE is_active"
MERGE_SENTENCE_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT source, source_id, sentence_pos, createdatetime, sentence_text FROM sentence_batch),
d AS (SELECT DISTINCT source, source_id FROM sentence_batch)
SELECT source, source_id, sentence_pos, createdatetime, sentence_text, true AS from_batch FROM b
UNION ALL
SELECT h.source, h.source_id, h.sentence_pos, h.createdatetime, h.sentence_text, false
FROM sentence_history h ANTI JOIN d USING (source, source_id)
"""


def sentence_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences, documents and people per creation day and source of the history."""
    return R.sentence_volume_by_day(read_table(spark, tables_dir, "sentence_history"))


def top_lemmas(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 verb lemmas found in the most history sentences."""
    return R.top_lemmas(read_table(spark, tables_dir, "sentence_history"), k)


SENTENCE_VOLUME_BY_DAY_SQL = """
SELECT CAST(createdatetime AS DATE) AS day, source, CAST(count(*) AS BIGINT) AS sentences,
       CAST(count(DISTINCT source_id) AS BIGINT) AS documents, CAST(count(DISTINCT person_id) AS BIGINT) AS persons
FROM sentence_history GROUP BY 1, 2
"""
TOP_LEMMAS_SQL = """
WITH l AS (SELECT DISTINCT source, source_id, sentence_pos, unnest(lemma) AS lemma FROM sentence_history),
c AS (SELECT lemma, CAST(count(*) AS BIGINT) AS sentences FROM l WHERE lemma IS NOT NULL GROUP BY lemma)
SELECT CAST(row_number() OVER (ORDER BY sentences DESC, lemma) AS INTEGER) AS rank, lemma, sentences
FROM c ORDER BY sentences DESC, lemma LIMIT 20
"""


def topic_source_mix(spark: SparkSession, tables_dir: str, tagged: str | None = None) -> DataFrame:
    """How each active topic's tagged sentences divide over emails, mentor notes and enrollment notes."""
    return R.topic_source_mix(*_refresh(spark, tables_dir, tagged))


def intent_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences and mean intent score per day and intent label of the history, to watch for drift."""
    return R.intent_mix_by_day(read_table(spark, tables_dir, "sentence_history"))


INTENT_MIX_BY_DAY_SQL = """
SELECT CAST(createdatetime AS DATE) AS day, intent_type, CAST(count(*) AS BIGINT) AS sentences,
       avg(CAST(intent_score AS DOUBLE)) AS mean_score
FROM sentence_history GROUP BY 1, 2
"""
