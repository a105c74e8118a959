"""Streaming jobs run to completion over the files present in a tables folder.

Each job starts its query, drains the files that are there (``availableNow``), stops, and then
starts again from the same checkpoint, the way a scheduled stream resumes; the second start
finds nothing new, and the sink holds every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitag.operators.topics import checked_active_topics
from lexitag.plans.tagging import KEY
from lexitag.session import is_directory, new_run_dir
from lexitag.sources.tables import read_table, table_path
from lexitag.streaming import jobs as J


def _source(spark, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter to stream table ``name`` from: its own folder, or its single file."""
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return path, None
    return tables_dir, f"{name}.parquet"


def _drain(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def stream_topic_tagging(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Tag the enriched batch as a stream, resume once from the checkpoint, return the tagged rows."""
    topics, vectors = checked_active_topics(read_table(spark, tables_dir, "topic_rulesets"),
                                            read_table(spark, tables_dir, "query_embeddings"))
    run = target or new_run_dir(spark, "stream_tagging")
    folder, pattern = _source(spark, tables_dir, "sentence_batch")
    _drain(lambda: J.start_topic_tagging(spark, folder, topics, vectors, f"{run}/tagged", f"{run}/_checkpoint",
                                         file_pattern=pattern))
    schema = "source string, source_id string, sentence_pos int, topics array<string>"
    return spark.read.schema(schema).parquet(f"{run}/tagged").select(*KEY, "topics")


def stream_note_sentences(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest mentor notes as a stream, resume once from the checkpoint, return their sentences."""
    run = target or new_run_dir(spark, "stream_notes")
    folder, pattern = _source(spark, tables_dir, "mentor_notes")
    _drain(lambda: J.start_note_sentences(spark, folder, f"{run}/sentences", f"{run}/_checkpoint",
                                          file_pattern=pattern))
    schema = ("source_id string, createdatetime timestamp_ntz, person_id bigint, type string, "
              "sentence_text string, sentence_pos int")
    return spark.read.schema(schema).parquet(f"{run}/sentences").select(*J.NOTE_SENTENCE_COLUMNS)
