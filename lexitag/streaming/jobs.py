"""Continuous tagging and note ingestion with Structured Streaming.

Both streams read Parquet files as they land in a folder, in any order, and append to a
Parquet sink whose commit log, together with the checkpoint, makes each micro-batch land
exactly once: a stopped query restarted from its checkpoint neither loses nor repeats rows.
Tagging drops exact repeats by sentence key with streaming state (the key set lives in the
state store, which is checkpointed with the query). Note ingestion is stateless, so a note that
arrives long after it was written is processed like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitag.functions.ids import parse_person_ref
from lexitag.functions.text import clean_html
from lexitag.operators.ingest import BULK_NOTE_TYPE, content_filter
from lexitag.operators.segment import merged_sentences
from lexitag.operators.topics import tag_topics
from lexitag.sources.tables import SCHEMAS

KEY = ["source", "source_id", "sentence_pos"]
NOTE_SENTENCE_COLUMNS = ["source_id", "createdatetime", "person_id", "type", "sentence_text", "sentence_pos"]


def read_stream(spark: SparkSession, folder: str, table: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder`` with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, target: str, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def tagged_sentence_stream(sentences: DataFrame, topics: Sequence[tuple[str, Mapping]],
                           vectors: Mapping[str, Sequence[float]], repeat_bound: str | None = None) -> DataFrame:
    """Distinct sentences of a stream with their topic names.

    Without ``repeat_bound`` every key seen is kept in state, so a repeat arriving at any time is
    dropped. A bound such as ``"7 days"`` (repeats of a sentence arrive within that much event
    time of each other) lets the state expire, via ``dropDuplicatesWithinWatermark``.
    """
    if repeat_bound:
        # Watermarks need a zone-aware timestamp; the session time zone is UTC, so the instant is kept.
        timed = sentences.withColumn("__event_time", F.col("createdatetime").cast("timestamp"))
        distinct = (timed.withWatermark("__event_time", repeat_bound)
                    .dropDuplicatesWithinWatermark(KEY).drop("__event_time"))
    else:
        distinct = sentences.dropDuplicates(KEY)
    return tag_topics(distinct, topics, vectors).select(*KEY, "topics")


def start_topic_tagging(spark: SparkSession, folder: str, topics: Sequence[tuple[str, Mapping]],
                        vectors: Mapping[str, Sequence[float]], target: str, checkpoint: str,
                        file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, name: str | None = None,
                        repeat_bound: str | None = None) -> StreamingQuery:
    """Tag enriched sentences as their files arrive and append them to ``target``."""
    stream = read_stream(spark, folder, "sentence_batch", file_pattern, max_files_per_trigger)
    return _start(tagged_sentence_stream(stream, topics, vectors, repeat_bound), target, checkpoint,
                  available_now, name)


def note_sentence_stream(notes: DataFrame, min_words: int = 11) -> DataFrame:
    """Merged sentences of every mentor note that is not a bulk mailing."""
    kept = content_filter(notes, type_col="note_type", exclude=[BULK_NOTE_TYPE])
    cleaned = kept.select(F.col("id").alias("source_id"), F.col("created_at").alias("createdatetime"),
                          parse_person_ref(F.col("person_ref")).alias("person_id"),
                          F.col("note_type").alias("type"), clean_html(F.col("note_text")).alias("text"))
    out = merged_sentences(cleaned, "text", min_words, keep=("source_id", "createdatetime", "person_id", "type"))
    return out.select("source_id", "createdatetime", "person_id", "type", "sentence_text",
                      F.col("sentence_pos").cast("int"))


def start_note_sentences(spark: SparkSession, folder: str, target: str, checkpoint: str,
                         file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Ingest mentor notes as their files arrive, appending their sentences to ``target``."""
    stream = read_stream(spark, folder, "mentor_notes", file_pattern, max_files_per_trigger)
    return _start(note_sentence_stream(stream), target, checkpoint, available_now, name)
