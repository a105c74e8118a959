"""Ingestion jobs: people behind emails, changed notes, unified messages and the sentences table.

The daily job ingests one day in incremental mode and replaces that day's partition, so a rerun
is idempotent. The backfill cuts a period into ranges, empties the target once, then writes one
range at a time and records each finished range, so a stopped backfill resumes at the first
unfinished range and overwrites whatever part of it was written before the stop.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.functions.text import clean_html
from lexitag.operators import ingest as I
from lexitag.operators import segment as G
from lexitag.operators.window import as_date, backfill_ranges as cut_ranges, range_number, ranges_frame, yesterday_utc
from lexitag.session import new_run_dir, path_exists
from lexitag.sources.sinks import write_append, write_overwrite, write_partition
from lexitag.sources.tables import SENTENCES_SCHEMA, empty_table, read_table

log = logging.getLogger(__name__)

# Example reporting window and daily run used by the jobs' defaults.
WINDOW_START, WINDOW_END = "2023-03-01", "2023-03-31"
EXAMPLE_DAY = "2023-03-15"
# Backfill period and number of ranges.
BACKFILL_START, BACKFILL_END, BACKFILL_RANGES = "2022-06-01", "2023-06-01", 6
# Whole period for the sentences-table job.
PERIOD_START, PERIOD_END = "2022-06-01", "2023-05-31"
SENTENCE_COLUMNS = ["source_id", "source", "createdatetime", "person_id", "type", "sentence_text", "sentence_pos"]


def _sources(spark, tables_dir):
    return {name: read_table(spark, tables_dir, name)
            for name in ("email_messages", "contact_directory", "mentor_notes", "enrollment_notes")}


def messages(spark, tables_dir, start, end, mode) -> DataFrame:
    """Unified messages of a window, the first step shared by the ingestion jobs."""
    s = _sources(spark, tables_dir)
    return I.unified_messages(s["email_messages"], s["contact_directory"], s["mentor_notes"],
                              s["enrollment_notes"], start, end, mode)


def address_person_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized contact address with the one person it resolves to."""
    return I.address_person_map(read_table(spark, tables_dir, "contact_directory"))


def email_person_match(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Emails of the window with the person behind their student-side address."""
    addresses = address_person_map(spark, tables_dir)
    return I.email_person_match(read_table(spark, tables_dir, "email_messages"), addresses, start, end)


def unmatched_emails(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END,
                     target: str | None = None) -> DataFrame:
    """Quarantine of the window's emails whose student address matches nobody; written, then read back."""
    addresses = address_person_map(spark, tables_dir)
    out = I.unmatched_emails(read_table(spark, tables_dir, "email_messages"), addresses, start, end)
    target = target or new_run_dir(spark, "unmatched_emails")
    write_overwrite(out, target)
    return spark.read.parquet(target)


def changed_enrollment_notes(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END,
                             lookback_days: int = 90) -> DataFrame:
    """Enrollment notes an incremental run must re-ingest."""
    notes = I.changed_enrollment_notes(read_table(spark, tables_dir, "enrollment_notes"), start, end, lookback_days)
    return notes.select("id", "created_at", "last_modified", "person_id")


def bad_person_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes whose person reference is not a person id."""
    return I.bad_person_refs(read_table(spark, tables_dir, "mentor_notes"),
                             read_table(spark, tables_dir, "enrollment_notes"))


def clean_html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of every stored email body, one row per email id."""
    emails = read_table(spark, tables_dir, "email_messages").dropDuplicates(["id"])
    return emails.select("id", clean_html(F.col("html_body")).alias("clean_text"))


def unified_messages(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END,
                     mode: str = "incremental") -> DataFrame:
    """Emails, mentor notes and enrollment notes of the window as one message table."""
    return messages(spark, tables_dir, start, end, mode)


def ingest_row_counts(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END,
                      mode: str = "incremental") -> DataFrame:
    """Messages per source in one ingestion run."""
    return I.source_counts(messages(spark, tables_dir, start, end, mode))


def backfill_ranges(spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                    n: int = BACKFILL_RANGES) -> DataFrame:
    """The backfill's date ranges with the number of emails each will ingest."""
    emails = read_table(spark, tables_dir, "email_messages")
    counts = (emails.select(range_number(F.col("created_date"), start, end, n).alias("range_no"))
              .where(F.col("range_no").isNotNull()).groupBy("range_no").agg(F.count(F.lit(1)).alias("emails")))
    return (ranges_frame(spark, start, end, n).join(F.broadcast(counts), "range_no", "left")
            .select("range_no", "range_start", "range_end",
                    F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails")))


def sentence_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mentor note cut into ordered fragments at runs of end punctuation."""
    notes = G.clean_notes(read_table(spark, tables_dir, "mentor_notes"))
    return G.sentence_fragments(notes, "id", "text").select("id", F.col("frag_pos").cast("int"), "fragment")


def merge_short_fragments(spark: SparkSession, tables_dir: str, min_words: int = 11) -> DataFrame:
    """Every mentor note's fragments merged into sentences of at least ``min_words`` words."""
    notes = G.clean_notes(read_table(spark, tables_dir, "mentor_notes"))
    out = G.merged_sentences(notes, "text", min_words, keep=("id",))
    return out.select("id", F.col("sentence_pos").cast("int"), "sentence_text")


def message_sentences(spark: SparkSession, tables_dir: str, start=PERIOD_START, end=PERIOD_END,
                      mode: str = "backfill") -> DataFrame:
    """The sentences table of an ingestion over the whole period."""
    return G.message_sentences(messages(spark, tables_dir, start, end, mode))


def _count_by_source(df: DataFrame, name: str):
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(F.col("source") == s).alias(s) for s in I.SOURCES])
    return observed, obs


def run_daily_ingest(spark: SparkSession, tables_dir: str, target: str, day=None) -> dt.date:
    """Ingest day ``day`` (yesterday in UTC by default) and replace that day's partition of ``target``."""
    day = as_date(day) if day is not None else yesterday_utc()
    msgs, obs = _count_by_source(messages(spark, tables_dir, day, day, "incremental"), "daily_messages")
    write_partition(G.message_sentences(msgs), target, "ingest_day", day)
    log.info("daily ingest %s: messages per source %s", day, obs.get)
    return day


def daily_ingest(spark: SparkSession, tables_dir: str, day=EXAMPLE_DAY, target: str | None = None) -> DataFrame:
    """Run the daily ingestion for ``day`` and return the rows written for it."""
    target = target or new_run_dir(spark, "sentences")
    day = run_daily_ingest(spark, tables_dir, target, day)
    schema = T.StructType(SENTENCES_SCHEMA.fields + [T.StructField("ingest_day", T.DateType())])
    return (spark.read.schema(schema).parquet(target).where(F.col("ingest_day") == F.lit(day))
            .select(*SENTENCE_COLUMNS))


PROGRESS = ("start date, `end` date, n int, range_no int, range_start date, range_end date, "
            "finished_at timestamp_ntz, version string")


def _completed_ranges(spark, progress: str, start, end, n, version: str) -> set[int]:
    if not path_exists(spark, progress):
        return set()
    done = (spark.read.schema(PROGRESS).parquet(progress)
            .where((F.col("start") == F.lit(as_date(start))) & (F.col("end") == F.lit(as_date(end)))
                   & (F.col("n") == n) & (F.coalesce("version", F.lit("")) == version))
            .select("range_no").distinct().collect())
    return {r[0] for r in done}


def run_backfill(spark: SparkSession, tables_dir: str, target: str, start=BACKFILL_START, end=BACKFILL_END,
                 n: int = BACKFILL_RANGES, max_ranges: int | None = None, progress: str | None = None,
                 prepare: Callable[[DataFrame], DataFrame] = lambda sentences: sentences, version: str = "") -> list[int]:
    """Backfill ``start..end`` into ``target`` one range at a time; returns the ranges run now.

    Finished ranges are recorded in ``progress`` (``target + '_ranges'`` by default). A fresh
    backfill empties this record and then the target; a resumed one keeps finished ranges and
    replaces the partition of the first unfinished range, dropping any partial output. A backfill
    whose ranges are all finished starts afresh.
    ``max_ranges`` bounds how many ranges this call runs. ``prepare`` turns each range's sentences into the rows
    to write, for example by enriching them. ``version`` names what ``prepare`` uses, such as a model: ranges that were
    finished under another version are not kept, so versions never mix.
    """
    progress = progress or f"{target.rstrip('/')}_ranges"
    done = _completed_ranges(spark, progress, start, end, n, version)
    if not done or len(done) == n:
        done = set()
        write_overwrite(spark.createDataFrame([], PROGRESS), progress)
        write_overwrite(prepare(empty_table(spark, SENTENCES_SCHEMA)).withColumn("range_no", F.lit(0)), target, ["range_no"])
    ran = []
    for k, lo, hi in cut_ranges(start, end, n):
        if k in done:
            continue
        if max_ranges is not None and len(ran) >= max_ranges:
            break
        msgs, obs = _count_by_source(messages(spark, tables_dir, lo, hi, "backfill"), f"backfill_{k}")
        write_partition(prepare(G.message_sentences(msgs)), target, "range_no", k)
        record = spark.createDataFrame(
            [(as_date(start), as_date(end), n, k, lo, hi, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), version)],
            PROGRESS)
        write_append(record, progress)
        log.info("backfill range %d (%s..%s): messages per source %s", k, lo, hi, obs.get)
        ran.append(k)
    return ran


def read_sentences(spark: SparkSession, target: str) -> DataFrame:
    """The sentences table of a backfill target (declared schema, so an empty table reads too)."""
    schema = T.StructType(SENTENCES_SCHEMA.fields + [T.StructField("range_no", T.IntegerType())])
    return spark.read.schema(schema).parquet(target).select(*SENTENCE_COLUMNS)


def backfill_ingest(spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END,
                    n: int = BACKFILL_RANGES, target: str | None = None) -> DataFrame:
    """Backfill the period in ``n`` sequential ranges and return the sentences table."""
    target = target or new_run_dir(spark, "backfill")
    run_backfill(spark, tables_dir, target, start, end, n)
    return read_sentences(spark, target)


ADDRESS_PERSON_MAP_SQL = """
WITH a AS (
  SELECT person_id, unnest([email, school_email, default_email, business_email, home_email, alt_email]) AS raw
  FROM contact_directory WHERE person_id IS NOT NULL)
SELECT replace(lower(raw), '@my.campus.example.edu', '@campus.example.edu') AS address, min(person_id) AS person_id
FROM a WHERE raw IS NOT NULL AND raw <> '' GROUP BY 1
"""
_MAP_CTE = """
a AS (
  SELECT person_id, unnest([email, school_email, default_email, business_email, home_email, alt_email]) AS raw
  FROM contact_directory WHERE person_id IS NOT NULL),
m AS (
  SELECT replace(lower(raw), '@my.campus.example.edu', '@campus.example.edu') AS address, min(person_id) AS person_id
  FROM a WHERE raw IS NOT NULL AND raw <> '' GROUP BY 1),
w AS (
  SELECT *, replace(lower(CASE WHEN incoming = 1 THEN from_address ELSE to_address END),
                    '@my.campus.example.edu', '@campus.example.edu') AS address
  FROM email_messages
  WHERE created_date >= TIMESTAMP '2023-03-01 00:00:00' AND created_date < TIMESTAMP '2023-04-01 00:00:00')
"""
EMAIL_PERSON_MATCH_SQL = "WITH " + _MAP_CTE + """
SELECT w.id, w.created_date, m.person_id, w.incoming,
       CASE WHEN w.incoming = 1 THEN 'Email from Student' ELSE 'Email to Student' END AS type
FROM w JOIN m USING (address)
"""
UNMATCHED_EMAILS_SQL = "WITH " + _MAP_CTE + """
SELECT DISTINCT w.id, w.created_date, w.address FROM w WHERE w.address IS NULL OR w.address NOT IN (SELECT address FROM m)
"""
_PERSON = "CASE WHEN regexp_matches(trim(person_ref), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(person_ref) AS BIGINT) END"
CHANGED_ENROLLMENT_NOTES_SQL = f"""
SELECT id, created_at, last_modified, {_PERSON} AS person_id FROM enrollment_notes
WHERE last_modified >= TIMESTAMP '2023-03-01 00:00:00' AND last_modified < TIMESTAMP '2023-04-01 00:00:00'
  AND created_at > TIMESTAMP '2022-12-01 00:00:00' AND length(discuss_notes) >= 1
"""
BAD_PERSON_REFS_SQL = f"""
SELECT 'MENTOR' AS source, id, person_ref FROM mentor_notes WHERE ({_PERSON}) IS NULL
UNION ALL
SELECT 'ENROLLMENT' AS source, id, person_ref FROM enrollment_notes WHERE ({_PERSON}) IS NULL
"""
INGEST_ROW_COUNTS_SQL = "WITH " + _MAP_CTE + f""",
c AS (
  SELECT 'EMAIL' AS source, count(*) AS n FROM w JOIN m USING (address)
  UNION ALL
  SELECT 'MENTOR', count(*) FROM mentor_notes
  WHERE created_at >= TIMESTAMP '2023-03-01 00:00:00' AND created_at < TIMESTAMP '2023-04-01 00:00:00'
    AND note_type IS NOT NULL AND note_type <> 'Mass Email'
  UNION ALL
  SELECT 'ENROLLMENT', count(*) FROM enrollment_notes
  WHERE last_modified >= TIMESTAMP '2023-03-01 00:00:00' AND last_modified < TIMESTAMP '2023-04-01 00:00:00'
    AND created_at > TIMESTAMP '2022-12-01 00:00:00' AND length(discuss_notes) >= 1)
SELECT source, CAST(n AS BIGINT) AS messages FROM c
"""
BACKFILL_RANGES_SQL = """
WITH r(range_no, range_start, range_end) AS (VALUES
  (1, DATE '2022-06-01', DATE '2022-07-31'), (2, DATE '2022-08-01', DATE '2022-09-29'),
  (3, DATE '2022-09-30', DATE '2022-11-28'), (4, DATE '2022-11-29', DATE '2023-01-27'),
  (5, DATE '2023-01-28', DATE '2023-03-28'), (6, DATE '2023-03-29', DATE '2023-06-01'))
SELECT CAST(r.range_no AS INTEGER) AS range_no, r.range_start, r.range_end,
       CAST(count(e.id) AS BIGINT) AS emails
FROM r LEFT JOIN email_messages e
  ON CAST(e.created_date AS DATE) BETWEEN r.range_start AND r.range_end
GROUP BY 1, 2, 3
"""


def unmatched_address_counts(spark: SparkSession, tables_dir: str, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Distinct dropped emails per unknown student address (NULL for a missing one), to fix the directory."""
    addresses = address_person_map(spark, tables_dir)
    dropped = I.unmatched_emails(read_table(spark, tables_dir, "email_messages"), addresses, start, end)
    return (dropped.groupBy("address")
            .agg(F.count(F.lit(1)).alias("emails"), F.min("created_date").alias("first_seen"),
                 F.max("created_date").alias("last_seen")))


UNMATCHED_ADDRESS_COUNTS_SQL = "WITH " + _MAP_CTE + """,
u AS (SELECT DISTINCT w.id, w.created_date, w.address FROM w
      WHERE w.address IS NULL OR w.address NOT IN (SELECT address FROM m))
SELECT address, CAST(count(*) AS BIGINT) AS emails, min(created_date) AS first_seen, max(created_date) AS last_seen
FROM u GROUP BY address
"""
