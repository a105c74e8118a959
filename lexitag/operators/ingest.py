"""Ingestion: resolve people behind emails, select changed notes and unify the three sources.

The sources keep their own column names; this module aligns them to one message table of
``source_id, source, createdatetime, person_id, type, data``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.functions.ids import ALIAS_DOMAIN, MAIN_DOMAIN, normalize_address, parse_person_ref
from lexitag.functions.text import clean_html
from lexitag.operators.joins import find_hot_keys, salted_join
from lexitag.operators.window import as_date, in_days, midnight

ADDRESS_COLUMNS = ("email", "school_email", "default_email", "business_email", "home_email", "alt_email")
SOURCES = ("EMAIL", "MENTOR", "ENROLLMENT")
# Mentor note type that is a bulk mailing, not a conversation with the student.
BULK_NOTE_TYPE = "Mass Email"
ENROLLMENT_TYPE = "Enrollment Note"
FROM_STUDENT, TO_STUDENT = "Email from Student", "Email to Student"
MESSAGE_COLUMNS = ("source_id", "source", "createdatetime", "person_id", "type", "data")


def date_window(df: DataFrame, ts_col: str, start, end) -> DataFrame:
    """Rows whose ``ts_col`` falls on a day from ``start`` to ``end``, both inclusive."""
    return df.where(in_days(F.col(ts_col), start, end))


def changed_since(df: DataFrame, created_col: str, modified_col: str, start, end,
                  lookback_days: int = 90) -> DataFrame:
    """Rows modified in the window and created after midnight of ``start - lookback_days``."""
    cutoff = midnight(as_date(start) - dt.timedelta(days=lookback_days))
    return df.where(in_days(F.col(modified_col), start, end) & (F.col(created_col) > cutoff))


def content_filter(df: DataFrame, text_col: str | None = None, type_col: str | None = None,
                   exclude: Sequence[str] = ()) -> DataFrame:
    """Rows with text of at least one character and, when ``type_col`` is given, a type that is
    present and not in ``exclude``."""
    cond = F.lit(True)
    if text_col:
        cond = cond & (F.length(text_col) >= 1)
    if type_col:
        cond = cond & F.col(type_col).isNotNull() & ~F.col(type_col).isin(list(exclude))
    return df.where(cond)


def unpivot_addresses(contacts: DataFrame, id_col: str = "person_id",
                      address_cols: Sequence[str] = ADDRESS_COLUMNS) -> DataFrame:
    """One ``(person_id, raw)`` row per non-empty address of every row with a person id."""
    addresses = F.filter(F.array(*[F.col(c) for c in address_cols]),
                         lambda a: a.isNotNull() & (a != F.lit("")))
    return (contacts.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("person_id"), F.explode(addresses).alias("raw")))


def address_person_map(contacts: DataFrame, id_col: str = "person_id",
                       address_cols: Sequence[str] = ADDRESS_COLUMNS,
                       alias: str = ALIAS_DOMAIN, main: str = MAIN_DOMAIN) -> DataFrame:
    """One row per normalized address with the smallest person id that gives it.

    Deduplicating here is what keeps the later email join from fanning out. The min is a
    partial aggregate, so repeated or shared addresses are combined before the shuffle.
    """
    return (unpivot_addresses(contacts, id_col, address_cols)
            .select(normalize_address(F.col("raw"), alias, main).alias("address"), "person_id")
            .groupBy("address").agg(F.min("person_id").alias("person_id")))


def student_address(alias: str = ALIAS_DOMAIN, main: str = MAIN_DOMAIN):
    """Normalized student-side address: sender when incoming = 1, else recipient."""
    raw = F.when(F.col("incoming") == 1, F.col("from_address")).otherwise(F.col("to_address"))
    return normalize_address(raw, alias, main)


def email_direction():
    return F.when(F.col("incoming") == 1, F.lit(FROM_STUDENT)).otherwise(F.lit(TO_STUDENT))


def emails_in_window(emails: DataFrame, start, end) -> DataFrame:
    return date_window(emails, "created_date", start, end)


def email_person_match(emails: DataFrame, addresses: DataFrame, start, end,
                       keep_body: bool = False, hot_share: float | None = 0.05) -> DataFrame:
    """Emails of the window joined to their person through the student-side address.

    Unmatched emails and NULL addresses drop out of the inner join; repeated email rows stay.
    A shared mailbox can own a large share of the mail; addresses above ``hot_share`` of the
    window's emails are salted by email id (``salted_join``) so no task receives all of them.
    ``hot_share=None`` skips the detection and leaves skew to adaptive execution.
    """
    cols = ["id", "created_date", "person_id", "incoming", email_direction().alias("type")]
    if keep_body:
        cols.append("html_body")
    mail = emails_in_window(emails, start, end).withColumn("address", student_address())
    hot = find_hot_keys(mail.select("address"), "address", hot_share) if hot_share else []
    return salted_join(mail, addresses, "address", "inner", hot, salt_by=["id"]).select(*cols)


def unmatched_emails(emails: DataFrame, addresses: DataFrame, start, end,
                     hot_share: float | None = 0.05) -> DataFrame:
    """Distinct emails of the window whose student address is NULL or unknown to the directory."""
    mail = emails_in_window(emails, start, end).select("id", "created_date", student_address().alias("address"))
    hot = find_hot_keys(mail.select("address"), "address", hot_share) if hot_share else []
    return (salted_join(mail, addresses.select("address"), "address", "left_anti", hot, salt_by=["id"])
            .dropDuplicates(["id"])
            .select("id", "created_date", "address"))


def changed_enrollment_notes(notes: DataFrame, start, end, lookback_days: int = 90) -> DataFrame:
    """Notes edited in the window and created after midnight of ``start - lookback_days``."""
    changed = changed_since(notes, "created_at", "last_modified", start, end, lookback_days)
    return (content_filter(changed, "discuss_notes")
            .select("id", "created_at", "last_modified",
                    parse_person_ref(F.col("person_ref")).alias("person_id"), "discuss_notes"))


def bad_person_refs(mentor: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Notes whose person reference is not a readable person id (NULL and blank included)."""
    def bad(df, source):
        return (df.where(parse_person_ref(F.col("person_ref")).isNull())
                .select(F.lit(source).alias("source"), "id", "person_ref"))
    return bad(mentor, "MENTOR").unionByName(bad(enrollment, "ENROLLMENT"))


def unified_messages(emails: DataFrame, contacts: DataFrame, mentor: DataFrame,
                     enrollment: DataFrame, start, end, mode: str = "incremental",
                     lookback_days: int = 90, addresses: DataFrame | None = None) -> DataFrame:
    """Union the three sources of a window into one message table with cleaned text.

    ``mode`` is ``incremental`` (enrollment notes edited in the window, within the lookback) or
    ``backfill`` (enrollment notes created in the window). Repeated rows are kept. Cleaning is
    applied once, after the union, so the plan has a single Python evaluation node.
    """
    if mode not in ("incremental", "backfill"):
        raise ValueError("mode must be 'incremental' or 'backfill'")
    if addresses is None:
        addresses = address_person_map(contacts)
    mail = (email_person_match(emails, addresses, start, end, keep_body=True)
            .select(F.col("id").alias("source_id"), F.lit("EMAIL").alias("source"),
                    F.col("created_date").alias("createdatetime"), "person_id", "type",
                    F.col("html_body").alias("raw")))
    notes = (content_filter(date_window(mentor, "created_at", start, end), type_col="note_type",
                            exclude=[BULK_NOTE_TYPE])
             .select(F.col("id").alias("source_id"), F.lit("MENTOR").alias("source"),
                     F.col("created_at").alias("createdatetime"),
                     parse_person_ref(F.col("person_ref")).alias("person_id"),
                     F.col("note_type").alias("type"), F.col("note_text").alias("raw")))
    if mode == "incremental":
        enr = changed_enrollment_notes(enrollment, start, end, lookback_days)
    else:
        enr = (content_filter(date_window(enrollment, "created_at", start, end), "discuss_notes")
               .select("id", "created_at", parse_person_ref(F.col("person_ref")).alias("person_id"),
                       "discuss_notes"))
    enr = enr.select(F.col("id").alias("source_id"), F.lit("ENROLLMENT").alias("source"),
                     F.col("created_at").alias("createdatetime"), "person_id",
                     F.lit(ENROLLMENT_TYPE).alias("type"), F.col("discuss_notes").alias("raw"))
    return (mail.unionByName(notes).unionByName(enr)
            .select(*MESSAGE_COLUMNS[:-1], clean_html(F.col("raw")).alias("data")))


def source_counts(messages: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Messages per source, listing every source in ``sources`` (zero when it has none)."""
    spark = messages.sparkSession
    names = spark.createDataFrame([(s,) for s in sources], "source string")
    counts = messages.groupBy("source").agg(F.count(F.lit(1)).alias("messages"))
    return (names.join(F.broadcast(counts), "source", "left")
            .select("source", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")))


def conform_types(messages: DataFrame, time_format: str | None = None) -> DataFrame:
    """Cast a message table whose time or person id arrived as text.

    Unreadable values become NULL instead of failing the job (``try_to_timestamp``, and the
    whole-number rule of ``parse_person_ref``).
    """
    out = messages
    if dict(messages.dtypes).get("createdatetime") == "string":
        ts = (F.try_to_timestamp(F.col("createdatetime"), F.lit(time_format)) if time_format
              else F.try_to_timestamp(F.col("createdatetime")))
        out = out.withColumn("createdatetime", ts.cast("timestamp_ntz"))
    if dict(messages.dtypes).get("person_id") == "string":
        out = out.withColumn("person_id", parse_person_ref(F.col("person_id")))
    return out
