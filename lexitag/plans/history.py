"""Jobs on the stored sentence tables as a whole: answered requests, themes, and erasing a person."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators import erase, replies, themes
from lexitag.operators.topics import merge_sentence_history
from lexitag.session import new_run_dir
from lexitag.sources.sinks import export_serving_copy, write_overwrite
from lexitag.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

#: Tables with sentences or parser output, all of which hold a person's words.
SENTENCE_TABLES = ("sentence_history", "sentence_batch", "history_tokens", "parsed_tokens")


def email_request_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request or question that a student emailed, with the next email to that student."""
    emails = read_table(spark, tables_dir, "sentence_history").where("source = 'EMAIL'")
    requests = emails.where("type = 'Email from Student' and intent_type <> 'statement'").select(
        "source_id", "sentence_pos", "person_id", "intent_type", F.col("createdatetime").alias("asked_at"))
    sent = emails.where("type = 'Email to Student'").select(
        "person_id", F.col("source_id").alias("reply_id"), F.col("createdatetime").alias("replied_at"))
    return replies.next_replies(requests, sent)


EMAIL_REQUEST_REPLIES_SQL = """
WITH r AS (SELECT source_id, sentence_pos, person_id, intent_type, createdatetime AS asked_at FROM sentence_history
           WHERE source = 'EMAIL' AND type = 'Email from Student' AND intent_type <> 'statement'),
s AS (SELECT person_id, createdatetime AS replied_at, min(source_id) AS reply_id FROM sentence_history
      WHERE source = 'EMAIL' AND type = 'Email to Student' GROUP BY ALL)
SELECT r.*, s.reply_id, s.replied_at FROM r ASOF LEFT JOIN s ON r.person_id = s.person_id AND r.asked_at < s.replied_at
"""


def sentence_themes(spark: SparkSession, tables_dir: str, k: int = 20, target: str | None = None) -> DataFrame:
    """The theme of every history sentence that has an embedding; size and most typical sentences of each theme are logged.

    The rows are written to ``target``, with their texts, so that the report and later readers don't compute them again.
    """
    target = target or new_run_dir(spark, "themes")
    key = ["source", "source_id", "sentence_pos"]
    rows = read_table(spark, tables_dir, "sentence_history").select(*key, "sentence_text", "embedding")
    write_overwrite(themes.with_themes(rows, "embedding", k), target)
    found = spark.read.parquet(target)
    for row in themes.theme_report(found).collect():  # one row per theme
        log.info("theme %d: %d sentences, such as %s", row["theme"], row["n"], row["typical"])
    return found.select(*key, "theme", "similarity")


def erase_person(spark: SparkSession, tables_dir: str, person_id: int = 7, target: str | None = None) -> DataFrame:
    """Erase a person's documents from all sentence tables and the serving copy; returns the rows erased per table and document.

    A document with any row of the person goes as a whole, since its rows are parts of one message. The remaining rows are
    written as tables of the same names to the folder ``target``, and the serving copy (``serving_copy``) is exported anew from them; no copy
    is written if nothing remains. The tables read stay as they are until the caller points readers at the new
    ones and deletes the old.
    """
    target = target or new_run_dir(spark, f"without-person-{person_id}")
    tables = {name: read_table(spark, tables_dir, name) for name in SENTENCE_TABLES}
    listed = f"{target.rstrip('/')}/erased_documents"
    write_overwrite(erase.documents_of(person_id, tables["sentence_history"], tables["sentence_batch"]), listed)
    documents = spark.read.schema("source string, source_id string").parquet(listed)
    for name, table in tables.items():
        write_overwrite(erase.without_documents(table, documents), table_path(target, name))
    history, batch = (spark.read.schema(SCHEMAS[name]).parquet(table_path(target, name)) for name in SENTENCE_TABLES[:2])
    export_serving_copy(merge_sentence_history(history, batch), table_path(target, "serving_copy"), by_month=True)
    return erase.erased_rows(tables, documents)


ERASE_PERSON_SQL = """
WITH d AS (SELECT source, source_id FROM sentence_history WHERE person_id = 7
           UNION SELECT source, source_id FROM sentence_batch WHERE person_id = 7),
t AS (SELECT 'sentence_history' AS table_name, source, source_id FROM sentence_history
      UNION ALL SELECT 'sentence_batch', source, source_id FROM sentence_batch
      UNION ALL SELECT 'history_tokens', source, source_id FROM history_tokens
      UNION ALL SELECT 'parsed_tokens', source, source_id FROM parsed_tokens)
SELECT table_name, source, source_id, count(*) AS erased_rows FROM t SEMI JOIN d USING (source, source_id) GROUP BY ALL
"""
