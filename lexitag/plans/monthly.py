"""A tagged table in months, where a refresh rewrites only the months that a batch touches.

Readers use a view. Behind it is a version of the table: a catalog entry whose partitions, one per creation month, each have
a location of their own. A refresh writes the touched months to a new folder, adds a version that takes these from there and all others
from where they are, and points the view at it. So readers see all of a refresh or nothing, and no file is ever changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators import topics as T
from lexitag.session import new_run_dir
from lexitag.sources.tables import TAGGED_SCHEMA, empty_table, read_table

MONTH = "created_month"
#: Partition of rows without a creation time.
NO_MONTH = dt.date(1000, 1, 1)
_COLUMNS = [f.name for f in TAGGED_SCHEMA.fields]


def _month():
    return F.coalesce(F.trunc(F.to_date("createdatetime"), "month"), F.lit(NO_MONTH)).alias(MONTH)


def _months(df: DataFrame) -> set[dt.date]:
    return {r[0] for r in df.select(MONTH).distinct().collect()}


def month_locations(spark: SparkSession, version: str) -> dict[dt.date, str]:
    """Where each month of a version of the table is stored."""
    found = {}
    for row in spark.sql(f"SHOW PARTITIONS {version}").collect():
        month = row[0].split("=", 1)[1]
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {version} PARTITION ({MONTH} = DATE'{month}')")
        found[dt.date.fromisoformat(month)] = described.where("col_name = 'Location'").first()["data_type"]
    return found


def _state(spark: SparkSession, view: str) -> dict[str, str]:
    """Version and catalog fingerprint behind a view; nothing if there is no such view yet."""
    if not spark.catalog.tableExists(view):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}


def refresh_months(spark: SparkSession, view: str, batch: DataFrame, catalog: DataFrame, query_embeddings: DataFrame,
                   history: DataFrame | None = None, folder: str | None = None) -> set[dt.date]:
    """Merge ``batch`` into the tagged table behind ``view`` and return the months that were written.

    A document of the batch replaces all its old rows, in whatever month they are. While the active topics stay the same, the
    other months keep their files; after a change everything is tagged anew, because rules apply to old sentences too. The first
    call makes the view from ``history``. Invalid active topics stop the run before anything is written. Replaced versions
    stay in the catalog as ``<view>_<id>``: dropping one removes no files.
    """
    topics, vectors = T.checked_active_topics(catalog, query_embeddings)
    fingerprint = T.catalog_fingerprint(topics, vectors)
    state = _state(spark, view)
    old = spark.table(view) if state else (empty_table(spark, TAGGED_SCHEMA) if history is None else history)
    kept: dict[dt.date, str] = {}
    current = state.get("catalog_fingerprint") == fingerprint
    if current:
        documents = batch.select(*T.DOC_KEY).distinct()
        touched = _months(batch.select(_month())) | _months(old.join(documents, list(T.DOC_KEY), "left_semi"))
        kept = {month: path for month, path in month_locations(spark, state["version"]).items() if month not in touched}
        old = old.where(F.col(MONTH).isin(sorted(touched)))
        if not touched:
            return touched
    rows = T.refresh_tags(old.select(*_COLUMNS), batch, topics, vectors, history_is_current=current)

    folder = folder or new_run_dir(spark, "tagged-months")
    # brings a month's rows together for few files, and splits large months
    rows.select(*_COLUMNS, _month()).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(folder)
    written = _months(spark.read.schema(f"{MONTH} date").parquet(folder))

    version = f"{view}_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TAGGED_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {version} ({columns}, {MONTH} date) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{folder}'")
    places = {**kept, **{month: f"{folder}/{MONTH}={month.isoformat()}" for month in written}}
    if places:
        spark.sql(f"ALTER TABLE {version} ADD " + " ".join(
            f"PARTITION ({MONTH} = DATE'{month.isoformat()}') LOCATION '{path}'" for month, path in sorted(places.items())))
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('version' = '{version}', 'catalog_fingerprint' = '{fingerprint}') "
              f"AS SELECT * FROM {version}")
    return written


def topic_month_refresh(spark: SparkSession, tables_dir: str, view: str | None = None) -> DataFrame:
    """Rows of each month after the batch was merged into the tagged history, and whether the month had to be written.

    ``view`` names the tagged table of earlier runs; without it, one is made from the history first.
    """
    batch, catalog, vectors = (read_table(spark, tables_dir, name) for name in ("sentence_batch", "topic_rulesets", "query_embeddings"))
    view = view or f"tagged_months_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(view):
        refresh_months(spark, view, batch.limit(0), catalog, vectors, read_table(spark, tables_dir, "sentence_history"))
    written = refresh_months(spark, view, batch, catalog, vectors)
    return spark.table(view).groupBy(MONTH).agg(F.count(F.lit(1)).alias("sentences")).withColumn(
        "rewritten", F.col(MONTH).isin(sorted(written)))
