"""Writers: full replacement, partition replacement, ordered appends and the serving copy.

Jobs never overwrite a table they are reading; results go to a new location and are then
registered (``register_table``) so readers switch over in one catalog step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SERVING_COLUMNS = ("source_id", "source", "createdatetime", "person_id", "type", "sentence_text",
                   "sentence_pos", "sentiment", "intent_type", "agent", "lemma", "theme", "goal",
                   "beneficiary", "entities_related_to_lemma", "embedding")


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` (rows and schema)."""
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_partition(df: DataFrame, path: str, column: str, value, fmt: str = "parquet") -> None:
    """Replace the partition ``column=value`` of the table at ``path`` by exactly the rows of ``df``, also by none.

    ``df`` comes without the partition column. Other partitions stay, and a rerun is idempotent.
    """
    (df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
     .save(f"{path.rstrip('/')}/{column}={value}"))


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_bucketed(df: DataFrame, name: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` as catalog table ``name``, in ``buckets`` by ``keys`` and sorted in each.

    Tables with the same keys and number of buckets join on these keys without a shuffle. Rows are brought together by
    bucket first, so that every bucket is one file. Both the name and the path must be new.
    """
    placed = df.repartition(buckets, *keys)
    placed.write.format("parquet").option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point catalog table ``name`` (``table`` or ``database.table``) at ``path``; old data files stay.

    An existing table moves in one catalog step, so readers never meet a missing table.
    """
    quoted_name = ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
    quoted_path = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if spark.catalog.tableExists(quoted_name):
        spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION {quoted_path}")
        spark.sql(f"REFRESH TABLE {quoted_name}")
    else:
        spark.sql(f"CREATE TABLE {quoted_name} USING {fmt} LOCATION {quoted_path}")


def export_serving_copy(df: DataFrame, target: str, fmt: str = "parquet",
                        options: dict | None = None, by_month: bool = False) -> bool:
    """Fully refresh the serving copy with the 16 serving columns.

    Empty input leaves the target as it was and returns False. ``fmt`` and ``options`` select
    the writer, for example ``jdbc`` with ``truncate=true`` to keep the serving table's
    definition and indexes. ``by_month`` partitions a file-based copy by creation month
    (``created_month``), so searches with Source or Date conditions skip whole partitions.
    """
    from pyspark.sql import functions as F
    if by_month and fmt == "jdbc":
        raise ValueError("a JDBC serving table cannot be partitioned by month from here")
    if df.isEmpty():
        return False
    out = df.select(*SERVING_COLUMNS)
    if by_month:
        out = out.withColumn("created_month", F.trunc(F.to_date("createdatetime"), "month"))
    writer = out.write.mode("overwrite").format(fmt)
    if fmt != "jdbc":
        writer = writer.option("partitionOverwriteMode", "static")
    if by_month:
        writer = writer.partitionBy("created_month")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(target)
    return True


def write_batches(batches, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> int:
    """Empty the target once with the first batch, then append the others in order (by name).

    Returns the number of batches written.
    """
    count = 0
    for df in batches:
        if count == 0:
            write_overwrite(df, path, partition_by, fmt)
        else:
            write_append(df, path, partition_by, fmt)
        count += 1
    return count
