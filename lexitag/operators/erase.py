"""Take every row of some documents out of sentence tables, and say what was taken."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.operators.topics import DOC_KEY


def documents_of(person_id: int, *tables: DataFrame) -> DataFrame:
    """Distinct ``source, source_id`` of documents with at least one row of this person in any of the tables."""
    found = [t.where(F.col("person_id") == person_id).select(*DOC_KEY) for t in tables]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.distinct()


def without_documents(table: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of ``table`` that belong to none of ``documents``, as they are, repeats included."""
    return table.join(documents, list(DOC_KEY), "left_anti").select(*table.columns)


def erased_rows(tables: Mapping[str, DataFrame], documents: DataFrame) -> DataFrame:
    """``table_name, source, source_id, erased_rows``: what ``without_documents`` takes out of each table.

    Only the key columns are read. A table without rows of a document has no row for it.
    """
    keys = [t.select(F.lit(name).alias("table_name"), *DOC_KEY) for name, t in tables.items()]
    every = keys[0]
    for more in keys[1:]:
        every = every.union(more)
    return (every.join(documents, list(DOC_KEY), "left_semi").groupBy("table_name", *DOC_KEY)
            .agg(F.count(F.lit(1)).alias("erased_rows")))
