"""Cut a long plan by writing an intermediate table to the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexitag.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps reuse it, also after an executor is lost."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
