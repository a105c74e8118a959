"""Run a vectorised Python function over Arrow batches while every other column passes through.

Rows are handed over in slices of a few megabytes of text, so a batch of very long documents
needs no more memory than a batch of short ones.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of input columns that one call of a batch function sees, unless a single row is larger.
SLICE_BYTES = 4_000_000

#: Code that runs on executors travels with the task, so that only the driver needs this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slices(batch: pa.RecordBatch, columns: Sequence[str], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``columns`` hold about ``limit`` bytes in each part."""
    size = sum(batch.column(c).get_total_buffer_size() for c in columns) if batch.num_rows else 0
    rows = max(1, int(batch.num_rows * limit / max(size, 1)))
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if part.num_rows > 1 and sum(part.column(c).nbytes for c in columns) > 4 * limit:
            half = part.num_rows // 2
            yield from slices(pa.RecordBatch.from_arrays([pa.concat_arrays([x]) for x in part.slice(0, half).columns],
                                                         schema=part.schema), columns, limit)
            yield from slices(pa.RecordBatch.from_arrays([pa.concat_arrays([x]) for x in part.slice(half).columns],
                                                         schema=part.schema), columns, limit)
        else:
            yield part


def with_columns(df: DataFrame, inputs: Sequence[str], fields: Sequence[T.StructField],
                 make: Callable[[], Callable[..., Sequence[pa.Array]]]) -> DataFrame:
    """``df`` with new columns ``fields`` computed from the columns ``inputs``.

    ``make`` runs once per task and returns the batch function, so that costly set-up is not
    repeated per batch. A column that already has a new column's name is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    needed = list(dict.fromkeys([f.name for f in kept] + list(inputs)))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, inputs):
                made = function(*[part.column(c) for c in inputs])
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + list(made),
                                                 names=names + [f.name for f in fields])

    return df.select(*[df[c] for c in needed]).mapInArrow(run, T.StructType(kept + list(fields)))
