"""Vector and score arithmetic over array columns, evaluated in double precision."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.functions.shipping import ship_by_value

ship_by_value(__name__)

# Rows that a Python worker unpacks at a time, whatever the size of Arrow batches; 384 numbers each are about 3 MB.
BLOCK_ROWS = 1024


def dot_literal(vec: Column, query: Sequence[float]) -> Column:
    """Sum of element products of ``vec`` with a constant vector, in double.

    NULL for a NULL vector or element; a length mismatch also yields NULL.
    """
    return dot(vec, double_array_literal(query))


def double_array_literal(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` built from one SQL expression (one round trip, folded once)."""
    import math
    parts = []
    for x in values:
        x = float(x)
        if not math.isfinite(x):
            raise ValueError("vector literals must be finite")
        parts.append(f"{x!r}D")
    return F.expr("array(" + ", ".join(parts) + ")") if parts else F.array().cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    """Sum of element products of two array columns, in double."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(vec: Column) -> Column:
    """Square root of the sum of squares, in double; NULL for NULL."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def argmax_label(scores: Column, labels: Sequence[str], tie_order: Sequence[str] | None = None) -> Column:
    """Label of the largest score; ties go to the label that comes first in ``tie_order``.

    ``scores`` holds one score per label in ``labels`` order. NULL scores give NULL.
    """
    order = list(tie_order or labels)
    idx = [labels.index(name) for name in order]
    reordered = F.array(*[F.get(scores, i) for i in idx])
    pos = F.array_position(reordered, F.array_max(reordered))
    names = F.array(*[F.lit(n) for n in order])
    return F.when(scores.isNotNull() & (pos > 0), F.get(names, (pos - 1).cast("int")))


def softmax_max(logits: Column) -> Column:
    """exp(max) / sum(exp(x)): the softmax probability of the largest logit, computed stably."""
    top = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    return F.lit(1.0) / total


def log_sum_exp(logits: Column) -> Column:
    """ln(sum(exp(x))), computed stably."""
    top = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    return top + F.log(total)


def dot_products(vectors: pa.Array, matrix: np.ndarray) -> pa.Array:
    """For each of ``vectors``, its dot products with the rows of ``matrix``, in double precision.

    A null vector, a null or NaN element or a length other than the matrix's gives null. Blocks of ``BLOCK_ROWS`` vectors
    are turned into numbers one after another, and no vector becomes a Python object.
    """
    dim = matrix.shape[1] if matrix.size else -1

    def scores(block: pa.Array) -> pa.Array:
        known = np.asarray(pc.list_value_length(block).fill_null(-2)) == dim
        numbers = block.filter(pa.array(known)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        numbers = numbers.reshape(int(known.sum()), max(dim, 0))
        sound = ~np.isnan(numbers).any(axis=1)
        known[known] = sound
        products = numbers[sound] @ matrix.T if known.any() else np.zeros(0)
        ends = np.cumsum(np.where(known, len(matrix), 0))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(products.ravel()), mask=pa.array(~known))

    blocks = [scores(vectors.slice(start, BLOCK_ROWS)) for start in range(0, len(vectors), BLOCK_ROWS)]
    return pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.float64()))


def batch_dot(vec: Column, queries: Sequence[Sequence[float]]) -> Column:
    """``array<double>``: the dot product of ``vec`` with each query vector, in query order.

    One Arrow UDF scores rows against all queries by matrix products in double precision, instead of one interpreted
    array fold per query per row. A NULL vector, a NULL element or a length other than the queries' gives NULL.
    """
    matrix = np.asarray([[float(x) for x in q] for q in queries], dtype=np.float64)

    def score(vectors: pa.Array) -> pa.Array:
        return dot_products(vectors, matrix)

    return F.arrow_udf(score, T.ArrayType(T.DoubleType()))(vec)


def best_of_batch(shared, k: int):
    """A ``mapInArrow`` function: the ``k`` rows of each batch with the highest dot product for each query.

    ``shared`` broadcasts the queries' texts and their matrix. Queries are scored in blocks, so memory does
    not grow with their number.
    """
    def run(batches):
        import pyarrow as pa
        texts, matrix = shared.value
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = np.flatnonzero(sizes == matrix.shape[1])
            block = flat.reshape(len(rows), -1) if len(rows) == len(sizes) else np.array(
                [flat[o:o + matrix.shape[1]] for o in (np.cumsum(sizes) - sizes)[rows]]).reshape(len(rows), matrix.shape[1])
            sound = ~np.isnan(block).any(axis=1)
            rows, block = rows[sound], block[sound]
            if not len(rows):
                continue
            keys = [batch.column(c).to_pylist() for c in ("source", "source_id", "sentence_pos")]
            order = np.array(sorted(rows.tolist(), key=lambda i: tuple((v is not None, v) for v in (c[i] for c in keys))))
            block = block[np.searchsorted(rows, order)]
            for start in range(0, len(texts), 256):
                scores = matrix[start:start + 256] @ block.T
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # stable: ties keep the order of keys
                query = np.repeat(np.arange(start, start + len(best)), best.shape[1])
                at = order[best.ravel()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([texts[q] for q in query], pa.string()), *(batch.column(c).take(pa.array(at)) for c in range(3)),
                     pa.array(np.take_along_axis(scores, best, 1).ravel())],
                    names=["query_text", "source", "source_id", "sentence_pos", "score"])
    return run
