"""Nearest neighbours by inner product, with one vantage-point tree per shard of vectors.

A tree halves its points by their distance to a chosen one. The triangle inequality then tells how near
the other half can be at best, so that a search may skip it. Skipping is relaxed by a factor: with 1
the search is exact, larger values skip more and may miss neighbours.

Adding one coordinate gives all vectors of the table the same length. Euclidean distance then orders them as
the inner product does, which is what the triangle inequality needs.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors in one tree, points below which a tree is not split further, and queries searched together.
SHARD_ROWS, LEAF_ROWS, BLOCK_QUERIES = 25_000, 400, 20_000


class VantageTree:
    """A vantage-point tree over the rows of ``points``, searched for many queries at once."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_ROWS):
        self.points = points
        self.root = self._build(np.arange(len(points)), leaf)

    def _build(self, rows: np.ndarray, leaf: int):
        if len(rows) <= leaf:
            return rows
        centre = self.points[rows].mean(axis=0)
        far = rows[np.argmax(np.linalg.norm(self.points[rows] - centre, axis=1))]
        distance = np.linalg.norm(self.points[rows] - self.points[far], axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        near, rest = order[:half], order[half:]
        return (far, distance[near].max(), distance[rest].min(), self._build(rows[near], leaf),
                self._build(rows[rest], leaf))

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> np.ndarray:
        """Rows of the ``k`` points with the largest inner product for each query; ties go to the earlier row.

        All points must have the same length. Where there are fewer than ``k``, the rest is -1.
        """
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        length = np.linalg.norm(self.points[:1])
        squares = (queries * queries).sum(axis=1) + length ** 2
        slack = 1e-7 + 1e-12 * length  # for rounding

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                scores = np.concatenate([best[asked], queries[asked] @ self.points[node].T], axis=1)
                found = np.concatenate([rows[asked], np.broadcast_to(node, (len(asked), len(node)))], axis=1)
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                least = np.take_along_axis(scores, top, 1).min(axis=1)
                tied = np.flatnonzero((scores >= least[:, None]).sum(axis=1) > k)
                top[tied] = np.lexsort((found[tied], -scores[tied]), axis=1)[:, :k]
                best[asked], rows[asked] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
                return
            point, inner_end, outer_start, inner, outer = node
            distance = np.linalg.norm(queries[asked] - self.points[point], axis=1)
            inside = distance < (inner_end + outer_start) / 2
            visit(inner, asked[inside])
            visit(outer, asked[~inside])
            # the distance of a point with the least score that still counts: beyond it, a half is skipped
            reach = np.sqrt(np.maximum(squares[asked] - 2 * best[asked].min(axis=1), 0)) / relax + slack
            visit(outer, asked[inside & (outer_start - distance <= reach)])
            visit(inner, asked[~inside & (distance - inner_end <= reach)])

        visit(self.root, np.arange(len(queries)))
        return rows


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _search_shard(k: int, relax: float, longest: float):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, points = vectors["id"].to_numpy(), _matrix(vectors["v"])
        asked, asking = queries["id"].to_numpy(), _matrix(queries["v"])
        # of equal vectors only the k + 1 with the smallest ids can be among a query's nearest
        order = np.lexsort((ids, *points.T))
        ids, points = ids[order], points[order]
        new = np.r_[True, (points[1:] != points[:-1]).any(axis=1)]
        start = np.flatnonzero(new)
        size = np.diff(np.r_[start, len(ids)])
        by_id = np.argsort(ids[start], kind="stable")  # so that ties go to the smaller id
        start, size = start[by_id], size[by_id]
        distinct = points[start]
        lift = np.sqrt(np.maximum(longest ** 2 - (distinct ** 2).sum(1), 0))
        tree = VantageTree(np.column_stack([distinct, lift]))
        found = tree.search(np.column_stack([asking, np.zeros(len(asking))]), min(k + 1, len(distinct)), relax)
        out_q, out_v, out_s = [], [], []
        for query, vector, near in zip(asked, asking, found):
            near = near[near >= 0]
            scores = (distinct[near] * vector).sum(axis=1)
            copies = np.minimum(size[near], k + 1)
            rows = np.repeat(start[near] - np.r_[0, np.cumsum(copies)[:-1]], copies) + np.arange(copies.sum())
            scores, own = np.repeat(scores, copies), ids[rows]
            other = own != query
            scores, own = scores[other], own[other]
            top = np.lexsort((own, -scores))[:k]
            out_q.append(np.full(len(top), query))
            out_v.append(own[top])
            out_s.append(scores[top])
        return pa.table([np.concatenate(out_q), np.concatenate(out_v), np.concatenate(out_s)], schema=schema)

    return run


def nearest_neighbours(df: DataFrame, is_query, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                       relax: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    ``is_query`` is a condition on ``df`` that picks the queries; candidates are all rows with another id. Scores are
    inner products of the original vectors in double precision, ties go to the smaller id. Vectors that
    are missing, zero, of another length than most, or hold missing or non-finite numbers take no part, nor do
    rows without an id. A query with fewer than ``k`` candidates gets them all. ``relax`` is the factor by
    which trees skip more than the triangle inequality allows; 1 is exact. Larger factors suit vectors of equal
    length only: a single long vector moves all queries away from all others, and most neighbours are missed.
    """
    numbers = df[vector].cast("array<double>")
    sound = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    length = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    vectors = stored(df.where(df[vec_id].isNotNull() & sound).select(
        df[vec_id].cast("long").alias("id"), numbers.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.size(numbers).alias("n"), length.alias("length")).where("length > 0"), "vectors")
    sizes = (vectors.groupBy("n").agg(F.count(F.lit(1)).alias("rows"), F.max("length").alias("longest"),
                                      F.count_if("asks").alias("asking")).orderBy(F.desc("rows"), "n").first())
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return df.sparkSession.createDataFrame([], empty)
    shards, blocks = math.ceil(sizes["rows"] / SHARD_ROWS), max(1, math.ceil(sizes["asking"] / BLOCK_QUERIES))
    usable = vectors.where(F.col("n") == sizes["n"])

    def part(count: int, seed: int):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    points = usable.select("id", "v", part(shards, 1).alias("shard"), every(blocks).alias("block"))
    queries = usable.where("asks").select("id", "v", part(blocks, 2).alias("block"), every(shards).alias("shard"))
    found = (points.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(_search_shard(k, relax, sizes["longest"]), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, relax: float = 1.0) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, relax=relax)
