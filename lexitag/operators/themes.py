"""Themes: sentences grouped by the direction of their embeddings (spherical k-means).

The centres start from a bounded sample, where they are spread out and settled in memory. From there on every pass reads all
vectors: each task assigns its rows and sends one sum per theme, so a pass shuffles a few rows per task, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Distinct vectors that the centres start from.
SAMPLE = 5_000
#: Passes over all vectors stop when at most this share of them changes its theme.
SETTLED = 0.01
MAX_PASSES = 100


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors that have a direction, and these vectors scaled to unit length, in double precision."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(sizes == sizes.max(initial=0)) if sizes.any() else np.empty(0, np.int64)
    if not len(places):
        return places, np.empty((0, 0))
    block = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(places), -1)
    lengths = np.sqrt((block * block).sum(axis=1))
    sound = np.isfinite(lengths) & (lengths > 0)
    return places[sound], block[sound] / lengths[sound, None]


def _normal(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-300)


def first_centres(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """``k`` centres for distinct unit vectors, or as many as there are: spread out first, then moved until they settle."""
    if len(sample) <= k:
        return sample
    draw = np.random.default_rng(seed)
    chosen = [int(draw.integers(len(sample)))]
    distance = np.full(len(sample), np.inf)
    while len(chosen) < k:  # farther vectors are likelier
        distance = np.minimum(distance, np.maximum(1 - sample @ sample[chosen[-1]], 0))
        distance[chosen] = 0
        chosen.append(int(draw.choice(len(sample), p=distance / distance.sum())))
    centres, last = sample[chosen], None
    for _ in range(MAX_PASSES):
        theme = np.argmax(sample @ centres.T, axis=1)
        if last is not None and (theme == last).all():
            break
        last = theme
        for t in np.unique(theme):
            centres[t] = _normal(sample[theme == t].sum(axis=0, keepdims=True))[0]
    return centres


def _start(vectors: DataFrame, column: str, k: int) -> np.ndarray:
    """Centres from ``SAMPLE`` distinct vectors, chosen by hash: the same on every run, and no matter how often each is repeated."""
    hashed = vectors.select(F.xxhash64(column).alias("hash"), column)
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE)
    sample = hashed.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).orderBy("hash").select(column).toArrow()
    units = unit_vectors(sample[column].combine_chunks())[1]
    _, distinct = np.unique(units.round(6), axis=0, return_index=True)
    return first_centres(units[np.sort(distinct)], k)


def _pass_over(vectors: DataFrame, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum and size of each theme under the centres ``now``, and how many rows had another theme under ``before``."""
    k, width = now.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, moved = np.zeros((k, width)), np.zeros(k), 0
        for batch in batches:
            block = unit_vectors(batch.column(0))[1]
            if len(block):
                theme = np.argmax(block @ now.T, axis=1)
                moved += int((theme != np.argmax(block @ before.T, axis=1)).sum())
                sizes += np.bincount(theme, minlength=k)
                for t in np.unique(theme):
                    sums[t] += block[theme == t].sum(axis=0)
        values = np.r_[sums.ravel(), sizes, moved]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    added = vectors.mapInArrow(count, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(k * width + k + 1)
    values[added["place"].to_numpy()] = added["value"].to_numpy()
    return values[:k * width].reshape(k, width), values[k * width:-1], int(values[-1])


def _farthest(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The unit vector that is least similar to its nearest centre."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = unit_vectors(batch.column(0))[1]
            if len(block):
                best = (block @ centres.T).max(axis=1)
                at = int(best.argmin())
                yield pa.RecordBatch.from_arrays([pa.array([best[at]]), pa.array([block[at]], pa.list_(pa.float64()))],
                                                 names=["similarity", "unit"])

    return np.array(vectors.mapInArrow(find, "similarity double, unit array<double>").orderBy("similarity", "unit").first()["unit"])


def theme_centres(vectors: DataFrame, column: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres that give each row its theme, and the centres of the themes that result.

    The two agree for all but ``SETTLED`` of the rows. A theme that loses all its rows starts again at the row that fits worst.
    """
    vectors = vectors.select(column)
    now = _start(vectors, column, k)
    if not len(now):
        return now, now
    sums, sizes, _ = _pass_over(vectors, now, now)
    for _ in range(MAX_PASSES):
        centres = _normal(sums)
        empty = np.flatnonzero(sizes == 0)
        if len(empty):
            centres[empty] = now[empty]
            centres[empty[0]] = _farthest(vectors, now)
        sums, new_sizes, moved = _pass_over(vectors, now, centres)
        if not len(empty) and moved <= SETTLED * sizes.sum():
            return now, centres
        now, sizes = centres, new_sizes
    raise RuntimeError(f"themes did not settle in {MAX_PASSES} passes")


def with_themes(rows: DataFrame, column: str, k: int) -> DataFrame:
    """``rows`` without ``column``, but with ``theme`` (from 1) and ``similarity`` to the theme's centre.

    There are ``k`` themes, or as many as there are distinct directions if that is fewer, and each has rows. Rows whose vector is
    NULL, all zeros or not finite have no direction and are left out. Equal vectors have the same theme, and lengths don't matter.
    """
    choose, centres = theme_centres(rows, column, k)
    kept = [f for f in rows.schema.fields if f.name != column]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, block = unit_vectors(batch.column(column))
            if len(places):
                theme = np.argmax(block @ choose.T, axis=1)
                own = [batch.column(f.name).take(pa.array(places)) for f in kept]
                yield pa.RecordBatch.from_arrays([*own, pa.array(theme + 1, pa.int32()), pa.array((block * centres[theme]).sum(axis=1))],
                                                 names=[*[f.name for f in kept], "theme", "similarity"])

    return rows.mapInArrow(assign, T.StructType([*kept, T.StructField("theme", T.IntegerType()), T.StructField("similarity", T.DoubleType())]))


def theme_report(themes: DataFrame, shown: int = 3) -> DataFrame:
    """``theme, n, typical``: size of each theme and its ``shown`` most typical sentence texts, largest theme first.

    ``themes`` has ``theme, similarity, sentence_text``. Repeated texts are shown once.
    """
    sizes = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("n"))
    texts = themes.groupBy("theme", "sentence_text").agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy("theme").orderBy(F.desc("similarity"), "sentence_text")
    typical = (texts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= shown).groupBy("theme")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "sentence_text")))["sentence_text"].alias("typical")))
    return sizes.join(typical, "theme").select("theme", "n", "typical").orderBy(F.desc("n"), "theme")
