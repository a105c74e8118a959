"""Near-duplicate documents by SimHash, with links found by meeting in the middle.

Two fingerprints that differ in few bits have a common variant half way between them. So every distinct
fingerprint emits all its variants within half the allowed distance, and rows that meet on a variant are
candidates. With an odd limit, one block of bits is set aside at a time: some block holds one of the
differing bits, and the others then have an even number of differences left to halve.

Equal fingerprints are one row before anything is emitted. Fingerprints that meet on a variant are
verified in the order of the sorted shuffle, and a large meeting yields a spanning set of links,
not all pairs, so groups of thousands of near copies stay cheap.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.llm.batches import with_columns
from lexitag.llm.components import connected_components
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Blocks of bits that are set aside in turn when the distance limit is odd.
BLOCKS = 3


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64 bits, each set when more than half of the shingles' XXH64 hashes have it set.

    Shingles are ``words`` neighbouring words joined by a space, A-Z in lower case, repeats included. A shorter
    text is one shingle; a text without words gives 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    starts, at = [], 0
    for part in parts:
        starts.append(at)
        at += len(part) + 1
    ends = [*(s - 1 for s in starts[words:]), len(joined)] if len(parts) >= words else [len(joined)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts, ends)], repeat(seed)),
                         dtype=">u8", count=len(ends))
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(ends)).tobytes(), "big")


def fingerprints(df: DataFrame, text: str = "text", output: str = "fingerprint", words: int = 3) -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit integer; all other columns pass through."""
    def make():
        def run(texts: pa.Array):
            made = np.array([fingerprint(t, words) for t in texts.to_pylist()], dtype=np.uint64)
            return [pa.array(made.view(np.int64))]
        return run
    return with_columns(df, [text], [T.StructField(output, T.LongType())], make)


def variant_masks(limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits to keep and bits to flip for every variant that a fingerprint emits, for a distance ``limit``."""
    blocks = np.array_split(np.arange(64), BLOCKS) if limit % 2 else [np.array([], dtype=int)]
    keep, flip = [], []
    for block in blocks:
        kept = [b for b in range(64) if b not in set(block.tolist())]
        mask = sum(1 << b for b in kept)
        for radius in range(limit // 2 + 1):
            for bits in combinations(kept, radius):
                keep.append(mask)
                flip.append(sum(1 << b for b in bits))
    return np.array(keep, dtype=np.uint64), np.array(flip, dtype=np.uint64)


def spanning_links(group: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Links that connect whatever fingerprints of ``group`` are within ``limit``, directly or through others."""
    links, rest = [], group
    while len(rest):
        open_, rest = [rest[0]], rest[1:]
        while open_ and len(rest):
            at = open_.pop()
            near = np.bitwise_count(rest ^ at) <= limit
            found = rest[near]
            links += [(int(at), int(other)) for other in found]
            open_ += list(found)
            rest = rest[~near]
    return links


def _links(limit: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def of_runs(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        """Verified links within runs of equal keys; pairs of a small run are compared side by side."""
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
        size = np.repeat(ends - starts, ends - starts)
        small = size <= 16
        found = []
        for step in range(1, min(16, int(size.max(initial=1)))):
            same = (keys[step:] == keys[:-step]) & small[step:]
            a, b = prints[step:][same], prints[:-step][same]
            near = (np.bitwise_count(a ^ b) <= limit) & (a != b)
            found.append(np.stack([a[near], b[near]]))
        for i in np.flatnonzero(ends - starts > 16):
            links = spanning_links(np.unique(prints[starts[i]:ends[i]]), limit)
            found.append(np.array(links, dtype=np.uint64).reshape(-1, 2).T)
        pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1) if found else np.empty((2, 0), np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(p).view(np.int64)) for p in pairs], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, prints = (batch.column(c).to_numpy().view(np.uint64) for c in (0, 1))
            waiting.append((keys, prints))
            if keys[0] == keys[-1] or sum(len(w[0]) for w in waiting) < 200_000:
                continue
            keys, prints = (np.concatenate(x) for x in zip(*waiting))
            last = int(np.searchsorted(keys.view(np.int64), keys.view(np.int64)[-1]))  # the last run may go on
            if last:
                yield of_runs(keys[:last], prints[:last])
            waiting = [(keys[last:], prints[last:])]
        if waiting:
            yield of_runs(*(np.concatenate(x) for x in zip(*waiting)))

    return run


def near_links(prints: DataFrame, limit: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``limit`` bits apart (a table of distinct ``fingerprint``).

    Not every such pair is a row, but every one is connected by rows.
    """
    keep, flip = variant_masks(limit)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(own), 2000):
                part = own[start:start + 2000]
                keys = (part[:, None] & keep[None, :]) ^ flip[None, :]
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)),
                                                  pa.array(np.repeat(part, len(keep)).view(np.int64))],
                                                 names=["key", "fingerprint"])

    variants = prints.select("fingerprint").mapInArrow(emit, "key long, fingerprint long")
    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(_links(limit), "a long, b long")


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3,
                    limit: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``df``.

    Documents whose fingerprints differ in at most ``limit`` bits are linked, and ``component_id`` is the
    smallest id that links reach. Missing and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows give repeated results; a row without an id belongs to its component but never names
    it. Other columns are not read.
    """
    rows = df.select(df[doc_id].alias("doc_id"), df[text].alias("text"))
    marked = stored(fingerprints(rows, words=words).select("doc_id", "fingerprint"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(near_links(distinct, limit))
    grouped = (distinct.join(found, distinct["fingerprint"] == found["node"], "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3,
                         limit: int = 3) -> DataFrame:
    """The rows of ``df`` whose id names their group of near duplicates, with all their columns."""
    groups = near_duplicates(df, text, doc_id, words, limit)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    return df.join(kept, df[doc_id].eqNullSafe(kept["__kept"]), "left_semi")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
