"""Audit how the wording of sources differs, term by term and source by source.

Terms are counted in numpy by length. A term of up to eight bytes is packed into one 64-bit word and one of up to sixteen
into two, so that a radix sort of numbers brings equal terms together; longer terms are sorted as bytes, in a bucket
for each length. Only distinct terms of a few megabytes of text leave a task, with their counts.

Everything after the counting is exact integer arithmetic on Spark tables. Terms that neither of two sources uses
differ by the same amount, and those that one uses depend on their count only, so a comparison of two sources reads the
terms they share and, for the rest, how many terms have each count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexitag.llm.batches import slices
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text that are counted together.
COUNTED_BYTES = 16_000_000
#: Shares are whole numbers of this part of one.
UNIT = 1_000_000_000


def _letters() -> np.ndarray:
    """For each byte, what it becomes in a term (A-Z in lower case), or zero if it ends a term."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


LETTERS = _letters()


def radix_order(numbers: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """Order that sorts unsigned 64-bit numbers, sixteen bits at a time from the lowest; ties stay as in ``order``."""
    order = np.arange(len(numbers)) if order is None else order
    varying = np.bitwise_or.reduce(numbers ^ numbers[0]) if len(numbers) else 0
    for shift in range(0, 64, 16):
        if int(varying) >> shift & 0xFFFF:
            digit = (numbers >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each ``start`` as one number, the first byte highest, padded with zeros."""
    number = np.zeros(len(start), dtype=np.uint64)
    for i in range(8):
        byte = codes[np.minimum(start + i, len(codes) - 1)].astype(np.uint64)
        number |= np.where(length > i, byte, np.uint64(0)) << np.uint64(56 - 8 * i)
    return number


def _buckets(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bucket of lengths: an order that brings equal terms together, and where a new term begins in it."""
    short, middle = np.flatnonzero(length <= 8), np.flatnonzero((length > 8) & (length <= 16))
    number = _packed(codes, start[short], length[short])
    order = radix_order(number)
    yield short[order], np.diff(number[order], prepend=~number[order[:1]]) != 0
    high, low = _packed(codes, start[middle], length[middle]), _packed(codes, start[middle] + 8, length[middle] - 8)
    order = radix_order(high, radix_order(low))
    yield middle[order], (np.diff(high[order], prepend=~high[order[:1]]) != 0) | (np.diff(low[order], prepend=low[order[:1]]) != 0)
    rest = np.flatnonzero(length > 16)
    by_length = rest[np.argsort(length[rest], kind="stable")]
    for same in np.split(by_length, np.flatnonzero(np.diff(length[by_length])) + 1):
        if len(same):
            size = int(length[same[0]])
            texts = np.lib.stride_tricks.sliding_window_view(codes, size)[start[same]].view(f"V{size}").ravel()
            order = np.argsort(texts.view(f"S{size}"), kind="stable")  # no term holds a zero byte
            yield same[order], np.r_[True, texts[order][1:] != texts[order][:-1]]


def counted_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """``group, term, documents, occurrences`` of each distinct term of each group of texts, a part for each bucket."""
    data = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    codes = LETTERS[np.frombuffer(b"\0".join([b"", *data, b""]), dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(codes != 0))
    start, length = edges[::2] + 1, edges[1::2] - edges[::2]
    if not len(start):
        return
    ends = np.cumsum([len(d) + 1 for d in data])
    doc = np.searchsorted(ends, start, side="right")
    for order, new in _buckets(codes, start, length):
        if not len(order):
            continue
        term, docs = np.cumsum(new) - 1, doc[order]
        # equal terms lie together in the order of their texts, so their rows of one text do too
        first = np.flatnonzero(new | (np.diff(docs, prepend=-1) != 0))
        times = np.diff(np.r_[first, len(order)])
        place = term[first] * (int(groups.max()) + 1) + groups[docs[first]]
        by_place = np.argsort(place, kind="stable")
        begins = np.flatnonzero(np.diff(place[by_place], prepend=-1))
        shown = order[first[by_place[begins]]]
        names = [codes[a:b].tobytes() for a, b in zip(start[shown].tolist(), (start[shown] + length[shown]).tolist())]
        yield (groups[doc[shown]], pa.array(names, pa.binary()).cast(pa.string()), np.diff(np.r_[begins, len(place)]),
               np.add.reduceat(times[by_place], begins))


def term_counts(df: DataFrame) -> DataFrame:
    """``lang, source, term, documents, n``: documents that hold each term, and how often it occurs in them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ["text"], COUNTED_BYTES):
                names: dict[tuple[str, str], int] = {}
                pairs = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
                groups = np.array([names.setdefault(pair, len(names)) for pair in pairs], dtype=np.int64)
                langs, sources = (pa.array(x, pa.string()) for x in zip(*names))
                for group, term, documents, n in counted_terms(part.column("text"), groups):
                    yield pa.RecordBatch.from_arrays([langs.take(pa.array(group)), sources.take(pa.array(group)), term,
                                                      pa.array(documents.astype(np.int64)), pa.array(n.astype(np.int64))],
                                                     names=["lang", "source", "term", "documents", "n"])

    return (df.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, documents long, n long")
            .groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in whole parts of ``UNIT``, plus one."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    wide = (n + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    """How far two shares are apart, in relation to their size."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(df: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources of a language differ, and by which terms.

    A term is a run of letters A-Z and of all characters beyond ASCII; only A-Z are lower-cased. A language keeps
    the terms of at least ``min_documents`` of its documents. The share of a term is smoothed by two occurrences, so it is
    never zero. Part ``pair`` compares each source with every other one of its language: ``value`` is the gap between
    their shares, summed over all kept terms. Part ``term`` names the ``top`` terms that a source uses more than its
    language does, by the same gap. Ranks start at 1 in each source and part; ties go to the smaller item.

    A missing text, language or source is an empty one. A source without terms is compared like any other. Repeated rows
    count each time. Other columns are not read. An empty table gives no rows.
    """
    docs = df.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
            .where(F.col("documents") >= min_documents).drop("documents"))
    used = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own"))
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "own", "terms", "lang_total"]))
    groups = stored(groups.withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    q = _share("lang_n", "lang_total", "terms")
    found = (shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "p", q.alias("q"))
             .where("p > q").withColumn("value", _gap(F.col("p"), F.col("q"))).drop("p", "q"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    found = found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)

    # each pair once, the smaller source first: as if neither used a term, then what used terms change
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.select("lang", "source", "none", "terms").join(other, "lang")
    idle = _gap(F.col("none"), F.col("item_none"))
    often = shares.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("times"))
    alone = (often.join(other, "lang").where("source <> item")
             .select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
                     (F.col("times") * (_gap(F.col("p"), F.col("item_none")) - idle)).alias("change")))
    left = shares.select("lang", "term", "source", "none", "p")
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("none").alias("item_none"), F.col("p").alias("item_p"))
    both = left.join(right, ["lang", "term"]).where("source < item").select("lang", "source", "item", (
        _gap(F.col("p"), F.col("item_p")) - _gap(F.col("p"), F.col("item_none")) - _gap(F.col("none"), F.col("item_p")) + idle).alias("change"))
    start = pairs.where("source < item").select("lang", "source", "item", F.coalesce(F.col("terms") * idle, F.lit(0)).alias("change"))
    total = (start.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("change").alias("value")))
    mirrored = total.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")))).alias("x"), "value")
    mirrored = mirrored.select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    return mirrored.withColumn("rank", F.row_number().over(ranks)).unionByName(found)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of the documents are apart in each language, and the terms that set each source apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


#: The same result as document_source_divergence, for DuckDB.
DOCUMENT_SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
grid AS (
    SELECT s.lang, s.source, k.term, l.v, count(w.term) AS n,
           1 + 1000000000::HUGEINT * (k.n + 2) // (l.total::HUGEINT + 2 * l.v) AS q
    FROM sources s JOIN kept k USING (lang) JOIN langs l USING (lang)
    LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
    GROUP BY s.lang, s.source, k.term, k.n, l.v, l.total),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 2 * v) AS p FROM grid),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY a.lang, a.source, b.source),
rows AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM rows)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
