"""Code length of texts under a byte model: prediction by partial matching.

The model is a trie of contexts: what followed the last six bytes, the last five, and so on, in all learned text. The
longest context that is known predicts the next byte. If it never saw that byte, the model pays for an escape and asks
the next shorter context, where the bytes that the longer one could have named are excluded. Each probability depends
on a byte and its context only, so both are one number (a gram), and equal grams are worked out once.

Nothing holds the whole model. Contexts that share their last three bytes lie in one shard, which is a trie of its own.
Documents are placed in blocks; a block sends each shard the distinct grams it wants answers for, and gets back their
probabilities. Only what followed contexts of up to two bytes is sent to all executors, at most 256 ** 3 counts.
Words and their counts travel the same way, for a comparison with a model of single words.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm.batches import slices
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of the longest context. A gram holds a context, nearest byte first, and the byte after it.
ORDER = 6
#: Bytes of the contexts that all executors know.
SHARED_ORDER = 2
#: Marks the end of a text, and fills the context of its first bytes. No word holds it.
END = b"\n"
#: Bytes of text in a block, and those looked at together.
BLOCK_BYTES, SLICE_BYTES = 24_000_000, 2_000_000
#: Distinct grams or words that a counting task holds before it passes them on.
HELD = 4_000_000
#: Blocks whose questions meet in one task per shard.
BLOCKS_TOGETHER = 1000

_MODEL = "shard int, grams array<long>, counts array<long>, words array<binary>, word_counts array<long>"


def words_of(texts: pa.Array) -> list[bytes]:
    """Words of each text, one space apart: runs without space, tab, line or page break, A-Z in lower case."""
    return [b" ".join((t or b"").lower().split()) for t in texts.cast(pa.binary()).to_pylist()]


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram at each byte of the texts (their words, then the end), and their sizes."""
    start = END * ORDER
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER + 1
    joined = bytes(7 - ORDER) + b"".join([start + text + END for text in texts])
    # eight bytes read as one number from each place on: the last is the gram's byte, those before it are the context
    windows = np.ndarray(max(0, len(joined) - 7), "<u8", joined, strides=(1,)).copy()
    last = windows >> 56
    windows <<= 8
    windows >>= 8 * (8 - ORDER)
    windows <<= 8
    windows |= last
    inside = np.ones(len(joined), dtype=bool)
    inside[(7 - ORDER + (np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
    return windows.view(np.int64)[inside[7:]], sizes - ORDER


def _listed(words: pa.Array) -> list[bytes]:
    """Arrow's words as Python's, by cutting their bytes: several times faster than ``to_pylist``."""
    if not len(words):
        return []
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    joined = words.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes()
    ends = (ends - ends[0]).tolist()
    return [joined[a:b] for a, b in zip(ends, ends[1:])]


def word_places(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of the texts, the place of each text's words among them, and how many words each text has.

    Each word is given with a space behind it.
    """
    joined = b"".join([text + b" " for text in texts if text])
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).astype(np.int32) + 1
    words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.r_[np.int32(0), ends]), pa.py_buffer(joined)])
    words = words.dictionary_encode()
    lengths = np.fromiter((text.count(b" ") + 1 if text else 0 for text in texts), np.int64, len(texts))
    return words.dictionary, words.indices.to_numpy(), lengths


def shorter(grams: np.ndarray) -> np.ndarray:
    """The grams without the farthest byte of their context."""
    return grams >> 16 << 8 | grams & 255


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of an ordered array begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_firsts(values)]


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, with the sums of their counts."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = _firsts(grams)
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


class Contexts:
    """What followed the contexts of one length: ordered grams with counts, and sums for each context.

    ``lower`` has the grams and counts of contexts one byte shorter. A shorter context counts in how many longer
    ones a byte followed, not how often, since it is asked only where the longer one had no answer.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, lower: tuple[np.ndarray, np.ndarray] | None):
        self.grams, self.counts = grams, counts
        first = _firsts(grams >> 8)
        self.names = grams[first] >> 8
        self.kinds = np.diff(np.r_[first, len(grams)])
        self.totals = np.add.reduceat(counts, first) if len(first) else counts
        #: What the next shorter context has counted for the bytes known here, which are excluded there.
        self.excluded = self.totals * 0
        if lower is not None and len(first):
            self.excluded = np.add.reduceat(lower[1][np.searchsorted(lower[0], shorter(grams))], first)

    @classmethod
    def restored(cls, fields: dict[str, np.ndarray]) -> Contexts:
        level = cls.__new__(cls)
        vars(level).update(fields)
        return level

    @staticmethod
    def place(names: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the asked names are in an ordered array, and which of them it has."""
        if not len(names):
            return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
        at = np.minimum(np.searchsorted(names, asked), len(names) - 1)
        return at, names[at] == asked


def context_trie(grams: np.ndarray, counts: np.ndarray, longest: int, shared: list[Contexts]) -> list[Contexts]:
    """Contexts of ``longest`` bytes, then those of each shorter length, down to where ``shared`` goes on."""
    levels = [(grams, counts)]
    while longest + 1 - len(levels) > len(shared):
        short, seen = np.unique(shorter(levels[-1][0]), return_counts=True)
        levels.append((short, seen))
    below = [*levels[1:], (shared[0].grams, shared[0].counts) if shared else None]
    return [Contexts(*level, lower) for level, lower in zip(levels, below)] + shared


def log10_probabilities(trie: list[Contexts], grams: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of each gram's last byte after its context."""
    result = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    excluded, excluded_kinds = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
    for level in trie:
        context, known = Contexts.place(level.names, grams >> 8)
        at, seen = Contexts.place(level.grams, grams)
        if len(level.names):
            total = np.where(known, level.totals[context] - excluded, 0)
            kinds = np.where(known, level.kinds[context] - excluded_kinds, 0)
            # half of every byte's first count pays for the escape
            hit, miss = np.flatnonzero(seen), np.flatnonzero(~seen & (kinds > 0))
            result[open_[hit]] += np.log10((level.counts[at[hit]] - 0.5) / total[hit])
            result[open_[miss]] += np.log10(kinds[miss] / (2 * total[miss]))
            excluded = np.where(known, level.excluded[context], 0)
            excluded_kinds = np.where(known, level.kinds[context], 0)
        left = ~seen
        open_, grams, excluded, excluded_kinds = open_[left], shorter(grams[left]), excluded[left], excluded_kinds[left]
    result[open_] -= np.log10(256 - excluded_kinds)
    return result


class Places:
    """Finds the places of many numbers in an ordered array, by two hash tables and a search for the rest."""

    def __init__(self, names: np.ndarray):
        self.names = names
        self.bits = max(1, (2 * len(names)).bit_length())
        self.tables = []
        left = np.arange(len(names), dtype=np.int32)
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            table = np.zeros(1 << self.bits, dtype=np.int32)
            slot = self._slot(names[left], factor)
            table[slot] = left
            self.tables.append((factor, table))
            left = left[table[slot] != left]

    def _slot(self, names: np.ndarray, factor: int) -> np.ndarray:
        slots = names.view(np.uint64) * np.uint64(factor)
        slots >>= np.uint64(64 - self.bits)
        return slots.view(np.int64)

    def find(self, asked: np.ndarray) -> np.ndarray:
        """Places of ``asked``, all of which must be there."""
        (first, table), (second, other) = self.tables
        place = table[self._slot(asked, first)]
        rest = np.flatnonzero(self.names[place] != asked)
        place[rest] = other[self._slot(asked[rest], second)]
        rest = rest[self.names[place[rest]] != asked[rest]]
        place[rest] = np.searchsorted(self.names, asked[rest])
        return place


def _dealt(grams: np.ndarray, words: list[bytes], shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of grams and of words by their shards, and where each shard begins in them."""
    near = (grams >> 8 * (ORDER + 1 - SHARED_ORDER - 1)).astype(np.uint64)  # the context's last three bytes
    of_gram = ((near * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
    of_word = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % shards
    bounds = [np.r_[0, np.cumsum(np.bincount(of, minlength=shards))].astype(np.int32) for of in (of_gram, of_word)]
    return np.argsort(of_gram, kind="stable"), np.argsort(of_word, kind="stable"), *bounds


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def _binary(words: list[bytes], order: np.ndarray) -> pa.Array:
    return pa.array(words, pa.binary()).take(pa.array(order))


def _count(shards: int):
    """A function that counts the grams and words of batches of texts, as rows of ``_MODEL``."""

    def rows(grams: np.ndarray, counts: np.ndarray, words: Counter) -> pa.RecordBatch:
        names, seen = list(words), np.fromiter(words.values(), np.int64, len(words))
        by_gram, by_word, gram_bounds, word_bounds = _dealt(grams, names, shards)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(shards, dtype=np.int32)), _lists(gram_bounds, pa.array(grams[by_gram])),
             _lists(gram_bounds, pa.array(counts[by_gram])), _lists(word_bounds, _binary(names, by_word)),
             _lists(word_bounds, pa.array(seen[by_word]))], names=["shard", "grams", "counts", "words", "word_counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, words, fresh = [], [], Counter(), 0
        for batch in batches:
            for part in slices(batch, ["text"], SLICE_BYTES):
                texts = words_of(part.column("text"))
                new = np.sort(grams_of(texts)[0])
                first = _firsts(new)
                grams.append(new[first])
                counts.append(np.diff(np.r_[first, len(new)]))
                names, places, _ = word_places(texts)
                for name, n in zip(_listed(names), np.bincount(places, minlength=len(names)).tolist()):
                    words[name] += n
                words[END] += len(texts)
                fresh += len(first)
                if fresh > HELD // 2:  # summed now and then, since each time costs as much as all that is held
                    total, seen = _summed(np.concatenate(grams), np.concatenate(counts))
                    grams, counts, fresh = [total], [seen], 0
                    if len(total) + len(words) > HELD:
                        yield rows(total, seen, words)
                        grams, counts, words = [], [], Counter()
        if grams:
            yield rows(*_summed(np.concatenate(grams), np.concatenate(counts)), words)

    return count


def _merge(rows: pa.Table) -> pa.Table:
    """All counts of one shard in one row."""
    grams, counts = _summed(*(rows[c].combine_chunks().flatten().to_numpy() for c in ("grams", "counts")))
    words: Counter = Counter()
    for word, n in zip(_listed(rows["words"].combine_chunks().flatten()), rows["word_counts"].combine_chunks().flatten().to_pylist()):
        words[word] += n
    return pa.table({"shard": rows["shard"][:1], "grams": [grams], "counts": [counts], "words": [list(words)],
                     "word_counts": [list(words.values())]}, schema=pa.schema([
                         ("shard", pa.int32()), ("grams", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                         ("words", pa.list_(pa.binary())), ("word_counts", pa.list_(pa.int64()))]))


def _near_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many longer contexts each gram with the longest shared context has in a shard."""
    for batch in batches:
        for grams in batch.column("grams"):
            short = grams.values.to_numpy()
            for _ in range(ORDER - SHARED_ORDER - 1):
                short = np.unique(shorter(short))
            short, seen = np.unique(shorter(short), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(short), pa.array(seen)], names=["gram", "n"])


def _blocks_distinct(docs: pa.Table) -> tuple[np.ndarray, list[bytes], list[tuple[np.ndarray, np.ndarray]]]:
    """Distinct grams and words of a block, in an order that depends on nothing else.

    Also, for each slice of the block, the places of its texts' words among these, and how many words each text has.
    """
    grams, fresh, words, places = [np.empty(0, np.int64)], 0, [], []
    for batch in docs.to_batches():
        for part in slices(batch, ["text"], SLICE_BYTES):
            texts = words_of(part.column("text"))
            grams.append(_distinct(grams_of(texts)[0]))
            names, *of_texts = word_places(texts)
            words.append(names)
            places.append(of_texts)
            fresh += len(grams[-1])
            if fresh > HELD // 2:
                grams, fresh = [_distinct(np.concatenate(grams))], 0
    encoded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    ranks = np.split(rank[encoded.indices.to_numpy()], np.cumsum([len(w) for w in words])[:-1])
    return (_distinct(np.concatenate(grams)), _listed(encoded.dictionary.take(pa.array(order))),
            [(of_slice[at], lengths) for of_slice, (at, lengths) in zip(ranks, places)])


def code_lengths(df: DataFrame, learned: Column) -> DataFrame:
    """``doc_id, learned, n_bytes, log10_probability, n_tokens, n_known, train_tokens, word_score`` for each row of ``df``.

    The model learns the column ``text`` of the rows for which ``learned`` is true, and gives every row the probability
    of its text, read as its words in lower case with one space between them, and an end. ``n_bytes`` is the size of what
    was read, so the code length in bits per byte is ``-log10_probability / log10(2) / n_bytes``.

    For comparison, ``word_score`` is the logarithm under a model of single words with half a count added to each;
    ``n_tokens`` counts the words and the end, ``n_known`` those that were learned, ``train_tokens`` all learned ones.

    A missing or empty text is an end alone. Repeated rows count and are scored each time. If nothing is learned, every
    byte has the probability 1/256. Other columns of ``df`` are not read, so their names cannot clash.
    """
    spark = df.sparkSession
    docs = df.select(F.col("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = math.ceil(size / BLOCK_BYTES) + 1, math.isqrt(size) // 300 + 8
    groups = math.ceil(blocks / BLOCKS_TOGETHER)

    counted = docs.where("learned").select("text").mapInArrow(_count(shards), _MODEL)
    model = stored(counted.groupBy("shard").applyInArrow(_merge, _MODEL), "byte-contexts")
    n_words, n_tokens = model.agg(F.sum(F.size("words")), F.sum(F.aggregate("word_counts", F.lit(0).cast("long"),
                                                                            lambda a, n: a + n))).first()
    near = model.select("grams").mapInArrow(_near_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    near = near.toArrow().sort_by("gram")  # at most 256 ** 3 rows
    shared = context_trie(near["gram"].to_numpy(), near["n"].to_numpy(), SHARED_ORDER, [])
    shared = spark.sparkContext.broadcast([vars(level) for level in shared])  # plain values, for executors without this package
    n_words, n_tokens, n_ends = n_words or 0, n_tokens or 0, docs.where("learned").count()

    placed = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), "*")

    def ask(docs: pa.Table) -> pa.Table:
        grams, words, _ = _blocks_distinct(docs)
        by_gram, by_word, gram_bounds, word_bounds = _dealt(grams, words, shards)
        return pa.table([pa.array(np.arange(shards, dtype=np.int32)), pa.array(np.repeat(docs["block"][0].as_py(), shards).astype(np.int32)),
                         _lists(gram_bounds, pa.array(grams[by_gram])), _lists(word_bounds, _binary(words, by_word))],
                        names=["shard", "block", "grams", "words"])

    def answer(model: pa.Table, asked: pa.Table) -> pa.Table:
        grams, counts = (model[c].combine_chunks().flatten().to_numpy() for c in ("grams", "counts"))
        trie = context_trie(grams, counts, ORDER, [Contexts.restored(level) for level in shared.value])
        known = dict(zip(_listed(model["words"].combine_chunks().flatten()),
                         model["word_counts"].combine_chunks().flatten().to_pylist()))
        logs, seen = [], []
        for grams, words in zip(asked["grams"], asked["words"]):
            logs.append(log10_probabilities(trie, grams.values.to_numpy()).astype(np.float32))
            seen.append([known.get(word, 0) for word in _listed(words.values)])
        return pa.table([asked["block"], asked["shard"], pa.array(logs, pa.list_(pa.float32())), pa.array(seen, pa.list_(pa.int64()))],
                        names=["block", "shard", "logs", "seen"])

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        grams, words, word_at = _blocks_distinct(docs)
        by_gram, by_word, *_ = _dealt(grams, words, shards)
        answers = answers.sort_by("shard")
        logs, seen = np.empty(len(grams), np.float32), np.empty(len(words), np.int64)
        logs[by_gram] = answers["logs"].combine_chunks().flatten().to_numpy()
        seen[by_word] = answers["seen"].combine_chunks().flatten().to_numpy()
        places, of_slices = Places(grams), iter(word_at)
        rare = n_tokens + 0.5 * (n_words + 1)
        word_logs = np.log10((seen + 0.5) / rare)
        made = []
        for batch in docs.to_batches():
            for part in slices(batch, ["text"], SLICE_BYTES):
                texts = words_of(part.column("text"))
                found, sizes = grams_of(texts)
                total = np.add.reduceat(logs[places.find(found)], np.cumsum(sizes) - sizes, dtype=np.float64)
                at, lengths = next(of_slices)
                of = np.repeat(np.arange(len(texts)), lengths)
                made.append(pa.table([
                    part.column("doc_id"), part.column("learned"), pa.array(sizes), pa.array(total), pa.array(lengths + 1),
                    pa.array(np.bincount(of, seen[at] > 0, len(texts)).astype(np.int64) + (n_ends > 0)),
                    pa.array(np.bincount(of, word_logs[at], len(texts)) + np.log10((n_ends + 0.5) / rare))],
                    names=["doc_id", "learned", "n_bytes", "log10_probability", "n_tokens", "n_known", "word_score"]))
        return pa.concat_tables(made)

    copies = model.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("together"), "*")
    asked = (placed.groupBy("block").applyInArrow(ask, "shard int, block int, grams array<long>, words array<binary>")
             .select((F.col("block") % groups).alias("together"), "*"))
    answers = (copies.groupBy("together", "shard").cogroup(asked.groupBy("together", "shard"))
               .applyInArrow(answer, "block int, shard int, logs array<float>, seen array<long>"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learned boolean, n_bytes long, log10_probability double, n_tokens long, n_known long, word_score double")
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_code_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a byte model of four fifths of them, beside that of a model of single words."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return code_lengths(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("word_score").alias("base_score"), F.col("log10_probability").alias("score"))
