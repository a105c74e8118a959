"""SentencePiece encoding and decoding with a suffix array over the text.

Each batch's new words are concatenated and indexed by a suffix array. A binary search finds where every
piece of the vocabulary occurs; these occurrences are edges between text positions. Sorted by position, they are
relaxed from left to right: a position is reached by the one piece that fits the piece before it. Pieces never cross
from a word into the next space, so words are solved once and remembered in a bounded memory.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.llm.batches import with_columns
from lexitag.llm.merges import Neighbours
from lexitag.llm.token_counts import read_small_file
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Characters that are indexed together, and remembered words per task.
INDEX_CHARACTERS, CACHE_SIZE = 250_000, 250_000
#: Two to this power answers about neighbouring pieces are kept per task.
ANSWER_BITS = 21
WORDS = regex.compile(" +[^ ]+| +")


class SuffixIndex:
    """Suffixes of a text in the order of their first ``depth`` characters."""

    def __init__(self, codes: np.ndarray, depth: int):
        seen = np.zeros(int(codes.max(initial=0)) + 2, dtype=bool)
        seen[codes] = True
        letters = np.cumsum(seen)[codes]  # numbered from 1 in the order of their codes
        width = int(letters.max(initial=1)).bit_length()
        step = min(depth, 62 // width)  # so many letters fit into one number
        key = np.zeros(len(codes), dtype=np.int64)
        for i in range(step):
            key <<= width
            key[:max(0, len(codes) - i)] |= letters[i:]
        self.order = np.argsort(key)
        while step < depth:
            ordered = key[self.order]
            rank = np.empty_like(key)
            rank[self.order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
            key = rank * (len(codes) + 1)
            key[:-step] += rank[step:]
            self.order = np.argsort(key)
            step *= 2
        self.codes = np.r_[codes, np.full(depth, -1, codes.dtype)]

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 place in the order of the suffixes that start with each pattern (a row of codes)."""
        first, last = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), len(self.order), dtype=np.int64)
        for depth in range(patterns.shape[1]):
            rows = np.flatnonzero((lengths > depth) & (first < last))
            if not len(rows):
                break
            code = patterns[rows, depth]
            bounds = [self._bound(first[rows], last[rows], depth, code), self._bound(first[rows], last[rows], depth, code + 1)]
            first[rows], last[rows] = bounds
        return first, last

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, code: np.ndarray) -> np.ndarray:
        """First place in [low, high) whose suffix has at least ``code`` at ``depth``."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            less = open_ & (self.codes[self.order[np.minimum(middle, len(self.order) - 1)] + depth] < code)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low


class PieceEncoder:
    """Encodes and decodes texts as a SentencePiece BPE model does, without begin and end pieces."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        self.ids = {own.id_to_piece(i): i for i in ids
                    if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))}
        if own.encode("a  b") != own.encode("a b") and own.encode(" a") == own.encode("a"):
            raise ValueError("models that trim spaces are not supported")
        self.bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in ids if own.is_byte(i)}
        self.unknown = own.unk_id()
        self.texts = [bytes([int(own.id_to_piece(i)[3:5], 16)]) if own.is_byte(i) else b"" if own.is_control(i) else
                      own.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        ranks = {piece: -own.get_score(i) for piece, i in self.ids.items()}
        self.fits = Neighbours(lambda a, b: ranks.get(a + b), list)
        self.pieces = [*self.ids, *sorted({c for p in self.ids for c in p} - self.ids.keys())]
        self.id_of = np.array([self.ids.get(p, -1) for p in self.pieces] + [-1], dtype="<i4")
        self.lengths = np.array([len(p) for p in self.pieces])
        self.codes = np.zeros((len(self.pieces), self.lengths.max()), dtype=np.int64)
        for row, piece in zip(self.codes, self.pieces):
            row[:len(piece)] = [ord(c) for c in piece]
        self.asked = np.full(1 << ANSWER_BITS, -1, dtype=np.int64)
        self.answers = np.zeros(1 << ANSWER_BITS, dtype=bool)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two neighbours as they are; the number after the last piece is no piece.

        An answer is kept in the one place that its pair's hash names, until another pair needs that place.
        """
        pair = left * len(self.id_of) + right
        place = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ANSWER_BITS)).astype(np.int64)
        answer = self.answers[place]
        new = np.flatnonzero(self.asked[place] != pair)
        if len(new):
            names = [*self.pieces, ""]
            pairs, first, where = np.unique(pair[new], return_index=True, return_inverse=True)
            solved = np.array([self.fits.fit(names[a], names[b]) for a, b in zip(*(x.tolist() for x in divmod(pairs, len(names))))])
            answer[new] = solved[where]
            # of several pairs with one place, the last is kept in both arrays
            place, last = np.unique(place[new[first]][::-1], return_index=True)
            self.asked[place], self.answers[place] = pairs[::-1][last], solved[::-1][last]
        return answer

    def _solve(self, words: list[str]) -> None:
        """Encode new words, given without their first space, and remember them.

        Where no piece crosses a position, what follows does not depend on what comes before. All stretches
        between such positions are relaxed side by side, one character further at each step.
        """
        text = "\0".join([SPACE + w.replace(" ", SPACE) for w in words]) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        index = SuffixIndex(codes, self.codes.shape[1])
        first, last = index.ranges(self.codes, self.lengths)
        count = last - first
        piece = np.repeat(np.arange(len(count)), count)
        start = index.order[np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())]
        end = start + self.lengths[piece]

        positions = np.arange(len(codes) + 1)
        crossing = np.cumsum(np.bincount(start + 1, minlength=len(codes) + 2) - np.bincount(end, minlength=len(codes) + 2))
        free = crossing[:-1] == 0
        begin = np.maximum.accumulate(np.where(free, positions, 0))
        step = end - begin[end - 1]
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
        piece, start, end = piece[order], start[order], end[order]
        bounds = np.r_[0, np.cumsum(np.bincount(step))]
        before, last_piece = positions - 1, np.full(len(positions), len(self.pieces))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if low < high:
                found = low + np.flatnonzero(self._fit(last_piece[start[low:high]], piece[low:high]))
                before[end[found]], last_piece[end[found]] = start[found], piece[found]

        used = np.zeros(len(positions), dtype=bool)
        at = np.flatnonzero(free)
        while len(at):
            used[at] = True
            at = before[at[at > 0]]
            at = at[~used[at]]
        ends = np.flatnonzero(used)[1:]
        ids = self.id_of[last_piece[ends]]
        stops = np.cumsum([len(w) + 2 for w in words])  # behind the mark that ends each word
        sizes = np.ones(len(ends), dtype=np.int64)
        sizes[np.searchsorted(ends, stops)] = 0
        parts = {}
        for i in np.flatnonzero((ids < 0) & (sizes > 0)).tolist():  # characters outside the vocabulary
            parts[i] = [self.bytes.get(b, self.unknown) for b in text[ends[i] - 1].encode()] if self.bytes else [self.unknown]
            sizes[i] = len(parts[i])
        places = np.r_[0, np.cumsum(sizes)]
        ids = np.repeat(ids, sizes)
        for i, part in parts.items():
            ids[places[i]:places[i + 1]] = part
        data = ids.tobytes()
        cuts = (4 * places[np.searchsorted(ends, stops) + 1]).tolist()
        self.known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for a missing or empty one."""
        split = []
        for text in texts:
            text = (text or "").replace(SPACE, " ")
            words = text.split(" ") if text else []
            split.append([w[1:] for w in WORDS.findall(" " + text)] if "" in words else words)
        if len(self.known) > CACHE_SIZE:
            self.known, self.older = {}, self.known
        new, size = [], 0
        for word in set().union(*split) - self.known.keys():
            if word in self.older:
                self.known[word] = self.older[word]
                continue
            new.append(word)
            size += len(word) + 2
            if size > INDEX_CHARACTERS:
                self._solve(new)
                new, size = [], 0
        if new:
            self._solve(new)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), dtype="<i4") for words in split]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        parts = list(map([*self.texts, b""].__getitem__, pc.fill_null(ids.flatten(), -1).to_numpy().tolist()))
        ends = np.cumsum(lengths).tolist()
        return [b"".join(parts[a:b]).removeprefix(b" ").decode(errors="replace") for a, b in zip([0, *ends], ends)]


def encode_pieces(df: DataFrame, model: str, text: str = "text", output: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each whole text, as the SentencePiece BPE model at path ``model`` gives them.

    A missing or empty text has no ids. Rows are independent, other columns pass through, and a column already
    named ``output`` is replaced.
    """
    shared = _shared_encoder(df.sparkSession, model)

    def make():
        encoder = _encoder(shared)
        return lambda texts: [_id_lists(encoder.encode(texts.to_pylist()))]

    return with_columns(df, [text], [T.StructField(output, T.ArrayType(T.IntegerType()))], make)


def _shared_encoder(spark: SparkSession, model: str):
    """The model for all executors, in a dictionary that a worker process keeps between its tasks."""
    return spark.sparkContext.broadcast({"model": read_small_file(spark, model)})


def _encoder(shared) -> PieceEncoder:
    """This process's encoder, with the words that it has solved."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = PieceEncoder(shared.value["model"])
    return shared.value["encoder"]


def _id_lists(made: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(made) + 1, dtype=np.int32)
    np.cumsum([len(m) for m in made], out=offsets[1:])
    values = np.concatenate(made) if made else np.empty(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def decode_pieces(df: DataFrame, model: str, ids: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; a missing list gives an empty text, a missing id nothing."""
    shared = _shared_encoder(df.sparkSession, model)

    def make():
        encoder = _encoder(shared)
        return lambda column: [pa.array(encoder.decode(column), pa.string())]

    return with_columns(df, [ids], [T.StructField(output, T.StringType())], make)


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    return pieces_of(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)


def pieces_of(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, restored, piece_ids`` for each row of ``docs``.

    One pass encodes and decodes, so that each task needs one encoder.
    """
    shared = _shared_encoder(docs.sparkSession, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def make():
        encoder = _encoder(shared)

        def both(texts: pa.Array):
            ids = _id_lists(encoder.encode(texts.to_pylist()))
            return [pc.equal(pa.array(encoder.decode(ids), pa.string()), pc.fill_null(texts, "")), ids]

        return both

    made = [T.StructField("restored", T.BooleanType()), T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]
    coded = with_columns(docs.select("doc_id", "text"), ["text"], made, make)
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "restored", "piece_ids")
