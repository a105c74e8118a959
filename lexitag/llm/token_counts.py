"""Exact token counts at every prefix of a text.

For each document the operator stores how many tokens the text has when it is cut after its
first, second, third ... character. Questions about truncation ("how many tokens do the first
5,000 characters have?") and budgets ("where must I cut to stay within 2,048 tokens?") are then
array look-ups that need no tokenizer.

The counts come from dynamic programming over prefixes: the encoding of a prefix is the encoding of
a shorter prefix plus one piece, and exactly one piece fits. Words repeat, so each worker process keeps the
counts of words it has met in a bounded memory.
"""

from __future__ import annotations

import json
import os
import struct
import sys
import unicodedata
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.llm.batches import with_columns
from lexitag.llm.merges import Neighbours, Recent
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = "</w>"
#: Space-free stretches of text whose counts a task remembers at least.
CACHE_SIZE = 550_000


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Contents of one small file, read through Spark so that any file system works."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes, for a BPE vocabulary with word ends (a ``tokenizers`` JSON file)."""

    def __init__(self, spec: bytes):
        data = json.loads(spec)
        model = data["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END:
            raise ValueError("the vocabulary must be a BPE model with the word end " + END)
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in data["added_tokens"]) or r"(?!)")
        self.inner = {t for t in model["vocab"] if not t.endswith(END)}
        self.final = {t[:-len(END)] for t in model["vocab"] if t.endswith(END) and t != END}
        self.inner_length = max(map(len, self.inner))
        self.final_length = max(map(len, self.final))
        ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.fits = Neighbours(lambda a, b: ranks.get((a, b)), self._symbols)
        self.letters = _byte_letters()
        self.of_prefix: dict = {}  # a tree by letter; "" holds the solution
        self.prefixes_known = 0
        self.of_word = Recent(self.word, CACHE_SIZE // 2)
        self.of_stretch = Recent(self.stretch, CACHE_SIZE)

    @staticmethod
    def _symbols(piece: str) -> list[str]:
        if piece.endswith(END) and piece != END:
            body = piece[:-len(END)]
            return [*body[:-1], body[-1] + END]
        return list(piece)

    def _encode_prefixes(self, word: str) -> tuple[int, ...]:
        """Counts when the word ends after each of its characters.

        Every prefix is solved once: words that begin alike share the stored solutions.
        """
        if word.isascii() and word.isprintable():
            text, cuts = word, None
        else:
            text = "".join([self.letters[b] for b in word.encode()])
            cuts = [*accumulate(len(c.encode()) for c in word)]
        node = self.of_prefix
        states = [("", 0, 0)]
        for end, letter in enumerate(text, 1):
            after = node.get(letter)
            if after is None:
                if end > 64:  # a long run of letters is solved without being remembered
                    states.append(self._next(text, end, states))
                    continue
                after = node[letter] = {"": self._next(text, end, states)}
                self.prefixes_known += 1
            states.append(after[""])
            node = after
        if self.prefixes_known > CACHE_SIZE:
            self.of_prefix, self.prefixes_known = {}, 0
        return tuple([s[2] for s in states[1:]] if cuts is None else [states[c][2] for c in cuts])

    def _next(self, text: str, end: int, states: list[tuple[str, int, int]]) -> tuple[str, int, int]:
        """Last piece and count of text[:end] inside a word, and its count when the word ends there."""
        inner, final, fits = self.inner, self.final, self.fits
        ended = 0
        for start in range(max(0, end - self.inner_length), end):
            piece = text[start:end]
            if not ended and piece in final and fits[states[start][0], piece + END]:
                ended = states[start][1] + 1
            if piece in inner and fits[states[start][0], piece]:
                count = states[start][1] + 1
                break
        while not ended:
            start += 1
            if start >= end:
                raise ValueError(f"the vocabulary has no piece for the end of {text[:end]!r}")
            if text[start:end] in final and fits[states[start][0], text[start:end] + END]:
                ended = states[start][1] + 1
        return piece, count, ended

    def word(self, word: str) -> tuple[int, ...]:
        """Counts after each character of one word of the split pattern."""
        counts = self._encode_prefixes(word)
        if word[0] == "'" and word[1:].isalpha():  # a contraction that is cut short is a quote and letters
            return (1, *(1 + c for c in self._encode_prefixes(word[1:])[:-1]), counts[-1])
        return counts

    @staticmethod
    def _normal(text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ordinary(self, text: str) -> list[int]:
        normal = self._normal(text)
        counts, total, at = [], 0, 0
        for m in self.words.finditer(normal):
            counts += [total] * (m.start() - at)
            word = m.group()
            inside = self.of_word[word] if len(word) < 200 else self.word(word)
            counts += [total + c for c in inside]
            total, at = total + inside[-1], m.end()
        counts += [total] * (len(normal) - at)
        if len(normal) == len(text) and unicodedata.is_normalized("NFC", text):
            return counts
        mapped, at = [], 0
        for cluster in regex.findall(r"\X", text):
            same = self._normal(cluster)
            at += len(same)
            count = counts[min(at, len(counts)) - 1]
            mapped += counts[at - len(same):at] if len(same) == len(cluster) == 1 else [count] * len(cluster)
        return mapped

    def prefixes(self, text: str) -> list[int]:
        """Counts after each character of any text; a special token's string counts as one token."""
        counts: list[int] = []
        at = 0
        for m in self.special.finditer(text):
            before = counts[-1] if counts else 0
            whole = self._ordinary(text[at:m.start()])
            cut = self._ordinary(text[at:m.end() - 1])
            counts += [before + c for c in cut]
            counts.append(before + (whole[-1] if whole else 0) + 1)
            at = m.end()
        before = counts[-1] if counts else 0
        return counts + [before + c for c in self._ordinary(text[at:])]

    def stretch(self, text: str) -> bytes:
        """Growth of the count at each character of a space-free stretch, as 32-bit integers."""
        counts = self.prefixes(text)
        return struct.pack(f"<{len(counts)}i", *map(sub, counts, [0, *counts]))

    def document(self, text: str | None) -> np.ndarray:
        """Counts after each character of a whole text (an empty array for an empty or missing one)."""
        if not text:
            return np.empty(0, dtype=np.int32)
        known = self.of_stretch
        parts = [known[s] if len(s) < 200 else self.stretch(s) for s in text.split(" ")]
        return np.cumsum(np.frombuffer(b"\0\0\0\0".join(parts), dtype="<i4"), dtype=np.int32)


def prefix_token_counts(df: DataFrame, vocabulary: str, text: str = "text",
                        output: str = "prefix_tokens") -> DataFrame:
    """Add ``output``: element k is the number of tokens of the first k characters of ``text``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file. Counts are those of that tokenizer
    without begin or end tokens. A missing or empty text has an empty array. A cut inside a
    character written as several code points (a letter and its accent) counts the whole character.
    Rows are independent: repeated rows, ties and other columns stay as they are, and a column
    already named ``output`` is replaced.
    """
    # a worker process keeps the dictionary between its tasks, and with it the words that it has solved
    shared = df.sparkSession.sparkContext.broadcast({"vocabulary": read_small_file(df.sparkSession, vocabulary)})

    def make():
        memory = shared.value
        if "counter" not in memory:
            memory["counter"] = PrefixCounter(memory["vocabulary"])
        counter = memory["counter"]

        def count(texts: pa.Array):
            made = [counter.document(t) for t in texts.to_pylist()]
            offsets = np.zeros(len(made) + 1, dtype=np.int32)
            np.cumsum([len(m) for m in made], out=offsets[1:])
            values = np.concatenate(made) if made else np.empty(0, dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]

        return count

    return with_columns(df, [text], [T.StructField(output, T.ArrayType(T.IntegerType()))], make)


def token_count(prefix_tokens: Column | str) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0))


def tokens_in_first(prefix_tokens: Column | str, characters: int) -> Column:
    """Tokens left when the text is cut after ``characters`` characters."""
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    return F.coalesce(F.get(counts, F.least(F.size(counts), F.lit(characters)) - 1), F.lit(0))


def characters_within(prefix_tokens: Column | str, budget: int) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda count, i: F.when(count <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = prefix_token_counts(docs, vocabulary)
    tokens = token_count("prefix_tokens").cast("long")
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))
