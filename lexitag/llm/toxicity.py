"""Toxicity scores from a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters of other alphabets and digits used as letters don't hide a
word. The lexicon is learned from labelled texts: words and word beginnings that occur clearly more often in
toxic documents, each with a weight, and exception phrases in which such a word is harmless. A document's
score grows with the weight of its matches and is normalised by its length.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.llm.batches import slices, with_columns
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cyrillic, Greek and other letters that look like Latin ones, and the letters they stand for.
HOMOGLYPHS = str.maketrans("абеорсухіјѕԁһкмтгпνοραικτυхӏı", "a6eopcyxijsdhkmtrnvopaiktyxli")
#: Digits and signs written for letters.
DIGITS = str.maketrans("013457@$", "oieastas")
#: Zero-width characters and soft hyphens, which split a word invisibly.
INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
FOREIGN = re.compile("[\u0131\u0370-\u052f]")
SIGNS = re.compile(r"[@$](?=[^\W_])")
WITH_DIGIT = re.compile(r"[^\W\d_]*\d[^\W_]*")
WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """Lower case with look-alikes and digits inside words turned into the letters they imitate; i and l are one letter."""
    text = (text or "").lower()
    if not text.isascii():
        text = INVISIBLE.sub("", text)
        if FOREIGN.search(text):
            text = text.translate(HOMOGLYPHS)
    if "@" in text or "$" in text:
        text = SIGNS.sub(lambda m: m[0].translate(DIGITS), text)
    text = WITH_DIGIT.sub(lambda m: m[0] if m[0].isdigit() else m[0].translate(DIGITS), text)
    return text.replace("l", "i")


@dataclass
class Lexicon:
    """Weights of words (``word``) and word beginnings (``begin*``), harmless phrases, and the scale of the score."""

    weights: dict[str, float]
    exceptions: Sequence[str] = ()
    scale: tuple[float, float] = (-4.0, 3.0)
    automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.weights, tuple(self.exceptions), self.scale

    def __setstate__(self, state):
        self.weights, self.exceptions, self.scale = state
        self.automaton = None

    def _build(self):
        entries: dict[str, list] = {}
        for term, weight in self.weights.items():
            part = fold(term.removesuffix("*"))
            entries.setdefault(part, []).append((len(part), not term.endswith("*"), weight))
        for phrase in self.exceptions:
            part = fold(phrase)
            entries.setdefault(part, []).append((len(part), True, None))
        self.automaton = ahocorasick.Automaton()
        for part, found in entries.items():
            self.automaton.add_word(part, found)
        if entries:
            self.automaton.make_automaton()
        return self.automaton

    def matches(self, folded: str) -> dict[int, float]:
        """Weight by the position of each matched word, without those inside an exception phrase."""
        automaton = self.automaton or self._build()
        if not len(automaton):
            return {}
        hits: dict[int, float] = {}
        harmless = []
        for end, entries in automaton.iter(folded):
            for length, whole, weight in entries:
                start = end - length + 1
                if start and folded[start - 1].isalpha() or whole and folded[end + 1:end + 2].isalpha():
                    continue
                if weight is None:
                    harmless.append((start, end))
                else:
                    hits[start] = max(weight, hits.get(start, 0.0))
        for start, end in harmless:
            hits = {at: w for at, w in hits.items() if not start <= at <= end}
        return hits

    def density(self, text: str | None) -> float:
        """Weight of the matches, normalised by length: longer texts need more of them."""
        folded = fold(text)
        hits = self.matches(folded)
        return math.log1p(sum(hits.values()) / (1 + folded.count(" ")) ** 0.5) if hits else 0.0

    def score(self, text: str | None) -> float:
        low, slope = self.scale
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, low + slope * self.density(text)))))


def _more_often(here: float, there: float, all_here: float, all_there: float) -> float:
    """How much more often a term occurs here than there, as a log ratio of which 1.5 standard errors are taken off."""
    ratio = math.log((here + 0.5) / (all_here + 1)) - math.log((there + 0.5) / (all_there + 1))
    return ratio - 1.5 * math.sqrt(1 / (here + 0.5) + 1 / (there + 0.5))


def _count(terms_of):
    """Documents by term and label, added up per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for part in slices(batch, ["text"]):
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    counts[label].update(terms_of(fold(text)))
        terms = list(counts[0] | counts[1])
        for start in range(0, len(terms), 50_000):
            some = terms[start:start + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.string()), pa.array([counts[1][t] for t in some], pa.int64()),
                                              pa.array([counts[0][t] for t in some], pa.int64())],
                                             names=["term", "toxic", "clean"])
    return run


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", least_documents: int = 6,
                  least_weight: float = 1.0, exceptions: Sequence[str] = ()) -> Lexicon:
    """Learn weights, exception phrases and the scale of the score from texts labelled 0 or 1.

    Terms are whole words and word beginnings of 4 to 8 letters found in at least ``least_documents`` toxic
    texts. Rows without a label are ignored; without any toxic text the lexicon is empty and scores are low. The scale is
    fitted only where both labels occur.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].cast("int").alias("label")).where("label in (0, 1)")
    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)

    def words_and_beginnings(folded: str) -> set[str]:
        words = set(WORD.findall(folded))
        return words | {w[:n] + "*" for w in words for n in range(4, min(8, len(w)) + 1)}

    schema = "term string, toxic long, clean long"
    found = (rows.mapInArrow(_count(words_and_beginnings), schema).groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # a term must be several times as frequent in toxic texts, which leaves few to collect
    found = found.where((F.col("toxic") >= least_documents) & (F.col("toxic") * max(clean, 1) > 2 * F.col("clean") * toxic))
    rows_found = found.collect()
    longer: Counter = Counter()  # of each beginning: the toxic texts that its most frequent longer term explains
    for r in rows_found:
        for n in range(4, len(r.term.removesuffix("*")) + (not r.term.endswith("*"))):
            longer[r.term[:n] + "*"] = max(longer[r.term[:n] + "*"], r.toxic)
    weights = {r.term: w for r in rows_found if longer[r.term] < 0.9 * r.toxic
               and (w := _more_often(r.toxic, r.clean, toxic, clean)) >= least_weight}
    first = Lexicon(weights)

    def phrases(folded: str) -> set[str]:
        out = set()
        for at in first.matches(folded):
            word = WORD.match(folded, at)[0]
            before, after = re.search(r"[^\W\d_]+ $", folded[max(0, at - 40):at]), re.match(r" [^\W\d_]+", folded[at + len(word):at + len(word) + 40])
            out |= {before[0] + word} if before else set()
            out |= {word + after[0]} if after else set()
        return out

    harmless = []
    if weights:
        common = (rows.mapInArrow(_count(phrases), schema).groupBy("term")
                  .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("clean") >= least_documents))
        harmless = [r.term for r in common.collect() if _more_often(r.clean, r.toxic, clean, toxic) >= 0]
    lexicon = Lexicon(weights, [*exceptions, *harmless])

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [round(lexicon.density(t), 2) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.float64()), batch.column("label")], names=["x", "y"])

    points = rows.mapInArrow(densities, "x double, y int").groupBy("x", "y").count().collect()
    if toxic and clean:
        lexicon.scale = _fit_scale(np.array([(p["x"], p["y"], p["count"]) for p in points], dtype=float).reshape(-1, 3))
    return lexicon


def _fit_scale(points: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the density, by Newton steps with a little shrinkage."""
    x, y, n = points.T
    beta = np.array([-2.0, 1.0])
    design = np.column_stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.1 * beta
        beta = beta + np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(max(beta[1], 0.0))


def score_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text", output: str = "score") -> DataFrame:
    """Add a score from 0 to 1, higher for texts that are likelier toxic.

    A missing or empty text scores like one without matches. Rows are independent, other columns pass through,
    and a column already named ``output`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(lexicon.__getstate__())  # plain values, for executors without this package

    def make():
        own = Lexicon(*shared.value)
        return lambda texts: [pa.array([own.score(t) for t in texts.to_pylist()], pa.float64())]

    return with_columns(df, [text], [T.StructField(output, T.DoubleType())], make)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no lexicon is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_from_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Lexicon:
    """Learn from labelled documents that are not held out, at most ``most_rows`` of them, picked by a hash of the id."""
    known = (labels.where(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows))
    return learn_lexicon(stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"),
                                "toxicity-sample"))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, and the label that a threshold gives."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
