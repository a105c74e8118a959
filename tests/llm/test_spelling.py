"""Spelling variants against comparisons of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter


from lexitag.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _forms(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_forms_equal_brute_force(spark):
    # made-up words of few letters, so that grams repeat and most words have neighbours
    r = random.Random(2)
    words = {"".join(r.choice("aab") for _ in range(r.randint(6, 9))) for _ in range(250)} | {"a" * n for n in range(6, 12)}
    words |= {"".join(r.choice("abcdeéÿ") for _ in range(r.randint(6, 8))) for _ in range(100)}
    words |= {w[:i] + x + w[i + 1:] for w in list(words)[:60] for i, x in [(r.randrange(6), r.choice("abé"))]}
    counts = {w: 5 ** r.randint(1, 6) + r.randint(0, 1) for w in words}
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and {tuple(row) for row in got} == _forms(counts)
    empty = spelling.spelling_forms(spark.createDataFrame([], "word string, n long"))
    assert empty.count() == 0


def test_pivots_are_the_rarest_grams_apart():
    r = random.Random(4)
    for _ in range(200):
        grams = [(r.randint(0, 30), place) for place in range(r.randint(3, 9))]
        chosen = spelling.pivots(grams)
        rank = {place: rank for rank, place in grams}
        best = min(rank[a] + rank[b] for a in rank for b in rank if b - a >= spelling.GRAM)
        assert chosen[1] - chosen[0] >= spelling.GRAM and sum(rank[p] for p in chosen) == best


def test_documents_equal_brute_force(spark, sf0001):
    counts: Counter = Counter()
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    for doc_id, text in docs.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(upper)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            counts[word if h % 199 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    frequent = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = spelling.document_spelling_variants(spark, sf0001).collect()
    assert len(got) == len(frequent) > 300 and {tuple(row) for row in got} == _forms(frequent)


def test_odd_texts(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "Straße-STRASSE x2straße", 0), (3, "straße " * 30000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    got = {r.word: r.n for r in spelling.corpus_words(docs, min_count=1).collect()}
    assert got == {"straße": 30002, "strasse": 1}
    assert spelling.corpus_words(docs.limit(0)).count() == 0
