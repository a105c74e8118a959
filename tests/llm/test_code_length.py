"""Code lengths under the byte model, against a plain dictionary version."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lexitag.llm import code_length
from lexitag.llm.code_length import END, ORDER


def _plain_model(texts: list[str | None]):
    """A function that gives log10 of the probability of a text, by walking dictionaries byte by byte."""
    def read(text):
        return b" ".join((text or "").encode().lower().split()) + END

    after = [defaultdict(Counter) for _ in range(ORDER + 1)]
    for text in texts:
        data = END * ORDER + read(text)
        for i in range(ORDER, len(data)):
            after[ORDER][data[i - ORDER:i]][data[i]] += 1
    for order in range(ORDER - 1, -1, -1):
        for context, seen in after[order + 1].items():
            for byte in seen:
                after[order][context[1:]][byte] += 1

    def log10(text):
        data, total = END * ORDER + read(text), 0.0
        for i in range(ORDER, len(data)):
            excluded: set[int] = set()
            for order in range(ORDER, -1, -1):
                seen = {b: n for b, n in after[order].get(data[i - order:i], {}).items() if b not in excluded}
                if data[i] in seen:
                    total += math.log10((seen[data[i]] - 0.5) / sum(seen.values()))
                    break
                if seen:
                    total += math.log10(len(seen) / (2 * sum(seen.values())))
                    excluded |= seen.keys()
            else:
                total -= math.log10(256 - len(excluded))
        return total

    return log10


def _rows(seed: int = 1) -> list[tuple]:
    # made-up words, odd characters, a missing, an empty and a very long text, and repeated rows
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(60)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 80))) for _ in range(80)]
    texts += [None, "", " \t\n", "A\x00b \x1c ÀÉ", "x" * 5000, "new wörds 🙂", texts[0], texts[0].upper()]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, texts[1], "clash")]


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(code_length, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(code_length, "SLICE_BYTES", 700)
    monkeypatch.setattr(code_length, "HELD", 500)
    monkeypatch.setattr(code_length, "BLOCKS_TOGETHER", 3)
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, log10_probability string").repartition(3)
    learned = [t for i, t, _ in rows if i is not None and i % 3]
    log10 = _plain_model(learned)
    counts = Counter(w for t in learned for w in [*(t or "").encode().lower().split(), END])
    n, v = sum(counts.values()), len(counts)
    got = code_length.code_lengths(docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in got) == sorted((i is None, i) for i, *_ in rows)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        words = [*(texts[r.doc_id] or "").encode().lower().split(), END]
        assert math.isclose(r.log10_probability, log10(texts[r.doc_id]), rel_tol=1e-5), texts[r.doc_id]
        assert math.isclose(r.word_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.learned == bool(r.doc_id and r.doc_id % 3) and r.n_bytes == len(b" ".join(words[:-1])) + 1


def test_probabilities_of_all_bytes_sum_to_one():
    import numpy as np
    import pyarrow as pa
    learned = code_length.grams_of(code_length.words_of(pa.array([t for _, t, _ in _rows()])))[0]
    grams, counts = np.unique(learned, return_counts=True)
    trie = code_length.context_trie(grams, counts, ORDER, [])
    for context in [*grams[::97], 0, int.from_bytes(b"\0abcdef", "big") << 8]:
        asked = (int(context) >> 8 << 8) + np.arange(256)
        assert math.isclose((10 ** code_length.log10_probabilities(trie, asked)).sum(), 1)


def test_distinct_grams_of_a_block_are_sorted_a_few_times_only(monkeypatch):
    import numpy as np
    import pyarrow as pa
    # made-up texts in fifty slices; sorting all distinct grams again after each slice would sort some 25 times as many
    texts = [" ".join(f"{i * j * 7919 % 100003:x}" for j in range(1, 300)) for i in range(1, 51)]
    monkeypatch.setattr(code_length, "SLICE_BYTES", 1)
    ordered, sort = [], np.sort
    monkeypatch.setattr(np, "sort", lambda values, *a, **k: ordered.append(len(values)) or sort(values, *a, **k))
    grams, words, _ = code_length._blocks_distinct(pa.table({"text": texts}))
    every = code_length.grams_of(code_length.words_of(pa.array(texts)))[0]
    assert sum(ordered) <= 2 * len(every)
    assert grams.tolist() == sorted(set(every.tolist()))
    assert {w.strip() for w in words} == {w.encode() for t in texts for w in t.split()} and len(words) == len(set(words))


def test_nothing_learned_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in code_length.code_lengths(docs, F.lit(False)).collect()}
    assert math.isclose(got[1].log10_probability, -3 * math.log10(256), rel_tol=1e-6) and got[2].n_tokens == 1
    assert got[1].train_tokens == got[1].n_known == 0 and got[1].word_score == 0
    assert code_length.code_lengths(docs.limit(0), F.lit(True)).count() == 0


def test_unseen_documents_are_predicted_better_than_by_single_words(spark, sf001):
    got = code_length.document_code_lengths(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 1.05 * got[1]
