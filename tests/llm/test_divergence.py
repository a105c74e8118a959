"""Source divergence against SQL over whole tables and plain Python over odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lexitag.llm import divergence
from tests.oracle import assert_same

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _plain(rows, min_documents: int, top: int) -> set[tuple]:
    """The same result, with every term of every pair of sources compared."""
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(upper))
        seen[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        groups = {s: (counts, shares(counts)) for (of, s), counts in seen.items() if of == lang}
        whole = shares(sum((c for c, _ in groups.values()), Counter()))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source, (counts, p) in groups.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), s.encode(), "pair") for s, (_, q) in groups.items() if s != source]
            terms = [(-gap(p[t], whole[t]), t.encode(), "term") for t in kept if counts[t] and p[t] > whole[t]]
            for part in (sorted(pairs), sorted(terms)[:top]):
                result |= {(lang, source, kind, item.decode(), -value, rank) for rank, (value, item, kind) in enumerate(part, 1)}
    return result


def test_equals_plain_python(spark, monkeypatch):
    # made-up words of all lengths around the sizes of one and two packed numbers, and odd characters
    r = random.Random(5)
    words = ["".join(r.choice("abÄß漢Zé") for _ in range(n)) for n in [1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 16, 17, 18, 30, 31, 60] for _ in range(3)]
    rows = [("".join(r.choice(words) + r.choice([" ", "-", "\x00", "7", "_", "\n"]) for _ in range(r.randint(0, 60))),
             r.choice(["en", "de", None]), r.choice(["a", "b", "Ü", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "fr", "x"), ("1 2", "fr", "y"), ("many " * 20000, "en", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, value int").repartition(3)
    monkeypatch.setattr(divergence, "COUNTED_BYTES", 2000)
    got = divergence.source_divergence(docs, min_documents=4, top=7).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == _plain(rows, 4, 7)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_equals_sql(spark, sf0001, sf001, odd):
    for folder in (sf0001, sf001, odd):
        assert_same(divergence.document_source_divergence(spark, folder), folder, divergence.DOCUMENT_SOURCE_DIVERGENCE_SQL)
