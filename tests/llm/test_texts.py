"""Counting, deduplicating and mixing documents, against brute force and SQL over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexitag.llm import exact_dedup, line_dedup, mixing, simhash, token_counts
from tests.oracle import assert_same

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"

#: Texts made up for these tests.
TEXTS = [None, "", " ", "a", "A", "same text here", "same  text\there", "Same text here", "same text here",
         "x" * 70_000, "menu | home | contact us\nfirst body", "Menu | home | contact us \nsecond body",
         "menu | home | contact us\nthird\nmenu | home | contact us", "it's <|endoftext|> DON'T 12 İ é é", "\n\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "clash")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "same text here", None, None, None, None)], DOCS)


def test_prefix_counts_equal_the_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.prefix_token_counts(docs, path, output="KEPT").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = row.text or ""
        assert len(row.KEPT) == len(text)
        for k in range(1, min(len(text), 60) + 1):
            if "é" not in text[:k + 1]:  # a cut inside a composed character counts it whole
                assert row.KEPT[k - 1] == len(tokenizer.encode(text[:k], add_special_tokens=False).ids)
        if text:
            assert row.KEPT[-1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_budgets_from_prefix_counts(spark):
    df = spark.createDataFrame([([1, 1, 2, 3, 3, 2],), ([],), (None,)], "c array<int>")
    got = df.select(token_counts.token_count("c"), token_counts.tokens_in_first("c", 4),
                    token_counts.tokens_in_first("c", 99), token_counts.characters_within("c", 2)).collect()
    assert [tuple(r) for r in got] == [(2, 3, 2, 6), (0, 0, 0, 0), (0, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_and_exact_dedup_equal_sql(spark, data_root, folder):
    path = str(data_root / folder)
    assert_same(line_dedup.document_line_dedup(spark, path), path, line_dedup.DOCUMENT_LINE_DEDUP_SQL)
    assert_same(exact_dedup.document_exact_duplicates(spark, path), path, exact_dedup.DOCUMENT_EXACT_DUPLICATES_SQL)


def test_line_dedup_on_odd_rows(spark, docs):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[10].text == "first body" and got[11].text == "second body"
    assert got[12].text == TEXTS[12] and got[12].n_dropped == 0
    assert got[0].text == "" and got[0].n_lines == 1
    assert got[14].text == "\n\n" and got[14].n_lines == 3
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_exact_dedup_on_odd_rows(spark, docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {i: got[i].keep_id for i in (0, 1, 2, 14)} == {0: 14, 1: 14, 2: 14, 14: 14}
    assert got[5].keep_id == got[6].keep_id == got[8].keep_id == got[None].keep_id == 6
    assert got[5].group_size == 4 and not got[5].kept and got[6].kept
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS})
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_trie_hands_out_subtrees():
    trie = exact_dedup.Trie()
    words = [b"", b"ab", b"abc", b"abd", b"b", b"abc", b"xyz" * 900, b"xyz" * 800]
    for word in words:
        trie.find(word).ids.append(word)
    trie.size += exact_dedup.ID_BYTES * len(words)
    first = {text: owner.ids for text, owner in trie.take_largest(trie.size - 1)}
    assert first == {b"xyz" * 900: [b"xyz" * 900], b"xyz" * 800: [b"xyz" * 800]}
    assert {text: owner.ids for text, owner in trie.take_largest(0)} == {w: [x for x in words if x == w] for w in words[:6]}
    assert trie.size == 0 and not dict(trie.take_all())


@pytest.mark.parametrize("copies", [1, 50])
def test_trie_knows_its_memory(copies):
    texts = [hashlib.md5(b"%d" % i).hexdigest()[:20].encode() for i in range(40_000 // copies)]
    tracemalloc.start()
    trie = exact_dedup.Trie()
    for i in range(40_000):
        owner = trie.find(texts[i % len(texts)])
        owner.add(20, 10_000 + i)
        owner.ids.append(10_000 + i)
        trie.size += exact_dedup.ID_BYTES
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 1.1 * trie.size < 4 * used


def test_texts_share_a_trie_in_the_second_round(monkeypatch):
    """Copies handed out by several tasks meet in one trie with other texts of the partition, also when it is small."""
    texts = sorted([b"abcde%05d" % i for i in range(300)] * 2, key=lambda t: hashlib.sha256(t).hexdigest())
    rows = pa.RecordBatch.from_pydict({
        "digest": [hashlib.sha256(t).hexdigest() for t in texts], "text": texts, "length": [10] * 600,
        "doc": list(range(600)), "copies": [1] * 600})
    held = []
    monkeypatch.setattr(exact_dedup.Trie, "take_all", lambda trie: held.append(list(trie.texts(trie.root))) or iter(held[-1]))
    whole = pa.Table.from_batches(exact_dedup._second_round(iter([rows])))
    assert len(held[0]) == 300 and set(whole["group_size"].to_pylist()) == {2} and len(whole) == 300
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 20_000)
    small = pa.Table.from_batches(exact_dedup._second_round(iter([rows])))
    assert 1 < len(held[1]) < 100 and small.sort_by("digest") == whole.sort_by("digest")


def test_line_dedup_grows_in_line_with_a_document(spark):
    """Three made-up documents of 100,000 lines, most of which repeat."""
    df = (spark.range(3).select(F.col("id").alias("doc_id"), F.explode(F.sequence(F.lit(1), F.lit(100_000))).alias("at"))
          .groupBy("doc_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list("at")), lambda at: F.concat(
              F.lit("a line that returns in all documents "), (at % 40_000).cast("string"))), "\n").alias("text")))
    start = time.monotonic()
    got = sorted(line_dedup.drop_repeated_lines(df).select("doc_id", "n_lines", "n_dropped").collect())
    assert [tuple(r) for r in got] == [(0, 100_000, 100_000), (1, 100_000, 100_000), (2, 100_000, 0)]
    assert time.monotonic() - start < 60


def test_line_dedup_keeps_versions_of_an_id_apart(spark):
    """Rows that share an id but not their text lose the same lines, at their own positions."""
    line = "a line of more than twenty characters"
    rows = [(1, f"top\n{line}"), (1, f"{line}\nend\n{line}"), (2, line), (3, f"{line}\nlast"), (None, f"x\n{line}"), (1, None)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_lines int")
    got = [tuple(r) for r in line_dedup.drop_repeated_lines(df).select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=str) == sorted([(1, "top", 2, 1), (1, "end", 3, 2), (2, "", 1, 1), (3, f"{line}\nlast", 2, 0),
                                           (None, "x", 2, 1), (1, "", 1, 0)], key=str)


def test_small_trie_memory_gives_the_same_groups(spark, docs, monkeypatch):
    whole = sorted(map(str, exact_dedup.exact_duplicates(docs).collect()))
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 5)
    assert sorted(map(str, exact_dedup.exact_duplicates(docs).collect())) == whole


def test_targets_are_capped_and_add_up(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 300, None: 50, "e": 0}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    order = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    share, capped = dict.fromkeys(sizes, 0.0), set()
    while True:  # share out, cut at the cap, share the excess again
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        open_ = [s for s in sizes if s not in capped]
        share = {s: 2.0 * sizes[s] if s in capped else rest * weight[s] / sum(weight[o] for o in open_) for s in sizes}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    assert got == pytest.approx(share)


def test_mix_meets_targets_and_repeats(spark, sf001):
    rows = mixing.document_mix(spark, sf001).collect()
    assert sorted(rows) == sorted(mixing.document_mix(spark, sf001).collect())
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source").collect()}
    for r in rows:
        source = sources[r.doc_id]
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    assert len(rows) == len(sources)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)


def test_heavier_documents_are_taken_more_often(spark):
    df = spark.createDataFrame([(i, "s", 10, 4.0 if i % 2 else 0.25) for i in range(2000)] + [(None, None, None, None)],
                               "doc_id long, source string, size long, w double")
    got = mixing.mix_sources(df, "size", weight="w", share=0.3, most_repeats=1.0)
    by = {r.w: r.n for r in got.where("source = 's'").groupBy("w").agg({"times": "sum"}).withColumnRenamed("sum(times)", "n").collect()}
    assert by[4.0] + by[0.25] == 600 and by[4.0] > 5 * by[0.25]
    assert mixing.mix_sources(df.limit(0), "size").count() == 0


def _brute_fingerprint(text: str) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    texts = TEXTS[:9] + TEXTS[10:] + ["one two", "One two  three", "é É ß three four five"]
    assert [simhash.fingerprint(t) for t in texts] == [_brute_fingerprint(t) for t in texts]


@pytest.mark.parametrize("limit", [2, 3])
def test_links_connect_exactly_the_near_fingerprints(spark, limit):
    import random
    r = random.Random(limit)
    seeds = [r.getrandbits(64) for _ in range(30)]
    prints = {0} | {s ^ sum(1 << b for b in r.sample(range(64), r.randrange(6))) for s in seeds for _ in range(25)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    parent = {p: p for p in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= limit:
                parent[top(a)] = top(b)
    want = defaultdict(set)
    for p in prints:
        want[top(p)].add(signed(p))
    links = simhash.near_links(df, limit)
    assert all(((x.a ^ x.b) & (2 ** 64 - 1)).bit_count() <= limit for x in links.collect())
    got = defaultdict(set)
    for row in simhash.connected_components(links).collect():
        got[row.component].add(row.node)
    assert {frozenset(g) for g in want.values() if len(g) > 1} == {frozenset(g) for g in got.values()}
    assert all(min(g) == name for name, g in got.items())


def test_near_duplicates_on_odd_rows(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {got[i].component_id for i in (0, 1, 2, 14)} == {0} and got[0].fingerprint == 0
    assert {got[i].component_id for i in (5, 6, 7, 8, None)} == {5}
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
