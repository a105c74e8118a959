"""Ingestion jobs, checked against SQL and against plain-Python versions of the same rules."""

import html
import re

import pytest

from lexitag.plans import ingestion as P
from tests.oracle import assert_same, duckdb_rows

CASES = [
    ("address_person_map", P.ADDRESS_PERSON_MAP_SQL),
    ("email_person_match", P.EMAIL_PERSON_MATCH_SQL),
    ("unmatched_emails", P.UNMATCHED_EMAILS_SQL),
    ("changed_enrollment_notes", P.CHANGED_ENROLLMENT_NOTES_SQL),
    ("bad_person_refs", P.BAD_PERSON_REFS_SQL),
    ("ingest_row_counts", P.INGEST_ROW_COUNTS_SQL),
    ("backfill_ranges", P.BACKFILL_RANGES_SQL),
    ("unmatched_address_counts", P.UNMATCHED_ADDRESS_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), odd, sql)


WS = re.compile(r"[\s\u0085   -     　]+")


def py_clean(body):
    if body is None:
        return None
    text = re.sub(r"<[^>]*>", " ", body)
    text = html.unescape(text)
    return WS.sub(" ", text).strip(" ")


def py_fragments(text):
    if not text:
        return []
    parts = re.split(r"[.!?]+(?=\s|$)", text)
    return [p.strip() for p in parts if p.strip()]


def py_merge(frags, min_words=11):
    groups, cur, n = [], None, 0
    for f in frags:
        cur = f if cur is None else cur + ". " + f
        n += len(f.split())
        if n >= min_words:
            groups.append(re.sub(r"[. ]+$", "", cur))
            cur, n = None, 0
    if cur is not None:
        if not groups:
            groups.append(re.sub(r"[. ]+$", "", cur))
        else:
            groups[-1] = groups[-1] + ". " + re.sub(r"[. ]+$", "", cur)
    return groups


def test_clean_html_matches_python(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT DISTINCT id, html_body FROM email_messages")
    expected = {i: py_clean(b) for i, b in rows}
    got = {r["id"]: r["clean_text"] for r in P.clean_html_text(spark, sf001).collect()}
    assert got == expected


def test_fragments_and_merge_match_python(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT id, note_text FROM mentor_notes")
    frags = {i: py_fragments(py_clean(t)) for i, t in rows}
    got = {}
    for r in P.sentence_fragments(spark, sf001).collect():
        got.setdefault(r["id"], {})[r["frag_pos"]] = r["fragment"]
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == {k: v for k, v in frags.items() if v}
    merged = {}
    for r in P.merge_short_fragments(spark, sf001).collect():
        merged.setdefault(r["id"], {})[r["sentence_pos"]] = r["sentence_text"]
    expected = {k: py_merge(v) for k, v in frags.items() if v}
    assert {k: [v[i] for i in range(len(v))] for k, v in merged.items()} == expected


def test_merge_rule_examples(spark):
    from pyspark.sql import functions as F
    from lexitag.functions.text import merge_fragments, word_count

    def words(n, tag):
        return " ".join(f"{tag}{i}" for i in range(n))

    cases = {(5, 6, 11): [11, 11], (20, 2, 9, 11): [20, 11, 11], (12, 3): [15], (3,): [3], (): []}
    rows = [(list(k), [words(n, chr(97 + j)) for j, n in enumerate(k)]) for k in cases]
    df = spark.createDataFrame(rows, "k array<int>, f array<string>")
    out = df.select("k", F.transform(merge_fragments(F.col("f")), word_count).alias("n")).collect()
    assert {tuple(r["k"]): list(r["n"]) for r in out} == {k: v for k, v in cases.items()}


def test_character_references_are_decoded_in_small_blocks():
    """Only a small part of a large batch of bodies is held as Python text. The bodies are made up for the test."""
    import tracemalloc

    import pyarrow as pa

    from lexitag.functions.text import unescape_html
    bodies = pa.array([None, "", *[f"{i} &lt; &amp;amp; " + "x" * 10_000 for i in range(6000)]])
    tracemalloc.start()
    decoded = unescape_html.func(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000  # all bodies take 60 MB
    assert decoded.equals(pa.array([None, "", *[f"{i} < &amp; " + "x" * 10_000 for i in range(6000)]]))


def test_clean_html_cases(spark):
    from pyspark.sql import functions as F
    from lexitag.functions.text import clean_html
    # HTML snippets made up for the test
    rows = [("<p>a&nbsp;&amp; b</p>",), ("&lt;b&gt;x",), (None,), ("   ",), ("&copy 2023",)]
    out = spark.createDataFrame(rows, "t string").select(clean_html(F.col("t")).alias("c")).collect()
    assert [r["c"] for r in out] == ["a & b", "<b>x", None, "", "© 2023"]


def test_ranges_tile_the_period():
    import datetime as dt
    from lexitag.operators.window import backfill_ranges
    ranges = backfill_ranges("2022-06-01", "2023-06-01", 6)
    assert [r[2].isoformat() for r in ranges] == ["2022-07-31", "2022-09-29", "2022-11-28", "2023-01-27",
                                                   "2023-03-28", "2023-06-01"]
    assert ranges[0][1] == dt.date(2022, 6, 1)
    for (_, _, hi), (_, lo, _) in zip(ranges, ranges[1:]):
        assert lo == hi + dt.timedelta(days=1)


def test_window_and_lookback_edges(spark):
    import datetime as dt
    from lexitag.operators.ingest import changed_enrollment_notes
    # notes and person references made up for the test
    rows = [("kept", dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 31, 9, 0), " 12 ", " "),
            ("too_old", dt.datetime(2022, 12, 1), dt.datetime(2023, 3, 2), "5", "x"),
            ("empty", dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 2), "5", ""),
            ("after", dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1), "5", "x")]
    df = spark.createDataFrame(rows, "id string, created_at timestamp_ntz, last_modified timestamp_ntz, "
                                     "person_ref string, discuss_notes string")
    out = changed_enrollment_notes(df, "2023-03-01", "2023-03-31").collect()
    assert [(r["id"], r["person_id"]) for r in out] == [("kept", 12)]


def test_alias_and_shared_addresses(spark):
    from lexitag.operators.ingest import address_person_map
    # directory rows and addresses made up for the test
    rows = [(7, "A@My.Campus.Example.Edu", None, None, None, "", None),
            (3, "a@campus.example.edu", None, None, None, None, None),
            (None, "b@campus.example.edu", None, None, None, None, None),
            (5, " c@x.org", "c@x.org", None, None, None, None)]
    df = spark.createDataFrame(rows, "person_id bigint, email string, school_email string, default_email string, "
                                     "business_email string, home_email string, alt_email string")
    out = {r["address"]: r["person_id"] for r in address_person_map(df).collect()}
    assert out == {"a@campus.example.edu": 3, " c@x.org": 5, "c@x.org": 5}


def test_message_sentences_match_python(spark, sf001):
    from collections import Counter
    msgs = P.unified_messages(spark, sf001, "2022-06-01", "2023-05-31", "backfill").collect()
    expected = Counter()
    for m in msgs:
        for pos, text in enumerate(py_merge(py_fragments(m["data"]))):
            expected[(m["source_id"], m["source"], m["person_id"], m["type"], text, pos)] += 1
    got = Counter((r["source_id"], r["source"], r["person_id"], r["type"], r["sentence_text"], r["sentence_pos"])
                  for r in P.message_sentences(spark, sf001).collect())
    assert got == expected


def test_daily_rerun_is_idempotent(spark, sf001, tmp_path):
    target = str(tmp_path / "sentences")
    first = sorted(map(tuple, P.daily_ingest(spark, sf001, target=target).collect()))
    second = sorted(map(tuple, P.daily_ingest(spark, sf001, target=target).collect()))
    assert first == second
    assert spark.read.parquet(target).count() == len(first)



def test_merge_keeps_every_word_in_order(spark):
    from hypothesis import given, settings, strategies as st
    from pyspark.sql import functions as F
    from lexitag.functions.text import merge_fragments

    word = st.text(alphabet="abcxyz", min_size=1, max_size=4)
    fragment = st.lists(word, min_size=1, max_size=14).map(" ".join)

    @settings(max_examples=25, deadline=None)
    @given(st.lists(fragment, min_size=0, max_size=8))
    def check(frags):
        df = spark.createDataFrame([(frags,)], "f array<string>")
        out = df.select(merge_fragments(F.col("f")).alias("m")).first()["m"]
        assert out == py_merge(frags)
        assert " ".join(out).replace(".", "").split() == " ".join(frags).split()
        assert all(len(s.split()) >= 11 for s in out[:-1])

    check()
