"""Streaming jobs: files arriving in pieces, an exact repeat arriving late, stop and restart."""

from pyspark.sql import functions as F

from lexitag.operators.topics import checked_active_topics
from lexitag.plans import tagging as P
from lexitag.sources.tables import read_table
from lexitag.streaming import jobs as J


def _pieces(df, folder, n, key="source_id"):
    parts = df.withColumn("piece", F.abs(F.hash(key)) % n)
    for k in range(n):
        parts.where(F.col("piece") == k).drop("piece").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{k}")


def test_tagging_stream_restart(spark, sf001, tmp_path):
    batch = read_table(spark, sf001, "sentence_batch")
    topics, vectors = checked_active_topics(read_table(spark, sf001, "topic_rulesets"),
                                            read_table(spark, sf001, "query_embeddings"))
    staging, inbox = tmp_path / "staging", tmp_path / "inbox"
    _pieces(batch, str(staging), 4)
    inbox.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(k):
        src = staging / f"p{k}"
        for f in src.glob("*.parquet"):
            (inbox / f"p{k}-{f.name}").write_bytes(f.read_bytes())

    def run():
        q = J.start_topic_tagging(spark, str(inbox), topics, vectors, target, ckpt, max_files_per_trigger=1)
        q.awaitTermination()

    land(0), land(1)
    run()
    land(2), land(3)
    # a late exact repeat of already-seen rows
    for f in (staging / "p0").glob("*.parquet"):
        (inbox / f"again-{f.name}").write_bytes(f.read_bytes())
    run()
    got = spark.read.parquet(target)
    expected = P.tag_topics(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_note_stream_matches_batch(spark, sf001, tmp_path):
    notes = read_table(spark, sf001, "mentor_notes")
    inbox = tmp_path / "notes"
    _pieces(notes, str(inbox), 3, key="id")
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        q = J.start_note_sentences(spark, str(inbox) + "/*", target, ckpt)
        q.awaitTermination()
    got = spark.read.parquet(target).select(*J.NOTE_SENTENCE_COLUMNS)
    expected = J.note_sentence_stream(notes)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_bounded_repeat_state(spark, sf001, tmp_path):
    batch = read_table(spark, sf001, "sentence_batch")
    topics, vectors = checked_active_topics(read_table(spark, sf001, "topic_rulesets"),
                                            read_table(spark, sf001, "query_embeddings"))
    inbox = tmp_path / "inbox"
    _pieces(batch, str(inbox), 2)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = J.start_topic_tagging(spark, str(inbox) + "/*", topics, vectors, target, ckpt, repeat_bound="3650 days")
    q.awaitTermination()
    got = spark.read.parquet(target)
    expected = P.tag_topics(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_jobs_read_folder_tables(spark, sf001, tmp_path):
    from lexitag.plans import streams
    folder = tmp_path / "tables"
    for name in ("sentence_batch", "topic_rulesets", "query_embeddings", "mentor_notes"):
        read_table(spark, sf001, name).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    got = streams.stream_topic_tagging(spark, str(folder))
    expected = P.tag_topics(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    notes = streams.stream_note_sentences(spark, str(folder))
    assert notes.count() == streams.stream_note_sentences(spark, sf001).count()
