"""Small operators: projection scan, ordered batch writes, type conforming, label helpers."""

import datetime as dt

from pyspark.sql import functions as F

from lexitag.operators.ingest import conform_types
from lexitag.operators.training import first_label, label_id, label_name
from lexitag.sources.sinks import export_serving_copy, write_batches
from lexitag.sources.tables import scan_project


def test_scan_project_reads_only_selected(spark, sf001):
    df = scan_project(spark, sf001, "labelled_sentences", {"id": "sentence_id", "sentence_text": "text"})
    assert df.columns == ["sentence_id", "text"]
    assert "intent_type" not in df._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_write_batches_empties_once_then_appends(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.range(5).write.parquet(target)
    n = write_batches([spark.range(2), spark.range(3)], target)
    assert n == 2 and spark.read.parquet(target).count() == 5
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [0, 0, 1, 1, 2]


def test_export_skips_empty_input(spark, tmp_path):
    target = str(tmp_path / "serving")
    spark.range(3).write.parquet(target)
    empty = spark.createDataFrame([], "source_id string")
    assert export_serving_copy(empty, target) is False
    assert spark.read.parquet(target).count() == 3


def test_conform_types(spark):
    # timestamps and person references made up for the test
    rows = [("2023-03-01 10:00:00", " 42 "), ("not a time", "N/A"), (None, None)]
    df = conform_types(spark.createDataFrame(rows, "createdatetime string, person_id string"))
    out = df.collect()
    assert dict(df.dtypes) == {"createdatetime": "timestamp_ntz", "person_id": "bigint"}
    assert out[0]["createdatetime"] == dt.datetime(2023, 3, 1, 10) and out[0]["person_id"] == 42
    assert out[1]["createdatetime"] is None and out[1]["person_id"] is None


def test_label_helpers(spark):
    df = spark.createDataFrame([("information-request;request",), ("statement",), ("Statement",)], "l string")
    out = df.select(first_label(F.col("l")).alias("f")).select(
        "f", label_id(F.col("f")).alias("i")).select("f", "i", label_name(F.col("i")).alias("back")).collect()
    assert [(r["f"], r["i"], r["back"]) for r in out] == [
        ("information-request", 3, "information-request"), ("statement", 0, "statement"), ("Statement", None, None)]


def test_salted_join_equals_plain_join(spark):
    from lexitag.operators.joins import find_hot_keys, salted_join
    big = spark.createDataFrame([("hot", i) for i in range(60)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", 100), ("a", 200), ("c", 300)], "k string, w int")
    hot = find_hot_keys(big, "k", 0.5)
    assert hot == ["hot"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = sorted(map(tuple, salted_join(big, small, "k", how, hot, salt_by=["v"], salts=7).collect()), key=str)
        plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
        assert salted == plain, how
        cold = salted_join(big, small, "k", how, [], salt_by=["v"], salts=7)
        assert sorted(map(tuple, cold.collect()), key=str) == plain, how


def test_hot_keys_among_many_and_missing_ones(spark):
    from lexitag.operators.joins import find_hot_keys
    i = F.col("id")
    key = (F.when(i % 10 < 3, None).when(i % 10 < 5, F.lit("hot")).when(i % 10 == 5, F.lit("warm"))
           .otherwise(F.concat(F.lit("cold"), i.cast("string"))))
    rows = spark.range(100_000).repartition(5).select(key.alias("k"))
    assert find_hot_keys(rows, "k", 0.05) == ["hot", "warm"]
    assert find_hot_keys(rows, "k", 0.15) == ["hot"]
    assert find_hot_keys(rows.limit(0), "k") == []


def test_register_table_points_at_new_location(spark, tmp_path):
    from lexitag.sources.sinks import register_table
    first, second = str(tmp_path / "it's v1"), str(tmp_path / "v2")
    spark.range(2).write.parquet(first)
    spark.range(5).write.parquet(second)
    register_table(spark, "lexitag_test_table", first)
    assert spark.table("lexitag_test_table").count() == 2
    register_table(spark, "lexitag_test_table", second)
    assert spark.table("lexitag_test_table").count() == 5
    assert spark.read.parquet(first).count() == 2
    spark.sql("DROP TABLE lexitag_test_table")


def test_command_line_runs_a_job(sf0001, tmp_path):
    import subprocess
    import sys
    from pathlib import Path
    root = Path(__file__).resolve().parents[1]
    out = tmp_path / "out"
    done = subprocess.run([sys.executable, "-m", "lexitag", "active_topics", sf0001, "--output", str(out),
                           "--master", "local[2]"], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "written to" in done.stdout
    assert any(out.glob("*.parquet"))
