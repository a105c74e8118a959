"""Aggregate reports over tagged sentences: topic reach, trends, people, sentiment, volume, lemmas.

Distinct counts run as Spark's two-level distinct aggregation: rows are first combined per
(group, document) and shuffled by that wider key, so a person or topic that owns a large share
of the rows is spread over many tasks before the small final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitag.operators.rules import SENTIMENTS


def topic_rows(tagged: DataFrame, *cols: str) -> DataFrame:
    """One row per (sentence, topic name) of the tagged rows."""
    return tagged.select(F.explode(F.array_distinct("topics")).alias("name"), *cols)


def _names_frame(spark, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "name string")


def topic_document_counts(tagged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sentences, documents and people per topic; listed topics that tag nothing get zeros."""
    counts = (topic_rows(tagged, "source", "source_id", "person_id").groupBy("name")
              .agg(F.count(F.lit(1)).alias("sentences"),
                   F.count_distinct("source", "source_id").alias("documents"),
                   F.count_distinct("person_id").alias("persons")))
    out = _names_frame(tagged.sparkSession, names).join(counts, "name", "left")
    return out.select("name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("sentences", "documents", "persons")])


def approx_topic_person_counts(tagged: DataFrame, names: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per topic (fixed-size state per topic)."""
    est = (topic_rows(tagged, "person_id").groupBy("name")
           .agg(F.approx_count_distinct("person_id", rsd).alias("persons_estimate")))
    out = _names_frame(tagged.sparkSession, names).join(est, "name", "left")
    return out.select("name", F.coalesce("persons_estimate", F.lit(0)).cast("double").alias("persons_estimate"))


def topic_daily_counts(tagged: DataFrame) -> DataFrame:
    """Tagged sentences and documents per topic and creation day (days with hits only)."""
    return (topic_rows(tagged, F.to_date("createdatetime").alias("day"), "source", "source_id")
            .groupBy("name", "day")
            .agg(F.count(F.lit(1)).alias("sentences"), F.count_distinct("source", "source_id").alias("documents")))


def topic_hits_per_person(tagged: DataFrame) -> DataFrame:
    """Documents per (person, topic) and the earliest creation time among them."""
    return (topic_rows(tagged.where(F.col("person_id").isNotNull()), "person_id", "source", "source_id",
                       "createdatetime")
            .groupBy("person_id", "name")
            .agg(F.count_distinct("source", "source_id").alias("documents"),
                 F.min("createdatetime").alias("first_seen")))


def sentiment_mix_per_topic(tagged: DataFrame, names: Sequence[str],
                            labels: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Sentences per (topic, sentiment label) and their share of the topic's sentences."""
    spark = tagged.sparkSession
    grid = spark.createDataFrame([(n, s) for n in names for s in labels], "name string, sentiment string")
    counts = topic_rows(tagged, "sentiment").groupBy("name", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    joined = grid.join(counts, ["name", "sentiment"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("name"))
    return joined.select("name", "sentiment", F.col("n").alias("sentences"),
                         F.when(total > 0, F.col("n") / total).otherwise(F.lit(0.0)).alias("share"))


def sentence_volume_by_day(sentences: DataFrame) -> DataFrame:
    """Sentences, documents and people per creation day and source."""
    return (sentences.groupBy(F.to_date("createdatetime").alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("sentences"), F.count_distinct("source_id").alias("documents"),
                 F.count_distinct("person_id").alias("persons")))


def top_lemmas(sentences: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lemmas found in the most sentences, ties by lemma; a top-k, not a full sort."""
    counts = (sentences.select(F.explode(F.array_distinct("lemma")).alias("lemma"))
              .where(F.col("lemma").isNotNull()).groupBy("lemma").agg(F.count(F.lit(1)).alias("sentences")))
    top = counts.orderBy(F.desc("sentences"), "lemma").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sentences"), "lemma"))
    return top.select(rank.cast("int").alias("rank"), "lemma", "sentences")


def topic_source_mix(tagged: DataFrame, names: Sequence[str], sources: Sequence[str] = ("EMAIL", "MENTOR", "ENROLLMENT")
                     ) -> DataFrame:
    """Tagged sentences per (topic, source), every listed topic and source included, with shares."""
    spark = tagged.sparkSession
    grid = spark.createDataFrame([(n, s) for n in names for s in sources], "name string, source string")
    counts = topic_rows(tagged, "source").groupBy("name", "source").agg(F.count(F.lit(1)).alias("n"))
    joined = grid.join(counts, ["name", "source"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("name"))
    return joined.select("name", "source", F.col("n").alias("sentences"),
                         F.when(total > 0, F.col("n") / total).otherwise(F.lit(0.0)).alias("share"))


def intent_mix_by_day(sentences: DataFrame) -> DataFrame:
    """Sentences and mean intent score per creation day and intent label."""
    return (sentences.groupBy(F.to_date("createdatetime").alias("day"), "intent_type")
            .agg(F.count(F.lit(1)).alias("sentences"), F.avg(F.col("intent_score").cast("double")).alias("mean_score")))
