"""Classifier evaluation from raw scores or predictions: top label, loss, confusion, report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.functions.vectors import argmax_label, log_sum_exp, softmax_max
from lexitag.operators.rules import INTENTS


def top_label(df: DataFrame, labels: Sequence[str] = INTENTS, logits: str = "logits") -> DataFrame:
    """Add ``prediction`` (largest logit, ties to the earliest label) and its softmax ``probability``."""
    return (df.withColumn("prediction", argmax_label(F.col(logits), list(labels)))
            .withColumn("probability", softmax_max(F.col(logits))))


def loss_and_accuracy(df: DataFrame, labels: Sequence[str] = INTENTS, logits: str = "logits") -> DataFrame:
    """Rows, mean cross-entropy of the true label, and accuracy, averaged over rows."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label"))
    true_logit = F.get(F.col(logits), (pos - 1).cast("int"))
    pred = top_label(df, labels, logits)
    return pred.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                    F.avg(log_sum_exp(F.col(logits)) - true_logit).alias("loss"),
                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def confusion_matrix(pred: DataFrame, labels: Sequence[str] = INTENTS) -> DataFrame:
    """Rows per (true label, prediction) for every pair of labels, zeros included."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, b) for a in labels for b in labels], "label string, prediction string")
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label; any division by zero gives 0.

    Each confusion cell counts once for its true label (support) and once for its predicted
    label, so one aggregation over the cells gives all three sums per label.
    """
    cells = confusion.select(F.explode(F.array(
        F.struct(F.col("label").alias("k"), F.col("rows").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("k"), F.lit(0).cast("bigint").alias("support"), F.col("rows").alias("predicted"),
                 F.lit(0).cast("bigint").alias("tp")))).alias("c")).select("c.*")
    m = cells.groupBy(F.col("k").alias("label")).agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("support").alias("support"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    m = m.withColumn("precision", ratio("tp", "predicted")).withColumn("recall", ratio("tp", "support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return m.select("label", "precision", "recall", f1.alias("f1"), F.col("support").cast("bigint"))


def classification_report(metrics: DataFrame) -> DataFrame:
    """Per-label rows plus accuracy, macro average and support-weighted average.

    Accuracy is the support-weighted recall (total true positives over all rows), so the
    summary comes from one aggregate over the per-label rows.
    """
    per_class = metrics.select(F.col("label").alias("row_label"), "precision", "recall", "f1", "support")

    def weighted(c):
        return F.try_divide(F.sum(F.col(c) * F.col("support")), F.sum("support"))

    totals = metrics.agg(
        F.sum("support").cast("bigint").alias("n"), F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"), weighted("precision").alias("wp"), weighted("recall").alias("wr"),
        weighted("f1").alias("wf"))
    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), F.col("n").alias("support"))

    none = F.lit(None)
    summary = totals.select(F.inline(F.array(
        row("accuracy", none, none, F.coalesce("wr", F.lit(0.0))),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")))))
    return per_class.unionByName(summary)
