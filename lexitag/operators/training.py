"""Training data for the intent classifier, the classifier itself, and applying it.

Sampling never depends on row order or partitioning: every random choice is a rank on
``md5(seed:purpose:id)``, with a different purpose per step so balancing, the train/validation
split and the hold-out are independent of each other.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitag.operators.rules import INTENTS

log = logging.getLogger(__name__)

TOKEN_PATTERN = r"(?U)\S+"
SEED = 42
# Ranges of a draw within a label that are ranked apart.
DRAW_RANGES = 1024


def seeded_uniform(seed: int, purpose: str, id_col: str = "id") -> Column:
    """A number in [0, 1) that depends only on the seed, the purpose and the row id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(id_col)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") / float(16 ** 15)


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(f"({TOKEN_PATTERN})"), 1)


def first_label(col: Column) -> Column:
    """The first of several labels joined by ';' (the whole value when there is one)."""
    return F.substring_index(col, ";", 1)


def label_name(label_id_col: Column, labels: Sequence[str] = INTENTS) -> Column:
    """Label for a 0-based id; NULL for an id outside the list."""
    return F.get(F.array(*[F.lit(x) for x in labels]), label_id_col)


def dedup_labelled(df: DataFrame) -> DataFrame:
    """Labelled rows only, one per exact text (smallest id wins), label = first of the ';' list."""
    first = F.min(F.struct("id", "intent_type")).alias("first")
    return (df.where(F.col("intent_type").isNotNull())
            .groupBy("sentence_text").agg(first)
            .select(F.col("first.id").alias("id"), "sentence_text",
                    first_label(F.col("first.intent_type")).alias("label")))


def class_counts(df: DataFrame) -> DataFrame:
    """Rows per label and whether the label has the smallest count."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    smallest = F.min("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select("label", "rows", (F.col("rows") == smallest).alias("is_smallest"))


def _label_counts(df: DataFrame) -> dict[str, int]:
    """Rows per label; the label set is a closed vocabulary, so this is a handful of rows."""
    return {r["label"]: r["rows"] for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).collect()}


def ranked_in_label(df: DataFrame, draw: Column, most: int | None = None) -> DataFrame:
    """Add ``rank``: each row's place, from 1, among its label's rows by ``draw`` (0 to 1), then ``id``.

    Rows are counted per label and narrow range of the draw, which gives each range's first place. Only
    rows of one range are sorted together, so a dominant label is no single task. With ``most``, only ranks up to it
    are returned, and ranges that lie beyond it are left out before rows are shuffled.
    """
    drawn = df.withColumn("__draw", draw).withColumn("__range", F.floor(F.col("__draw") * DRAW_RANGES).cast("int"))
    earlier = Window.partitionBy("__label").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (drawn.groupBy(F.col("label").alias("__label"), F.col("__range").alias("__of")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("__before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    if most is not None:
        starts = starts.where(F.col("__before") < most)
    # at most DRAW_RANGES rows for each of the few labels
    joined = drawn.join(F.broadcast(starts), F.col("label").eqNullSafe(F.col("__label")) & (F.col("__range") == F.col("__of")))
    within = F.row_number().over(Window.partitionBy("label", "__range").orderBy("__draw", "id"))
    ranked = joined.withColumn("rank", F.col("__before") + within).select(*df.columns, "rank")
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def balance_classes(df: DataFrame, seed: int = SEED, counts: dict[str, int] | None = None) -> DataFrame:
    """Exactly ``m`` rows per label, ``m`` the smallest class size, chosen by seeded rank.

    ``df`` is read three times (class sizes, sizes of draw ranges, rows), so pass a written table if it is costly to compute.
    """
    counts = counts or _label_counts(df)
    if not counts:
        return df.select("id", "label", "sentence_text")
    ranked = ranked_in_label(df.select("id", "label", "sentence_text"), seeded_uniform(seed, "balance"), min(counts.values()))
    return ranked.drop("rank")


def train_validation_split(df: DataFrame, train_share: float = 0.8, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'train' for about ``train_share`` of the rows, by seeded id hash."""
    u = seeded_uniform(seed, "split")
    return df.withColumn("split", F.when(u < train_share, F.lit("train")).otherwise(F.lit("validation")))


def stratified_holdout(df: DataFrame, share: float = 0.1, seed: int = SEED) -> DataFrame:
    """Add ``subset`` ('fit' or 'holdout'), holding out ``share`` of each label's rows.

    Per-label quotas use largest remainders, so every label is within one row of its share and
    the total is the rounded share of all rows.
    """
    counts = _label_counts(df)
    total = sum(counts.values())
    exact = {label: n * share for label, n in counts.items()}
    quota = {label: math.floor(v) for label, v in exact.items()}
    missing = round(total * share) - sum(quota.values())
    for label in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))[:max(0, missing)]:
        quota[label] += 1
    q = F.lit(0)
    for label, k in quota.items():
        q = F.when(F.col("label") == label, F.lit(k)).otherwise(q)
    return (ranked_in_label(df, seeded_uniform(seed, "holdout"))
            .withColumn("subset", F.when(F.col("rank") <= q, F.lit("holdout")).otherwise(F.lit("fit")))
            .drop("rank"))


def token_budget(df: DataFrame, percentile: float = 0.99, cap: int = 512) -> DataFrame:
    """Integer part of the interpolated percentile of token counts, capped; and the row count.

    Spark's exact percentile keeps one counter per distinct value, and token counts have few
    distinct values, so this stays small however many rows there are.
    """
    c = F.size(tokens(F.col("sentence_text")))
    return (df.select(c.alias("c")).agg(F.percentile("c", percentile).alias("p"), F.count(F.lit(1)).alias("rows"))
            .select(F.least(F.lit(cap), F.floor("p")).cast("int").alias("budget"), F.col("rows").cast("bigint")))


def approx_token_budget(df: DataFrame, percentile: float = 0.99, cap: int = 512,
                        accuracy: int = 10_000) -> DataFrame:
    """Like ``token_budget`` from a mergeable quantile sketch (rank error about 1/accuracy)."""
    c = F.size(tokens(F.col("sentence_text")))
    return (df.select(c.alias("c"))
            .agg(F.percentile_approx("c", percentile, accuracy).alias("p"), F.count(F.lit(1)).alias("rows"))
            .select(F.least(F.lit(cap), F.col("p")).cast("int").alias("budget"), F.col("rows").cast("bigint")))


def label_id(label: Column, labels: Sequence[str] = INTENTS) -> Column:
    """0-based id of ``label`` in ``labels``; NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), label)
    return F.when(pos > 0, (pos - 1).cast("int"))


def training_examples(df: DataFrame, budget: int, labels: Sequence[str] = INTENTS) -> DataFrame:
    """Token lists truncated to ``budget`` and numeric labels."""
    return df.select("id", F.slice(tokens(F.col("sentence_text")), 1, budget).alias("tokens"),
                     label_id(F.col("label"), labels).alias("label_id"))


def featurizer(features: int = 1 << 18) -> Pipeline:
    """Tokens, hashed term frequencies and IDF weights."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="sentence_text", outputCol="words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
    ])


def classifier(candidate: dict | float):
    """A number is a Naive Bayes smoothing value (one aggregation pass per fit); a dict such as
    ``{"max_iter": 20, "reg": 0.01}`` selects multinomial logistic regression instead."""
    if isinstance(candidate, dict):
        return LogisticRegression(featuresCol="features", labelCol="label_id", family="multinomial",
                                  maxIter=int(candidate.get("max_iter", 20)),
                                  regParam=float(candidate.get("reg", 0.01)))
    return NaiveBayes(featuresCol="features", labelCol="label_id", modelType="multinomial",
                      smoothing=float(candidate))


def apply_intent_model(model: PipelineModel, df: DataFrame, labels: Sequence[str] = INTENTS,
                       text_col: str = "sentence_text") -> DataFrame:
    """Add ``intent_type`` (top label) and ``intent_score`` (its probability)."""
    scored = model.transform(df.withColumn("sentence_text", F.col(text_col)) if text_col != "sentence_text" else df)
    probs = vector_to_array(F.col("probability"))
    return (scored.withColumn("intent_type", label_name(F.col("prediction").cast("int"), labels))
            .withColumn("intent_score", F.array_max(probs).cast("float"))
            .drop("words", "tf", "features", "rawPrediction", "probability", "prediction"))


def holdout_metrics(model, holdout: DataFrame) -> tuple[float, float]:
    """(mean cross-entropy, accuracy) of ``model`` on featurized rows with ``label_id``."""
    scored = model.transform(holdout)
    probs = vector_to_array(F.col("probability"))
    p_true = F.get(probs, F.col("label_id"))
    row = scored.agg(F.avg(-F.log(F.greatest(p_true, F.lit(1e-12)))).alias("loss"),
                     F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("acc")).first()
    return float(row["loss"] or 0.0), float(row["acc"] or 0.0)


def train_intent_model(fit: DataFrame, holdout: DataFrame, candidates: Sequence = (1.0, 0.3, 0.1),
                       labels: Sequence[str] = INTENTS) -> tuple[PipelineModel, list[dict]]:
    """Fit one classifier per candidate; keep the first with the best hold-out accuracy.

    The featurizer is fitted once on the fit rows and its output persisted, so every candidate
    trains and scores on the same features without recomputing them.
    """
    fit = fit.withColumn("label_id", label_id(F.col("label"), labels)).where(F.col("label_id").isNotNull())
    holdout = holdout.withColumn("label_id", label_id(F.col("label"), labels)).where(F.col("label_id").isNotNull())
    features = featurizer().fit(fit)
    fit_x = features.transform(fit).select("features", "label_id").persist()
    hold_x = features.transform(holdout).select("features", "label_id").persist()
    try:
        best, best_acc, history = None, -1.0, []
        for candidate in candidates:
            model = classifier(candidate).fit(fit_x)
            loss, acc = holdout_metrics(model, hold_x)
            history.append({"candidate": candidate, "holdout_loss": loss, "holdout_accuracy": acc})
            log.info("candidate %s: hold-out loss %.4f accuracy %.4f", candidate, loss, acc)
            if acc > best_acc:
                best, best_acc = model, acc
    finally:
        fit_x.unpersist()
        hold_x.unpersist()
    return PipelineModel(stages=[*features.stages, best]), history


def sentences_to_label(sentences: DataFrame, labelled: DataFrame, k: int = 200) -> DataFrame:
    """For each predicted intent, the ``k`` sentences with the lowest score, as the next ones that people should label.

    A text that has a label already is left out, and each text is listed once, where its score is lowest. Texts are compared
    exactly. Repeats are settled in each task before texts are brought together, and ranking sees at most ``k`` rows per task and intent.
    """
    order = ["intent_score", "source", "source_id", "sentence_pos"]
    scored = sentences.where(F.col("intent_score").isNotNull() & ~F.isnan("intent_score"))
    first = scored.groupBy("sentence_text").agg(F.min(F.struct(*order, "intent_type")).alias("first"))
    known = labelled.where("intent_type is not null").select("sentence_text")
    ranked = first.join(known, "sentence_text", "left_anti").select("first.*", "sentence_text").withColumn(
        "rank", F.row_number().over(Window.partitionBy("intent_type").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("intent_type", "rank", "source", "source_id", "sentence_pos", "sentence_text",
                                                   "intent_score")
