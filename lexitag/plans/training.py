"""Intent-classifier jobs: training data, training, and evaluation of scored predictions."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators import metrics as M
from lexitag.operators import training as TR
from lexitag.operators.training import SEED
from lexitag.session import new_run_dir
from lexitag.sources.sinks import write_overwrite
from lexitag.sources.tables import read_table

log = logging.getLogger(__name__)


def _dedup(spark, tables_dir) -> DataFrame:
    return TR.dedup_labelled(read_table(spark, tables_dir, "labelled_sentences"))


def dedup_labelled_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sentences, one per exact text, with their first label."""
    return _dedup(spark, tables_dir).select("id", "sentence_text", "label")


def intent_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per intent label and which label is smallest."""
    return TR.class_counts(_dedup(spark, tables_dir))


def balance_intent_classes(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Every intent class sampled down to the smallest class size.

    The distinct texts are written once, so that counting and ranking them doesn't search for repeats again.
    """
    distinct = new_run_dir(spark, "labelled_texts")
    write_overwrite(_dedup(spark, tables_dir), distinct)
    return TR.balance_classes(spark.read.parquet(distinct), seed)


def train_validation_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The balanced sample split about 80/20 into train and validation."""
    return TR.train_validation_split(balance_intent_classes(spark, tables_dir, seed), 0.8, seed).select("id", "label", "split")


def _balanced_split(spark, tables_dir, seed=SEED, target=None) -> DataFrame:
    """Balanced, split rows written once and read back, so later steps reuse them without recomputing."""
    rows = TR.train_validation_split(balance_intent_classes(spark, tables_dir, seed), 0.8, seed)
    target = target or new_run_dir(spark, "intent_training")
    write_overwrite(rows.select("id", "label", "sentence_text", "split"), target, ["split"])
    return spark.read.parquet(target)


def stratified_holdout(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """10% of the training rows held out for model selection, per label."""
    train = _balanced_split(spark, tables_dir, seed).where(F.col("split") == "train")
    return TR.stratified_holdout(train, 0.1, seed).select("id", "label", "subset")


def token_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncation length: the 99th percentile of token counts, capped at 512."""
    return TR.token_budget(_dedup(spark, tables_dir))


def approx_token_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncation length from an approximate 99th percentile."""
    return TR.approx_token_budget(_dedup(spark, tables_dir))


def encode_intent_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric id of every deduplicated row's label."""
    return _dedup(spark, tables_dir).select("id", "label", TR.label_id(F.col("label")).alias("label_id"))


def intent_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated token lists with numeric labels."""
    budget = TR.token_budget(_dedup(spark, tables_dir)).first()["budget"]
    return TR.training_examples(_dedup(spark, tables_dir), budget or 0)


def prepare_intent_training_data(spark: SparkSession, tables_dir: str, seed: int = SEED,
                                 target: str | None = None) -> DataFrame:
    """Balanced train and validation tables; class counts are logged."""
    counts = TR.class_counts(_dedup(spark, tables_dir)).collect()
    log.info("intent class counts: %s", {r["label"]: r["rows"] for r in counts})
    rows = _balanced_split(spark, tables_dir, seed, target)
    return rows.select("id", "label", "sentence_text", "split")


def fit_intent_model(spark: SparkSession, tables_dir: str, seed: int = SEED,
                     model_path: str | None = None) -> tuple[PipelineModel, DataFrame, list[dict]]:
    """Train on the training split minus a stratified hold-out; save and return the chosen model."""
    rows = _balanced_split(spark, tables_dir, seed)
    train = TR.stratified_holdout(rows.where(F.col("split") == "train"), 0.1, seed)
    model, history = TR.train_intent_model(train.where(F.col("subset") == "fit"),
                                           train.where(F.col("subset") == "holdout"))
    model_path = model_path or new_run_dir(spark, "intent_model")
    model.write().overwrite().save(model_path)
    candidates = spark.createDataFrame([(str(h["candidate"]), h["holdout_loss"], h["holdout_accuracy"]) for h in history],
                                       "candidate string, holdout_loss double, holdout_accuracy double")
    write_overwrite(candidates.coalesce(1), f"{model_path}_candidates")
    log.info("intent model saved to %s; candidates %s", model_path, history)
    return model, rows.where(F.col("split") == "validation"), history


def train_intent_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows with the chosen model's prediction and its probability."""
    model, validation, _ = fit_intent_model(spark, tables_dir)
    scored = TR.apply_intent_model(model, validation)
    return scored.select("id", "label", F.col("intent_type").alias("prediction"),
                         F.col("intent_score").cast("double").alias("probability"))


def _predictions(spark, tables_dir) -> DataFrame:
    return M.top_label(read_table(spark, tables_dir, "intent_scores"))


def loss_and_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy and accuracy of the scored validation rows."""
    return M.loss_and_accuracy(read_table(spark, tables_dir, "intent_scores"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (true, predicted) intent pair, zeros included."""
    return M.confusion_matrix(_predictions(spark, tables_dir))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per intent."""
    return M.class_metrics(confusion_matrix(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-intent scores plus accuracy, macro and weighted averages."""
    return M.classification_report(class_metrics(spark, tables_dir))


def evaluate_intent_classifier(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the confusion matrix and the loss/accuracy row as side tables; return the report."""
    target = target or new_run_dir(spark, "intent_evaluation")
    confusion_path, loss_path, report_path = (f"{target}/confusion_matrix", f"{target}/loss_and_accuracy",
                                              f"{target}/classification_report")
    write_overwrite(confusion_matrix(spark, tables_dir), confusion_path)
    write_overwrite(loss_and_accuracy(spark, tables_dir), loss_path)
    report = M.classification_report(M.class_metrics(spark.read.parquet(confusion_path)))
    write_overwrite(report, report_path)
    return spark.read.parquet(report_path)


_LABELS = "['statement', 'request', 'action-request', 'information-request', 'yes-no-question']"
_PRED = f"""
p AS (SELECT id, label, logits, {_LABELS}[list_position(logits, list_max(logits))] AS prediction FROM intent_scores)"""
_CONF = f""",
l(x) AS (SELECT unnest({_LABELS})),
g AS (SELECT a.x AS label, b.x AS prediction FROM l a, l b),
c AS (SELECT g.label, g.prediction, CAST(count(p.id) AS BIGINT) AS rows
      FROM g LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction GROUP BY 1, 2)"""
_METRICS = f""",
m AS (
  SELECT l.x AS label,
    (SELECT rows FROM c WHERE c.label = l.x AND c.prediction = l.x) AS tp,
    (SELECT sum(rows) FROM c WHERE c.prediction = l.x) AS predicted,
    (SELECT sum(rows) FROM c WHERE c.label = l.x) AS support
  FROM l),
k AS (
  SELECT label,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    CAST(support AS BIGINT) AS support FROM m),
f AS (SELECT label, precision, recall,
        CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
        support FROM k)"""
CONFUSION_MATRIX_SQL = "WITH" + _PRED + _CONF + "\nSELECT label, prediction, rows FROM c"
CLASS_METRICS_SQL = "WITH" + _PRED + _CONF + _METRICS + "\nSELECT label, precision, recall, f1, support FROM f"
LOSS_AND_ACCURACY_SQL = "WITH" + _PRED + f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
  avg(ln(list_sum(list_transform(logits, lambda x: exp(x)))) - logits[list_position({_LABELS}, label)]) AS loss,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p
"""
CLASSIFICATION_REPORT_SQL = "WITH" + _PRED + _CONF + _METRICS + """,
n AS (SELECT CAST(sum(support) AS BIGINT) AS n FROM f)
SELECT label AS row_label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FROM p), n FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT n FROM n) FROM f
"""
DEDUP_LABELLED_SENTENCES_SQL = """
SELECT arg_min(id, id) AS id, sentence_text, split_part(arg_min(intent_type, id), ';', 1) AS label
FROM labelled_sentences WHERE intent_type IS NOT NULL GROUP BY sentence_text
"""
INTENT_CLASS_COUNTS_SQL = f"""
WITH d AS ({DEDUP_LABELLED_SENTENCES_SQL}),
c AS (SELECT label, CAST(count(*) AS BIGINT) AS rows FROM d GROUP BY label)
SELECT label, rows, rows = (SELECT min(rows) FROM c) AS is_smallest FROM c
"""
ENCODE_INTENT_LABELS_SQL = f"""
WITH d AS ({DEDUP_LABELLED_SENTENCES_SQL})
SELECT id, label, CAST(list_position({_LABELS}, label) - 1 AS INTEGER) AS label_id FROM d
"""
TOKEN_BUDGET_SQL = f"""
WITH d AS ({DEDUP_LABELLED_SENTENCES_SQL})
SELECT CAST(least(512, floor(quantile_cont(len(regexp_extract_all(sentence_text, '\\S+')), 0.99))) AS INTEGER) AS budget,
       CAST(count(*) AS BIGINT) AS rows
FROM d
"""


def sentences_to_label(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """History sentences that the intent classifier is least sure of, for people to label next."""
    return TR.sentences_to_label(read_table(spark, tables_dir, "sentence_history"), read_table(spark, tables_dir, "labelled_sentences"), k)


SENTENCES_TO_LABEL_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY sentence_text ORDER BY intent_score, source, source_id, sentence_pos) AS nth
           FROM sentence_history h WHERE intent_score IS NOT NULL AND NOT isnan(intent_score)
           AND NOT EXISTS (FROM labelled_sentences l WHERE l.intent_type IS NOT NULL AND l.sentence_text = h.sentence_text))
SELECT intent_type, CAST(row_number() OVER (PARTITION BY intent_type ORDER BY intent_score, source, source_id, sentence_pos) AS INTEGER)
       AS rank, source, source_id, sentence_pos, sentence_text, intent_score
FROM c WHERE nth = 1 QUALIFY rank <= 200
"""
