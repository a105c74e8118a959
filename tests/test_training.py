"""Training data: exact balancing, reproducible splits, stratified hold-out, budgets, metrics."""

from collections import Counter

from pyspark.sql import functions as F

from lexitag.operators import metrics as M
from lexitag.operators import training as TR
from lexitag.plans import training as P
from tests.oracle import assert_same

SQL_CASES = [
    ("dedup_labelled_sentences", P.DEDUP_LABELLED_SENTENCES_SQL),
    ("intent_class_counts", P.INTENT_CLASS_COUNTS_SQL),
    ("encode_intent_labels", P.ENCODE_INTENT_LABELS_SQL),
    ("token_budget", P.TOKEN_BUDGET_SQL),
    ("confusion_matrix", P.CONFUSION_MATRIX_SQL),
    ("class_metrics", P.CLASS_METRICS_SQL),
    ("loss_and_accuracy", P.LOSS_AND_ACCURACY_SQL),
    ("classification_report", P.CLASSIFICATION_REPORT_SQL),
]


def test_sql_checked(spark, sf001, odd):
    for d in (sf001, odd):
        for name, sql in SQL_CASES:
            assert_same(getattr(P, name)(spark, d), d, sql)


def labelled(spark, sizes):
    rows = [(f"id{label}{i:05d}", label, f"text {label} {i}") for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id string, label string, sentence_text string")


def test_balance_is_exact_and_partition_independent(spark):
    df = labelled(spark, {"a": 10, "b": 4, "c": 7, "d": 900})
    one = TR.balance_classes(df)
    many = TR.balance_classes(df.repartition(7))
    assert Counter(r["label"] for r in one.collect()) == {"a": 4, "b": 4, "c": 4, "d": 4}
    assert sorted(r["id"] for r in one.collect()) == sorted(r["id"] for r in many.collect())


def test_ranks_up_to_a_limit_equal_the_first_of_all_ranks(spark):
    df = labelled(spark, {"a": 30, "b": 3, "d": 3000})
    draw = TR.seeded_uniform(7, "test")
    first = sorted(map(tuple, TR.ranked_in_label(df, draw, 20).collect()))
    assert first == sorted(tuple(r) for r in TR.ranked_in_label(df, draw).collect() if r["rank"] <= 20)
    assert Counter(label for _, label, _, _ in first) == {"a": 20, "b": 3, "d": 20}


def test_split_and_holdout(spark):
    df = labelled(spark, {"a": 400, "b": 400, "c": 400})
    split = TR.train_validation_split(df)
    train = split.where(F.col("split") == "train")
    share = train.count() / df.count()
    assert 0.77 <= share <= 0.83
    again = TR.train_validation_split(df.repartition(5))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    held = TR.stratified_holdout(train)
    per_label = Counter(r["label"] for r in held.where(F.col("subset") == "holdout").collect())
    sizes = Counter(r["label"] for r in train.collect())
    assert all(abs(per_label[k] - 0.1 * n) <= 1 for k, n in sizes.items())
    assert abs(sum(per_label.values()) - 0.1 * sum(sizes.values())) <= 1


def test_approx_budget_rank_error(spark, sf001):
    exact = P.token_budget(spark, sf001).first()
    approx = P.approx_token_budget(spark, sf001).first()
    assert exact["rows"] == approx["rows"]
    counts = sorted(len(r["sentence_text"].split()) for r in P.dedup_labelled_sentences(spark, sf001).collect())
    n, v = len(counts), approx["budget"]
    if v < 512:
        lo = sum(1 for c in counts if c < v)
        hi = sum(1 for c in counts if c <= v) - 1
        target = 0.99 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_metrics_fixed_predictions(spark):
    rows = [("1", "statement", "statement"), ("2", "statement", "request"), ("3", "request", "request"),
            ("4", "request", "statement"), ("5", "request", "request")]
    pred = spark.createDataFrame(rows, "id string, label string, prediction string")
    m = {r["label"]: r for r in M.class_metrics(M.confusion_matrix(pred)).collect()}
    assert m["request"]["precision"] == 2 / 3 and m["request"]["recall"] == 2 / 3
    assert m["yes-no-question"]["precision"] == 0 and m["yes-no-question"]["f1"] == 0
    report = {r["row_label"]: r for r in M.classification_report(M.class_metrics(M.confusion_matrix(pred))).collect()}
    assert report["accuracy"]["f1"] == 3 / 5 and report["accuracy"]["support"] == 5


def test_classifier_validity(spark, sf001):
    out = P.train_intent_classifier(spark, sf001).collect()
    assert out and all(r["prediction"] in TR.INTENTS and 0.2 <= r["probability"] <= 1.0 for r in out)
