"""Quality filter: how well a language model of trusted text predicts each document.

The model is an interpolated, modified Kneser-Ney model over runs of ``ORDER`` characters. All trusted text
is counted, and the counts stay in tables that are sharded by run. The documents' distinct runs are joined with
these tables once, which gives each run's probability; documents then add up the probabilities of their runs.
Nothing is sampled, and no table has a row per document and run.

Perplexities of different languages are not comparable, so each language has its own threshold: a quantile
of the perplexities of its trusted documents. A model predicts the text it has learned better than new text of the same
kind, so for the quantile each trusted document is judged by a model that has not seen it. The trusted text is dealt into
folds for this, and one model leaves out each fold. These models differ in their counts only and are worked out side by side.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.llm.batches import slices, with_columns
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters that the model looks at together: four to predict the fifth.
ORDER = 5
#: Bytes of text in a block, unless a single document is longer.
BLOCK_BYTES = 8_000_000
START = "\x02"
#: Parts of the trusted text, each judged by a model of the others. Equal texts are in the same part.
FOLDS = 5
#: Answers (some 50 bytes each) that may be sent to every executor instead of being joined.
SHARED_RUNS = 2_000_000
#: Most bits (8 MB) of the filter that spares documents outside a list the way to the join with it.
FILTER_BITS = 2**26


def _compact(ids: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Number the distinct values of ``ids`` (all below ``size``) from 0, keeping their order."""
    if size > 50_000_000:
        values, numbered = np.unique(ids, return_inverse=True)
        return numbered.astype(np.int64), len(values)
    seen = np.zeros(size, dtype=bool)
    seen[ids] = True
    return (np.cumsum(seen) - 1)[ids], int(seen.sum())


def runs_of(texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct character runs of some texts, the run at each character, and the number of characters of each text."""
    lengths = np.array([len(t or "") for t in texts], dtype=np.int64)
    joined = "".join([START * (ORDER - 1) + (t or "") for t in texts])
    if not lengths.sum():
        return [], np.empty(0, np.int64), lengths
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letters, alphabet = _compact(codes, 0x110000)
    numbers = letters
    for step in range(1, ORDER):
        numbers, _ = _compact(numbers[:-1] * alphabet + letters[step:], int(numbers.max() + 1) * alphabet)
    ends = np.cumsum(lengths + ORDER - 1)
    inside = np.ones(len(codes), dtype=bool)  # runs that end in a text, not in the marks before it
    for step in range(ORDER - 1):
        inside[ends - lengths - 1 - step] = False
    numbers, count = _compact(numbers[inside[ORDER - 1:]], int(numbers.max()) + 1)
    where = np.flatnonzero(inside)
    first = np.zeros(count, dtype=np.int64)
    first[numbers[::-1]] = where[::-1]
    text = codes[first[:, None] + np.arange(1 - ORDER, 1)].astype("<u4").tobytes().decode("utf-32-le")
    return [text[i:i + ORDER] for i in range(0, len(text), ORDER)], numbers, lengths


def _fold() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")


def count_runs(trusted: DataFrame) -> DataFrame:
    """``run, n, n0, n1, ...``: how often each character run occurs in the column ``text``, in all and without each fold."""
    parts = [f"n{fold}" for fold in range(FOLDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ["text"], BLOCK_BYTES):
                runs, numbers, lengths = runs_of(part.column("text").to_pylist())
                place = np.repeat(part.column("fold").to_numpy(), lengths) * len(runs) + numbers
                counts = np.bincount(place, minlength=FOLDS * len(runs)).reshape(FOLDS, len(runs))
                yield pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), *map(pa.array, counts)], names=["run", *parts])

    counted = (trusted.select("text", _fold()).mapInArrow(count, "run string, " + ", ".join(f"{c} long" for c in parts))
               .groupBy("run").agg(*[F.sum(c).alias(c) for c in parts]))
    total = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    return counted.select("run", total.alias("n"), *[(total - F.col(c)).alias(c) for c in parts])


def log_probabilities(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``run, logp``: natural log probability of each asked run's last character after the others.

    ``counts`` has ``run, n`` of the trusted text, ``asked`` the distinct runs to answer. Lower orders use
    continuation counts: in how many contexts a shorter run occurs. Each further column of counts (``n0``) is a model
    of its own and gives another column (``logp0``).
    """
    models = [c for c in counts.columns if c != "run"]
    levels = {ORDER: stored(counts.union(asked.select("run", *[F.lit(0).cast("long") for _ in models]))
                            .groupBy("run").agg(*[F.sum(n).alias(n) for n in models]), "runs")}
    for order in range(ORDER - 1, 0, -1):
        longer = levels[order + 1]
        levels[order] = stored(longer.groupBy(F.substring("run", 2, order).alias("run"))
                               .agg(*[F.count_if(F.col(n) > 0).alias(n) for n in models]), "runs")
    answer = None
    for order, level in sorted(levels.items()):
        distinct, *seen = level.agg(F.count(F.lit(1)), *[F.count_if(F.col(n) == k) for n in models for k in (1, 2, 3, 4)]).first()
        cuts = {n: _discounts(*seen[4 * i:4 * i + 4]) for i, n in enumerate(models)}
        context = F.substring("run", 1, order - 1).alias("context")
        contexts = level.groupBy(context).agg(*[x for n in models for x in (
            F.sum(n).alias(f"total_{n}"),
            sum(F.count_if(c) * d for c, d in zip((F.col(n) == 1, F.col(n) == 2, F.col(n) >= 3), cuts[n])).alias(f"freed_{n}"))])
        rows = level.select("*", context).join(contexts, "context")
        if answer is None:
            rows = rows.select("*", *[F.lit(1.0 / (max(1, distinct) + 1)).alias(f"lower_{n}") for n in models])
        else:
            lower = answer.select(F.col("run").alias("end"), *[F.col(n).alias(f"lower_{n}") for n in models])
            rows = rows.withColumn("end", F.substring("run", 2, order - 1)).join(lower, "end")
        answer = rows.select("run", *[_probability(n, cuts[n]).alias(n) for n in models])
    return answer.select("run", *[F.log(n).alias(n.replace("n", "logp")) for n in models])


def _discounts(*seen: int) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many runs occur once, twice, three and four times."""
    one, two, three, four = (max(1, x) for x in seen)
    base = one / (one + 2 * two)
    return [min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * base * two / one), (2, 2 - 3 * base * three / two),
                                             (3, 3 - 4 * base * four / three))]


def _probability(n: str, cut: Sequence[float]) -> Column:
    count, total, freed, lower = (F.col(c) for c in (n, f"total_{n}", f"freed_{n}", f"lower_{n}"))
    discount = F.when(count == 0, 0.0).when(count == 1, cut[0]).when(count == 2, cut[1]).otherwise(cut[2])
    return F.when(total > 0, (count - discount + freed * lower) / total).otherwise(lower)


def _perplexity(logp: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Perplexity of each text from the log probability of each character; none for an empty text."""
    sums = np.r_[0, np.cumsum(logp, dtype=np.float64)]
    ends = np.cumsum(lengths)
    mean = (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)
    return pa.array(np.exp(-mean), pa.float64(), mask=lengths == 0)


def _both_perplexities(logp: np.ndarray, apart: np.ndarray, numbers: np.ndarray, lengths: np.ndarray,
                       folds: np.ndarray) -> list[pa.Array]:
    """Perplexities by the whole model and by the one without each text's fold (``apart``: a row per run, a column per fold)."""
    own = numbers * FOLDS + np.repeat(folds, lengths)
    return [_perplexity(logp[numbers], lengths), _perplexity(apart.ravel()[own], lengths)]


def perplexities(df: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, unseen`` for every row of ``df`` (``doc_id, lang, text``), by a model of ``trusted.text``.

    ``unseen`` is the perplexity by the model without the text's fold, which can't have learned this text. A missing or
    empty text has neither. Repeated rows give repeated results. Up to ``SHARED_RUNS`` answers are sent to all
    executors; more stay sharded and are joined to blocks of documents. Both give the same result.
    """
    df = df.select("doc_id", "lang", "text")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ["text"], BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(runs_of(part.column("text").to_pylist())[0], pa.string())], names=["run"])

    asked = df.select("text").mapInArrow(ask, "run string").distinct()
    apart = F.array(*[F.col(f"logp{fold}").cast("float") for fold in range(FOLDS)]).alias("apart")
    answers = stored(log_probabilities(count_runs(trusted), asked).select("run", F.col("logp").cast("float"), apart), "run-probabilities")
    if answers.count() > SHARED_RUNS:
        return _scored_in_blocks(df, answers)
    table = answers.toArrow()
    names = np.concatenate([_names(chunk) for chunk in table["run"].chunks] or [_names(pa.array([], pa.string()))])
    order = np.argsort(names)
    shared = df.sparkSession.sparkContext.broadcast((names[order], table["logp"].to_numpy()[order], _by_fold(table)[order]))
    del table, names, order

    def make():
        known, logp, apart = shared.value

        def score(texts: pa.Array, folds: pa.Array):
            runs, numbers, lengths = runs_of(texts.to_pylist())
            at = np.searchsorted(known, np.array(runs, dtype=known.dtype))
            return _both_perplexities(logp[at], apart[at], numbers, lengths, folds.to_numpy())
        return score

    made = [T.StructField("perplexity", T.DoubleType()), T.StructField("unseen", T.DoubleType())]
    return with_columns(df.select("*", _fold()), ["text", "fold"], made, make).drop("text", "fold")


def _names(runs: pa.Array) -> np.ndarray:
    """Runs, which all have ``ORDER`` characters, as text of fixed width: a third of the memory of as many Python strings."""
    return np.frombuffer("".join(runs.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=f"<U{ORDER}")


def _by_fold(answers: pa.Table) -> np.ndarray:
    return answers["apart"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FOLDS)


def _scored_in_blocks(df: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block of documents asks once for each of its runs and gets only these answers.

    The texts of a block are of one fold, so that each answer needs two probabilities instead of one for every fold.
    """
    df = df.select("*", _fold())
    sizes = dict(df.groupBy("fold").agg(F.sum(F.octet_length("text"))).collect())
    parts = F.array(*[F.lit(math.ceil((sizes.get(fold) or 0) / BLOCK_BYTES) + 1) for fold in range(FOLDS)])
    place = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 50)), F.get(parts, F.col("fold")))
    placed = df.select((place * FOLDS + F.col("fold")).cast("int").alias("block"), "doc_id", "lang", "text")

    def ask(block: pa.Table) -> pa.Table:
        runs = runs_of(block["text"].to_pylist())[0]
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(runs), pa.int32()), "run": pa.array(runs, pa.string())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        runs, numbers, lengths = runs_of(block["text"].to_pylist())
        known = {run: row for row, run in enumerate(answers["run"].to_pylist())}
        at = np.array([known[r] for r in runs], dtype=np.int64)[numbers]
        whole, unseen = (_perplexity(answers[name].to_numpy()[at], lengths) for name in ("logp", "unseen"))
        return pa.table({"doc_id": block["doc_id"], "lang": block["lang"], "perplexity": whole, "unseen": unseen})

    unseen = F.get("apart", F.col("block") % FOLDS).alias("unseen")
    asked = placed.groupBy("block").applyInArrow(ask, "block int, run string").join(answers, "run")
    return (placed.groupBy("block").cogroup(asked.select("block", "run", "logp", unseen).groupBy("block"))
            .applyInArrow(score, "doc_id long, lang string, perplexity double, unseen double"))


def likely_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    Each id sets one bit of a filter that every executor gets, so a join with a long list afterwards moves hardly more
    texts than it keeps. The filter has a fixed largest size: a list that outgrows it lets more other rows pass.
    """
    size = min(FILTER_BITS, 16 * max(1, ids.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1
    bit = F.bitmap_bit_position(place)
    bits = (ids.select(F.bitmap_bucket_number(place).alias("part"), bit.alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("part"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns))


def judge_quality(df: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every row of ``df`` (``doc_id, lang, text`` and others).

    ``trusted_ids`` (``doc_id``) names the documents the model learns from. A document stays when its
    perplexity is at most that of ``quantile`` of its language's trusted documents, each judged by a model that has not
    seen it; a language without any, or a missing one, uses the quantile over all. Empty and missing texts have nothing to learn from and don't stay.
    Without trusted documents there is no threshold, and every other text stays.
    """
    docs = df.select(F.col("doc_id").cast("long"), "lang", "text")
    # written first, so that Spark knows its size: a small list goes to the texts; likely ones are shuffled only for a large list
    trusted_ids = stored(trusted_ids.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct(), "trusted")
    # an inner join, which keeps its place after the filter: Spark moves a semi-join in front of it, to all texts
    trusted = likely_listed(docs, trusted_ids).join(trusted_ids, "doc_id")
    scored = stored(perplexities(docs, trusted), "perplexities")
    known = scored.join(trusted_ids, "doc_id", "left_semi")
    limits = (known.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("unseen", quantile, 10_000).alias("own"))
              .where("of is not null"))
    overall = known.agg(F.percentile_approx("unseen", quantile, 10_000)).first()[0]
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    return (scored.join(F.broadcast(limits), F.col("lang") == F.col("of"), "left")
            .select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it stays."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, tables_dir, "documents"), good)
