"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a word budget. A budget of several times the source's own size first takes whole
passes over it; the rest is a weighted sample: every document draws an exponential key divided by its
quality weight, and documents are taken in key order until the budget is used up.

No source is sorted as a whole. Keys are first counted in narrow ranges, which shows in which range the
budget ends; only that range is sorted, so a source with a third of all documents costs no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

#: Key ranges per source: a range of the largest source holds about this fraction of its documents.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of stretches without blanks (space, tab, line and page breaks); 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources in code point order, a missing one last, weigh ``weights`` in turn and divide ``share``
    times the total size. No target exceeds ``most_repeats`` times its source; what this cuts off goes to
    the others by weight. This is the level at which the capped shares add up to the total.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("__level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("__weight", weight)
              .withColumn("__cap", F.col("source_size") * most_repeats)
              .withColumn("__level", F.col("__cap") / F.col("__weight"))
              .withColumn("__total", F.sum("source_size").over(everything) * share)
              .withColumn("__open", F.sum("__weight").over(everything)
                          - F.coalesce(F.sum("__weight").over(before), F.lit(0.0)))
              .withColumn("__left", F.col("__total") - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))))
    # the first source, by level, whose cap is above its fair share sets the level; later ones only give less
    fair = F.when(F.col("__left") / F.col("__open") <= F.col("__level"), F.col("__left") / F.col("__open"))
    return (ranked.withColumn("__fair", F.max(fair).over(everything))
            .withColumn("target", F.least("__cap", F.coalesce(F.col("__fair") * F.col("__weight"), F.col("__cap"))))
            .select("source", "source_size", "target"))


def sampling_key(doc_id: Column, weight: Column, seed: int = 42) -> Column:
    """An exponential draw divided by the weight, the same on every run; smaller keys are taken first."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11)
    return -F.log((bits + 0.5) / F.lit(float(2 ** 53))) / F.greatest(F.coalesce(weight, F.lit(1.0)), F.lit(1e-9))


def mix_sources(df: DataFrame, size: str, source: str = "source", doc_id: str = "doc_id", weight: str | None = None,
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times`` (how often the mix takes the document).

    ``size`` names the column with each document's length (missing: 0), ``weight`` an optional one with
    its quality weight, around 1 (missing: 1). See ``source_targets`` for the budgets. Whole passes come
    first; then documents are taken by ``sampling_key`` while at least half of the next one fits, so a
    source misses its target by half a document at most. Documents are never cut. Ties are broken by id,
    then size; repeated rows are sampled like any other rows. An empty table stays empty, and columns
    already named like a new one are replaced.
    """
    new = ("source_size", "target", "times")
    df = df.drop(*[c for c in df.columns if c.lower() in new])
    key = sampling_key(F.col(doc_id), F.col(weight).cast("double") if weight else F.lit(1.0), seed)
    length = F.coalesce(F.col(size), F.lit(0)).cast("long")
    keyed = (df.withColumn("__key", key).withColumn("__size", length)
             .withColumn("__range", F.floor((1 - F.exp(-F.col("__key"))) * KEY_RANGES).cast("int")))

    ranges = (keyed.groupBy(F.col(source).alias("source"), F.col("__range").alias("range"))
              .agg(F.sum("__size").alias("range_size")))
    ranges = stored(ranges, "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share,
                             most_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    same = starts["source"].eqNullSafe(targets["source"])
    plan = starts.join(targets, same).select(starts["source"].alias("__source"), starts["range"].alias("__of"),
                                             "start", "source_size", "target")

    joined = keyed.join(plan, keyed[source].eqNullSafe(plan["__source"]) & (keyed["__range"] == plan["__of"]))
    before = (Window.partitionBy(source, "__range").orderBy("__key", doc_id, "__size")
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("start") + F.coalesce(F.sum("__size").over(before), F.lit(0)) + F.col("__size") / 2
    times = passes + F.when((rest > 0) & (middle <= rest), 1).otherwise(0)
    return joined.withColumn("times", times.cast("int")).select(*df.columns, *new)


def quality_weights(df: DataFrame, labels: DataFrame, good: float = 2.0, bad: float = 0.5) -> DataFrame:
    """Add ``quality_weight``: ``good`` or ``bad`` for documents labelled so, 1 for all others."""
    marks = labels.groupBy(F.col("doc_id").alias("__labelled")).agg(F.max("quality").alias("__quality"))
    weight = F.when(F.col("__quality") == 1, good).when(F.col("__quality") == 0, bad).otherwise(1.0)
    return (df.join(marks, df["doc_id"] == marks["__labelled"], "left").withColumn("quality_weight", weight)
            .drop("__labelled", "__quality"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with all their columns.

    Rows that share an id are taken equally often.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(stored(quality_weights(sizes, labels), "document-sizes"), "size", weight="quality_weight")
    taken = mixed.groupBy(F.col("doc_id").alias("__id")).agg(F.max("times").alias("__times")).where("__times > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("__times")))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["__id"])).select(*[docs[c] for c in docs.columns], copies)
            .select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stored(quality_weights(docs, read_table(spark, tables_dir, "labels")), "document-sizes")
    mixed = mix_sources(sized, "size", weight="quality_weight")
    return mixed.select("doc_id", "size", F.col("source_size").cast("long"), "target",
                        (F.col("size") * F.col("times")).alias("taken"))
