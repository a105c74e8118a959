"""Group spelling variants: words that are one letter apart, with the frequent form that each rare one belongs to.

Candidates come from pivotal grams. All two-letter grams are ranked, rare ones first. A word's prefix is its three
rarest grams; one edit spoils at most one of two grams that don't overlap, so of two words one edit apart, one has a pivot
(the rarest such pair, found by dynamic programming) that the other has in its prefix. The edit lies on one side of that gram, so
the words are alike up to the gram's end or from its start on. Words meet on this common part, which says more than the
gram and its position alone, and a comparison of the whole words decides.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitag.llm.batches import with_columns
from lexitag.llm.line_dedup import LOWER, UPPER
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Letters A-Z and the range of Latin-1 that holds accented letters: 116 characters, so fewer than 14,000 grams.
RUNS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Letters of a gram. An edit spoils this many grams at most, so a prefix has one more.
GRAM = 2


def grams_by_rarity(word: str, ranks: dict[str, int]) -> list[tuple[int, int]]:
    """``rank, place`` of each gram of a word, rarest first."""
    return sorted((ranks[word[i:i + GRAM]], i) for i in range(len(word) - GRAM + 1))


def prefix_places(ordered: list[tuple[int, int]]) -> list[int]:
    """Places of the rarest grams, with all that rank like the last of them."""
    last = ordered[min(GRAM, len(ordered) - 1)][0]
    return [place for rank, place in ordered if rank <= last]


def pivots(grams: Iterable[tuple[int, int]], count: int = 2) -> list[int]:
    """Places of ``count`` grams that don't overlap and have the smallest sum of ranks.

    From left to right, the best choice of k grams either leaves out the gram at hand or adds it to the best choice of
    k - 1 grams that end before it.
    """
    grams = sorted((place, rank) for rank, place in grams)
    best: list[list[tuple[float, tuple[int, ...]]]] = [[(0, ())] + [(math.inf, ())] * count]
    for i, (place, rank) in enumerate(grams):
        before = i
        while before and grams[before - 1][0] > place - GRAM:
            before -= 1
        best.append([(0, ())] + [min(best[i][k], (best[before][k - 1][0] + rank, (*best[before][k - 1][1], place)))
                                 for k in range(1, count + 1)])
    return list(best[-1][count][1])


def _sides(word: Column, places: str) -> Column:
    """For each gram, the word up to the gram's end and the word from the gram's start on, told apart by a mark."""
    return F.flatten(F.transform(places, lambda i: F.array(
        F.concat(F.substring(word, F.lit(1), i + GRAM), F.lit(">")), F.concat(F.lit("<"), F.substring(word, i + 1, F.length(word))))))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``, both ways, for all words of the column ``word`` that differ by exactly one letter.

    A letter is inserted, deleted or replaced. Words are distinct, made of ``RUNS``, and have at least four letters; shorter ones
    have no two grams apart and are left out.
    """
    words = words.select("word").where(F.length("word") >= 2 * GRAM)
    places = F.sequence(F.lit(1), F.length("word") - GRAM + 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring(F.col("word"), i, F.lit(GRAM)))).alias("gram"))
    counted = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "gram").collect()  # fewer than 14,000
    ranks = words.sparkSession.sparkContext.broadcast({row.gram: rank for rank, row in enumerate(counted)})

    def make():
        def choose(column: pa.Array):
            prefixes, chosen, letters = [], [], []
            for word in column.to_pylist():
                letters.append(sum({1 << ord(c) % 61 for c in word}))
                ordered = grams_by_rarity(word, ranks.value)
                prefixes.append(prefix_places(ordered))
                inside = set(prefixes[-1])
                chosen.append(pivots(g for g in ordered if g[1] in inside))
            return [pa.array(prefixes, pa.list_(pa.int32())), pa.array(chosen, pa.list_(pa.int32())), pa.array(letters, pa.int64())]
        return choose

    numbers = T.ArrayType(T.IntegerType())
    made = [T.StructField("prefix", numbers), T.StructField("pivots", numbers), T.StructField("letters", T.LongType())]
    signed = stored(with_columns(words, ["word"], made, make), "grams")
    asked = signed.select("word", "letters", F.explode(_sides(F.col("word"), "pivots")).alias("part"))
    index = signed.select(F.col("word").alias("near"), F.col("letters").alias("near_letters"),
                          F.explode(_sides(F.col("word"), "prefix")).alias("part"))
    # one edit takes one letter away and brings one, so a cheap look at the sets of letters spares most comparisons
    found = (asked.join(index, "part").where(F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))
    return found.union(found.select("near", "word")).distinct()


def spelling_forms(words: DataFrame, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (distinct ``word``, not missing, and its count ``n``).

    ``form`` is the most frequent word that is one letter apart, if it is at least ``factor`` times as frequent (ties: the first
    in code-point order); ``root`` is where following the forms ends. Words without a form are their own root. An empty
    table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    formed = F.col("n") * factor <= -F.col("best.less")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.less")).alias("form_n")), "forms")

    # counts grow by the factor from form to form, which bounds the steps to a root; each round doubles those taken
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, factor) + 1)) if most > 1 else 0):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return (forms.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_words(df: DataFrame, min_length: int = 6, min_count: int = 5, deletion: int | None = None) -> DataFrame:
    """``word, n``: the words (runs of ``RUNS``, A-Z in lower case) of the column ``text``, with how often they occur.

    Words with fewer than ``min_length`` letters or ``min_count`` occurrences are left out. With ``deletion``, a hash of
    ``doc_id`` and the word picks one of so many words in a document, which loses a letter; this gives a measure of
    how well lost letters are found. A missing text has no words. Repeated rows count each time.
    """
    words = df.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUNS), F.lit(0))).alias("word"))
    if deletion:
        picked = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        at = (picked % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring(F.col("word"), at + 2, F.length("word")))
        words = words.select(F.when(picked % deletion == 0, cut).otherwise(F.col("word")).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of all documents with the form each is a variant of; one word in 199 of a document loses a letter first."""
    return spelling_forms(corpus_words(read_table(spark, tables_dir, "documents"), deletion=199))
