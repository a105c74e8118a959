"""Turn raw documents into encoded training text, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps; the last returns piece ids. Between
stages the documents are written to the cluster's shared folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.llm import exact_dedup, mixing, pieces, simhash, toxicity
from lexitag.llm.stored import stored
from lexitag.sources.tables import read_table

#: Documents with at least this toxicity score are rejected.
MOST_TOXIC = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't find toxic."""
    lexicon = toxicity.learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, lexicon, output="__toxicity").where(F.col("__toxicity") < MOST_TOXIC).drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return simhash.drop_near_duplicates(docs, words=3, limit=3)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions that the sources' weights ask for; small sources repeat."""
    return mixing.mixed_documents(docs, read_table(spark, tables_dir, "labels"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.pieces_of(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
