"""Odd inputs that once gave wrong results, against brute force and the libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from lexitag.llm import neighbours, toxicity
from lexitag.llm.token_counts import PrefixCounter


def test_control_characters_are_counted():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = tokenizers.Tokenizer.from_file(path)
    own.no_padding()
    own.no_truncation()
    with open(path, "rb") as file:
        counter = PrefixCounter(file.read())
    r = random.Random(8)
    for text in [chr(c) for c in range(128)] + ["".join(chr(r.randrange(128)) for _ in range(r.randint(1, 40))) for _ in range(500)]:
        assert counter.document(text)[-1] == len(own.encode(text, add_special_tokens=False).ids), repr(text)


@pytest.mark.parametrize("kind", ["one-hot", "sparse", "one very long"])
def test_neighbours_are_exact(spark, kind):
    r = np.random.default_rng(3)
    if kind == "one-hot":
        vectors = np.eye(16)[r.integers(0, 16, 900)]
    elif kind == "sparse":
        vectors = (r.random((900, 24)) < 0.15).astype(float)
        vectors[:, 0] += ~vectors.any(axis=1)
    else:
        vectors = r.integers(-4, 5, (900, 8)).astype(float)
        vectors[:, 0] += 10
        vectors[77] *= 1e8
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(df, F.col("vec_id") % 30 == 0, k=9).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    for query in range(0, 900, 30):
        scores = vectors @ vectors[query]
        assert found[query] == sorted((i for i in range(900) if i != query), key=lambda i: (-scores[i], i))[:9]


def test_without_labels_nothing_is_toxic(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    for few in (labels.limit(0), labels.where("toxic = 0")):
        scores = toxicity.score_toxicity(docs, toxicity.learn_from_labels(docs, few))
        assert scores.where(F.col("score") < corpus_pipeline.MOST_TOXIC).count() == docs.count()
