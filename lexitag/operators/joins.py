"""Joins that stay balanced when a few keys own a large share of the rows.

A key holding, say, a third of a table would put a third of the join into one task. Such hot
keys are found with a sketch of frequent items in one pass over the key column alone. Their rows are
then spread over ``salts`` sub-keys by a hash of a row identifier, and the other side's rows for
just those keys are repeated once per sub-key (bounded by ``len(hot_keys) * salts`` rows when that
side has one row per key). Rows without a key match nothing and are spread too, where the join keeps them. Cold keys keep sub-key 0, so the join is one pass over each side with
no extra scan and no duplicated rows in the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys that the sketch of frequent items keeps in each task; counts are exact up to about this many distinct keys.
SKETCHED_KEYS = 8192


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.05) -> list:
    """Keys of ``df`` holding at least ``min_share`` of its rows (largest first); there are at most ``1 / min_share``.

    One pass without a shuffle of keys: each task sends a sketch of fixed size. Its counts can be off by a small share of the
    rows, so a key right at the limit may be on either side; a salted join gives the same rows either way.
    """
    most = math.ceil(1 / min_share) + 1  # the missing key takes a place
    top = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(max(SKETCHED_KEYS, most)))
    found = df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).first()
    return [t["item"] for t in found["top"] if t["item"] is not None and t["count"] >= min_share * found["rows"]]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", hot_keys: Sequence = (),
                salt_by: Sequence[str] = (), salts: int = 32) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of ``hot_keys`` spread over ``salts`` tasks.

    ``salt_by`` names the columns of ``big`` whose hash picks a hot row's sub-key (an id, so the
    choice is the same on every retry). Supports ``inner``, ``left``, ``left_semi`` and
    ``left_anti``; NULL keys never match, as in the plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = list(hot_keys)
    keeps_missing = how in ("left", "left_anti") and bool(salt_by)
    if not hot and not keeps_missing:
        return big.join(small, key, how)
    if not salt_by:
        raise ValueError("salting hot keys needs the columns that identify a row")
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts)).cast("int")
    big_s = big.withColumn("__salt", F.when(is_hot | F.col(key).isNull(), spread).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_s = small.withColumn("__salt", F.explode(copies))
    return big_s.join(small_s, [key, "__salt"], how).drop("__salt")
