"""Repeatable train / held-out assignment.

A row's subset is a function of its key and the seed only: a hash of (seed, key) into 10,000
buckets, compared with the cumulative weights. Unlike randomSplit it does not depend on
partitioning or row order, needs no shuffle and never looks at the label; copies of a row share
its key and therefore its subset.

Two hashes are offered. 'xxhash64' (the default) is Spark's native 64-bit hash over the key
columns: no string is built per row. 'md5' takes the first 8 hex digits of
md5('<seed>:' || key), which any SQL engine can reproduce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def _as_list(keys) -> list[Column]:
    if isinstance(keys, (Column, str)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def hash_bucket(keys, seed: int, method: str = "xxhash64") -> Column:
    """0..9999, uniform over keys, fixed for a (seed, key) pair."""
    cols = _as_list(keys)
    if method == "xxhash64":
        return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(BUCKETS))
    if method == "md5":
        if len(cols) != 1:
            raise ValueError("the md5 bucket takes one key column")
        digest = F.md5(F.concat(F.lit(f"{seed}:"), cols[0].cast("string")))
        return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(BUCKETS))
    raise ValueError(f"unknown hash method: {method}")


def subset_of(keys, weights: Sequence[float], names: Sequence[str], seed: int,
              method: str = "xxhash64") -> Column:
    """Name of the subset a key falls in; weights are normalized to sum to 1."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    bucket = hash_bucket(keys, seed, method)
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        cond = bucket < F.lit(int(round(bound * BUCKETS)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def train_test_split(df: DataFrame, keys, weights=(0.8, 0.2), seed: int = 1234,
                     column: str = "subset", method: str = "xxhash64") -> DataFrame:
    """Add `subset` = 'train' or 'test'."""
    return df.withColumn(column, subset_of(keys, list(weights), ["train", "test"], seed, method))


def fitted_weights(df: DataFrame, keys, weights=(0.8, 0.2), seed: int = 1234,
                   method: str = "xxhash64") -> tuple[float, float]:
    """Weights whose split of these rows comes nearest to the wanted one. In a small table the
    buckets are filled unevenly; their counts, BUCKETS at most, decide where to part them."""
    bucket = hash_bucket(keys, seed, method).alias("bucket")
    counts = df.groupBy(bucket).count().orderBy("bucket").collect()
    wanted = sum(row["count"] for row in counts) * weights[0] / sum(weights)
    bound, off, reached = weights[0] / sum(weights), wanted, 0
    for row in counts:
        reached += row["count"]
        if abs(reached - wanted) < off:
            bound, off = (row["bucket"] + 1) / BUCKETS, abs(reached - wanted)
    return bound, 1 - bound


def employment_key() -> list[Column]:
    """Key of a CSV employment row: its file and line."""
    return [F.col("src_file"), F.col("src_line")]
