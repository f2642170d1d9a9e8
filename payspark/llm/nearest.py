"""Approximate nearest neighbours by inner product: multiprobe p-stable hashing.

Vectors are extended by one component so that the largest inner product becomes the smallest
distance; those of similar length share a scale, so that a few long ones do not blur the others. Gaussian projections cut space into cells, in several independent tables; each query
visits its own cell and the neighbouring ones in the order in which they are likeliest to hold its
nearest vectors, and everything found there is ranked by the exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .settle import settle
from .text_batches import mix, powers

#: Vectors of one cell that are compared with its queries at a time.
BLOCK_ROWS = 2048


class CellHash:
    """The cells of one table for vectors of one length."""

    def __init__(
        self, table: int, size: int, band: int, hashes: int, width: float, longest: float
    ) -> None:
        drawn = np.random.default_rng([table, size])
        self.directions = drawn.normal(size=(size + 1, hashes)) / (width * longest)
        self.shift = drawn.uniform(0, 1, hashes)
        self.steps = np.array(list(product((0, -1, 1), repeat=hashes)))
        self.salt = mix(mix(np.array([table * 65537 + size], np.uint64)) + np.uint64(band + 5000))

    def place(self, extended: np.ndarray) -> np.ndarray:
        return extended @ self.directions + self.shift

    def keys(self, cells: np.ndarray) -> np.ndarray:
        spread = cells.astype(np.int64).view(np.uint64) * powers(cells.shape[-1] + 1)[1:]
        return mix(spread.sum(axis=-1, dtype=np.uint64) + self.salt).view(np.int64)

    def probes(self, extended: np.ndarray, count: int) -> np.ndarray:
        """Keys of the `count` likeliest cells of each query, by the distance to their borders."""
        at = self.place(extended)
        own = np.floor(at)
        inner = at - own
        border = np.stack([np.zeros_like(inner), 1 - inner, inner], axis=-1) ** 2
        total = sum(border[:, i, self.steps[:, i]] for i in range(at.shape[1]))
        order = np.argsort(total, axis=1, kind="stable")[:, :count]
        return self.keys(own[:, None, :] + self.steps[order])


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in vectors])


def usable(vector: str) -> Column:
    """Neither null nor empty nor all zero, and every component finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    count: int = 20,
    tables: int = 8,
    hashes: int = 6,
    width: float = 2.0,
    probes: int = 32,
) -> DataFrame:
    """For each query row its `count` nearest other rows found, as (query_id, rank, id, score).

    score is the inner product in double precision; ties go to the smaller id, and a query with
    fewer candidates gets them all. Null, empty and zero vectors and vectors with a null or
    non-finite component take no part; vectors of different lengths never meet. Equal vectors are
    hashed once for their `count` + 1 smallest ids, which is all a result can hold, so any number
    of copies costs no more. Ids are unique; an empty table gives no rows. More tables or probes
    raise the recall, narrower cells lower the work.
    """
    chosen = vectors.select(
        F.col(vec_id).alias("id"),
        F.col(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where(usable("vector"))
    same = Window.partitionBy("vector").orderBy("id")
    first = chosen.withColumn("place", F.row_number().over(same)).where(F.col("place") <= count + 1)
    queries = (
        chosen.where("asks")
        .withColumn("place", F.row_number().over(same))
        .where("place = 1")
        .select("id", "vector", F.lit(True).alias("asks"))
    )
    rows = settle(
        first.select("id", "vector", F.lit(False).alias("asks")).unionByName(queries)
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") ** 2))
    # One scale for each doubling of length, and at most some 2,000 of them in double precision.
    band = F.round(F.log2(norm)).cast("int").alias("band")
    longest = dict(rows.where("not asks").groupBy(band).agg(F.max(norm)).collect())

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, asks), part in batch.groupby([batch["vector"].map(len), "asks"]):
                data = stacked(part["vector"])
                norms = np.linalg.norm(data, axis=1)
                bands = np.round(np.log2(norms)).astype(int)
                for band, table in product(longest, range(tables)):
                    cells = CellHash(table, size, band, hashes, width, longest[band])
                    own = np.full(len(part), True) if asks else bands == band
                    if not own.any():
                        continue
                    if asks:
                        scaled = data * (longest[band] / norms)[:, None]
                        keys = cells.probes(np.column_stack([scaled, 0 * norms]), probes)
                    else:
                        rest = np.sqrt(np.maximum(longest[band] ** 2 - norms[own] ** 2, 0))
                        extended = np.column_stack([data[own], rest])
                        keys = cells.keys(np.floor(cells.place(extended)))[:, None]
                    yield pd.DataFrame(
                        {
                            "cell": keys.ravel(),
                            "id": np.repeat(part["id"].to_numpy()[own], keys.shape[1]),
                            "vector": part["vector"][own].repeat(keys.shape[1]).to_numpy(),
                            "asks": asks,
                        }
                    )

    kind = vectors.schema[vec_id].dataType.simpleString()
    numbers = vectors.schema[vector].dataType.simpleString()
    placed = rows.mapInPandas(to_cells, f"cell long, id {kind}, vector {numbers}, asks boolean")
    found = settle(in_shared_cells(placed, count + 1, kind).distinct())
    # Queries whose cells held too few vectors meet all vectors of their size, in blocks.
    enough = found.groupBy("first").count().where(F.col("count") > count)
    short = rows.where("asks").join(enough.select(F.col("first").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        everyone = rows.where("not asks").unionByName(short)
        one_cell = everyone.withColumn("cell", F.size("vector").cast("long"))
        found = found.unionByName(in_shared_cells(one_cell, count + 1, kind)).distinct()
    answers = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    askers = chosen.where("asks").select(F.col("id").alias("query_id"), "vector")
    by_vector = queries.select(F.col("id").alias("first"), "vector")
    return (
        askers.join(by_vector, "vector")
        .select("query_id", "first")
        .join(found, "first")
        .where("query_id <> id")
        .withColumn("rank", answers)
        .where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(vec_id), "score")
    )


def in_shared_cells(placed: DataFrame, count: int, kind: str) -> DataFrame:
    """(first, id, score): for each query and block of a cell it visits, the nearest vectors.

    Crowded cells are dealt out in blocks of bounded size, and their queries go to each block.
    """
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("asks") / BLOCK_ROWS).cast("int").alias("turns"),
    )
    dealt = placed.join(sizes.where("blocks > 0 and turns > 0"), "cell")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("turns")).otherwise(F.col("blocks")))
    other = F.when(F.col("asks"), F.col("blocks")).otherwise(F.col("turns"))
    dealt = dealt.select(
        "cell", "id", "vector", "asks", own.cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), other - 1)).alias("other"),
    )
    block = F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("block")
    turn = F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("turn")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        others = group[~asks].sort_values("id")
        asked = group[asks]
        if others.empty or asked.empty:
            return pd.DataFrame({"first": asked["id"][:0], "id": asked["id"][:0], "score": 0.0})
        data, queries = stacked(others["vector"]), stacked(asked["vector"])
        ids, names = others["id"].to_numpy(), asked["id"].to_numpy()
        best = np.argsort(-np.round(queries @ data.T, 12), axis=1, kind="stable")[:, :count]
        exact = (queries[:, None, :] * data[best]).sum(axis=2)
        return pd.DataFrame(
            {
                "first": np.repeat(names, best.shape[1]),
                "id": ids[best].ravel(),
                "score": exact.ravel(),
            }
        )

    return (
        dealt.select("cell", "id", "vector", "asks", block, turn)
        .groupBy("cell", "block", "turn")
        .applyInPandas(compare, f"first {kind}, id {kind}, score double")
    )
