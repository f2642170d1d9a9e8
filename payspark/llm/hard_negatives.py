"""Hard negatives for contrastive training: for each anchor and its nearest rows of the same label, the
rows of other labels that come close, but not too close.

Anchors meet all rows in blocks. A block of anchors and a tile of rows are multiplied as 64-bit
integers by Strassen's recursion, and every task keeps only the best scores of its anchors, which are
then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .settle import settle

#: Rows of a tile, and anchors of a block.
TILE_ROWS = 1024
BLOCK_ANCHORS = 512
#: Anchors that a task meets with its tiles; it holds the best scores of each.
TASK_ANCHORS = 32 * BLOCK_ANCHORS
#: Sides of matrices that are multiplied directly.
DIRECT = 16
#: Largest sum of squares of a vector, so that a hundredfold score fits in 64 bits.
LONGEST = 2.0**56

LOWEST = -(2**62)


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T for 64-bit integers, by Strassen's seven products of half the size. Odd sides are padded
    with zeros. Sums may wrap on the way; a result that fits in 64 bits is exact."""
    (rows, size), columns = a.shape, len(b)
    if min(rows, columns, size) <= DIRECT:
        return a @ b.T
    a = np.pad(a, [(0, rows % 2), (0, size % 2)])
    b = np.pad(b, [(0, columns % 2), (0, size % 2)])
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[:rows, :columns]


class BestScores:
    """The highest scores offered to each of several rows, ties to the smaller id."""

    def __init__(self, rows: int, keep: int) -> None:
        self.scores = np.full((rows, keep), LOWEST, np.int64)
        self.ids = np.zeros((rows, keep), np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of `rows` (first axis) with `ids` (second axis); LOWEST is no score."""
        keep = self.scores.shape[1]
        bar = self.scores[rows, -1]
        if len(ids) > keep:
            bar = np.maximum(bar, np.partition(scores, -keep, axis=1)[:, -keep])
        at, column = np.nonzero((scores >= bar[:, None]) & (scores > LOWEST))
        row = np.concatenate([at, np.repeat(np.arange(len(rows)), keep)])
        score = np.concatenate([scores[at, column], self.scores[rows].ravel()])
        name = np.concatenate([ids[column], self.ids[rows].ravel()])
        order = np.lexsort((name, -score, row))
        row = row[order]
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < keep]
        self.scores[rows] = score[best].reshape(-1, keep)
        self.ids[rows] = name[best].reshape(-1, keep)


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of a matrix, shorter ones padded with zeros."""
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def packed(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Up to `size` rows (id, label, vector, bounds) as one row of four binary matrices."""
    names = [f"{prefix}_{name}" for name in ("ids", "labels", "vectors", "bounds")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held += [batch.slice(i, size) for i in range(0, batch.num_rows, size)]
            while sum(part.num_rows for part in held) >= size:
                table = pa.Table.from_batches(held)
                yield tile(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(part.num_rows for part in held):
            yield tile(pa.Table.from_batches(held))

    def tile(table: pa.Table) -> pa.RecordBatch:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = as_matrix(table["vector"].combine_chunks())
        bounds = as_matrix(table["bounds"].combine_chunks())
        data = [[matrix.tobytes()] for matrix in (ids, labels, vectors, bounds)]
        return pa.RecordBatch.from_arrays([pa.array(cell, pa.binary()) for cell in data], names)

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in names))


def unpacked(row: dict, prefix: str) -> list[np.ndarray]:
    ids, labels, vectors, bounds = (
        np.frombuffer(row[f"{prefix}_{name}"], np.int64)
        for name in ("ids", "labels", "vectors", "bounds")
    )
    return [ids, labels, vectors.reshape(len(ids), -1), bounds.reshape(len(ids), -1)]


def same_length(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, [(0, 0), (0, size - m.shape[1])]) for m in (a, b))


def offer_positives(best: list[BestScores], anchors: list, tile: list) -> None:
    """Offer each anchor the other rows of its label."""
    (ids, labels, vectors, _), (others, other_labels, other_vectors, _) = anchors, tile
    vectors, other_vectors = same_length(vectors, other_vectors)
    for label in np.intersect1d(labels, other_labels):
        rows, columns = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
        scores = multiply(vectors[rows], other_vectors[columns])
        scores[ids[rows, None] == others[columns]] = LOWEST
        best[0].offer(rows, scores, others[columns])


def window_offers(low: int, high: int):
    """Offer each anchor the rows of other labels that score `low` to `high` percent of a positive."""

    def offer(best: list[BestScores], anchors: list, tile: list) -> None:
        (_, labels, vectors, positives), (others, other_labels, other_vectors, _) = anchors, tile
        scores = multiply(*same_length(vectors, other_vectors))
        scores[labels[:, None] == other_labels] = LOWEST
        rows = np.arange(len(labels))
        for place, positive in enumerate(positives.T):
            # Whole numbers between the two bounds; a missing positive has none.
            least, most = -(-low * positive[:, None] // 100), high * positive[:, None] // 100
            missing = positive[:, None] == LOWEST
            inside = (scores >= least) & (scores <= most) & ~missing
            best[place].offer(rows, np.where(inside, scores, LOWEST), others)

    return offer


def best_scores(anchors: DataFrame, tiles: DataFrame, offer, places: int, keep: int) -> DataFrame:
    """(anchor_id, place, id, score): what `offer` leaves of all tiles for each anchor, the best `keep`
    of each task's tiles for each of `places`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[BestScores]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = unpacked(row, "anchor")
                best = held.get(row["anchor_ids"])
                if best is None:
                    best = [BestScores(len(block[0]), keep) for _ in range(places)]
                    held[row["anchor_ids"]] = best
                offer(best, block, unpacked(row, "tile"))
        for ids, best in held.items():
            for place, found in enumerate(best):
                row, column = np.nonzero(found.scores > LOWEST)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(ids, np.int64)[row]),
                        pa.array(np.full(len(row), place, np.int32)),
                        pa.array(found.ids[row, column]),
                        pa.array(found.scores[row, column]),
                    ],
                    ["anchor_id", "place", "id", "score"],
                )

    blocks = settle(packed(anchors, BLOCK_ANCHORS, "anchor"))
    # Every block of anchors meets every tile: a stated set of queries against all rows.
    met = tiles.crossJoin(blocks.hint("shuffle_replicate_nl"))
    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return (
        met.mapInArrow(compare, "anchor_id long, place int, id long, score long")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= keep)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(scale * x), and a score is the inner product of two rows. Each
    anchor's positives are its best `positives` other rows of the same label; for each of them come the
    best `negatives` rows of other labels whose score is `low` to `high` percent of the positive's.
    Ties go to the smaller id; a pair without such rows is left out. Ids and labels are whole numbers.
    Rows with a null id, label, vector or component, with a non-finite component or with a sum of
    squares above LONGEST take no part. Missing components of shorter vectors are 0. Repeated rows
    count once; an empty table gives no rows.
    """
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x * scale, 2))
    rows = (
        vectors.select(
            F.col(vec_id).cast("long").alias("id"),
            F.col(label).cast("long").alias("label"),
            F.col(vector).cast("array<double>").alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        )
        .where("id is not null and label is not null and vector is not null")
        .where(~broken)
        .where(squares <= LONGEST)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
        .distinct()
    )
    no_bounds = F.array().cast("array<long>").alias("bounds")
    rows = settle(rows.select("id", "label", "vector", "asks", no_bounds))
    tiles = settle(packed(rows.drop("asks"), TILE_ROWS, "tile"))
    turns = max(1, -(-rows.where("asks").count() // TASK_ANCHORS))
    anchors = rows.where("asks").drop("asks").repartition(turns)
    near = settle(best_scores(anchors, tiles, offer_positives, 1, positives))
    scores = F.transform(
        F.sequence(F.lit(1), F.lit(positives)),
        lambda rank: F.coalesce(F.try_element_at("by_rank", rank), F.lit(LOWEST).cast("long")),
    )
    bounds = (
        near.groupBy(F.col("anchor_id").alias("id"))
        .agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("by_rank"))
        .select("id", scores.alias("bounds"))
    )
    bounded = anchors.drop("bounds").join(bounds, "id").select("id", "label", "vector", "bounds")
    offer = window_offers(low, high)
    far = best_scores(bounded.repartition(turns), tiles, offer, positives, negatives)
    chosen = near.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return chosen.join(far, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
