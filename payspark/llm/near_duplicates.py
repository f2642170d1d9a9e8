"""Near-duplicate documents by BagMinHash: signatures of weighted shingle sets from hierarchical
Poisson processes, banded into candidates whose multiset overlap is then counted exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .settle import settle
from .text_batches import hash_words, mix, powers, split_words, text_slices

SHINGLE_WORDS = 5
#: Matches texts with a word.
WORDED = r"[^ \t-\r]"
#: A pair of similarity 0.8 shares no band with probability (1 - 0.8**6)**24, less than 0.001.
BANDS, BAND_ROWS = 24, 6

#: Buckets of up to so many texts are compared by joins, larger ones inside tasks.
SMALL_BUCKET = 16
#: Texts and bytes that one side of a comparison inside a task holds, about.
SIDE_TEXTS, SIDE_BYTES = 1000, 6 << 20

_NEXT = np.uint64(0xD1342543DE82EF95)
_UNIT = 1.0 / (1 << 53)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text, hash, count), ordered by text and hash. A text
    of fewer words than a shingle is one shingle; a text without words has none."""
    words, firsts = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    place, end = np.arange(len(words)), firsts[owner + 1]
    hashed, total = hash_words(words), np.zeros(len(words), np.uint64)
    for ahead, factor in enumerate(powers(SHINGLE_WORDS + 1)[1:]):
        total[: len(total) - ahead] += np.where(
            (place + ahead < end)[: len(total) - ahead], hashed[ahead:] * factor, np.uint64(0)
        )
    whole = (place + SHINGLE_WORDS <= end) | (place == firsts[owner])
    owner, hashed = owner[whole], mix(total[whole])
    order = np.lexsort((hashed, owner))
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], hashed[starts], np.diff(np.append(starts, len(owner)))


def uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)) + np.uint64(1)) * _UNIT


def signatures(texts: pa.Array, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """BagMinHash signature of each text; two texts agree in a place with a probability equal to
    their weighted Jaccard similarity. Texts without words have undefined signatures.

    A shingle that occurs w times owns the weights from 0 to w. The weights are cut at powers of
    two, and each part carries a Poisson process of its own that is the same in all texts; where
    w lies inside a part, only points below w count. A signature place keeps the earliest point
    that falls on it, so processes are followed only until all places are filled.
    """
    owner, hashed, counts = shingles(texts)
    totals = np.bincount(owner, counts, minlength=len(texts))
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    share = np.minimum((counts[element] - low) / width, 1.0)
    state = mix(hashed[element] + level.astype(np.uint64) * _NEXT)
    owner = owner[element]
    earliest = np.full(len(texts) * size, np.inf)
    until = size * (np.log(size) + 5) / np.maximum(totals, 1)
    pending = totals > 0
    while pending.any():
        todo = np.flatnonzero(pending[owner])
        text, at, wide, part = owner[todo], state[todo], width[todo], share[todo]
        time = np.zeros(len(todo))
        while len(text):
            at = mix(at + _NEXT)
            time = time - np.log(uniform(at)) / wide
            near = time <= until[text]
            text, at, wide, part, time = (x[near] for x in (text, at, wide, part, time))
            drawn = mix(at ^ _NEXT)
            counted = uniform(mix(drawn)) <= part
            slot = (drawn % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, (text * size + slot)[counted], time[counted])
        pending &= np.isinf(earliest.reshape(-1, size)).any(axis=1)
        until = until * 2
    return earliest.reshape(-1, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    keys = (mix(bits) * powers(BAND_ROWS + 1)[1:]).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    total = np.zeros(len(left))
    sides = []
    for texts in (left, right):
        owner, hashed, counts = shingles(texts)
        total += np.bincount(owner, counts, minlength=len(left))
        sides.append((mix(hashed + owner.astype(np.uint64) * _NEXT), owner, counts))
    (a, owner, counts), (b, _, others) = sides
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount(owner[in_a], np.minimum(counts[in_a], others[in_b]), len(left))
    return common / np.maximum(total - common, 1)


def text_key(doc_id: str, text: str) -> Column:
    """What a row shares with its exact copies. A text without words is only like others of its id."""
    words = F.coalesce(F.col(text).rlike(WORDED), F.lit(False))
    return F.struct(
        F.when(words, F.xxhash64(text)).otherwise(F.xxhash64(doc_id)).alias("a"),
        F.when(words, F.xxhash64(F.lit(1), text)).otherwise(F.lit(0)).alias("b"),
    )


def group_texts(docs: DataFrame, doc_id: str, text: str, threshold: float) -> DataFrame:
    """(same, id, group) for each distinct text with words: its `text_key`, the smallest id among
    its copies, null if none has one, and a number that it shares with the texts of its group.

    Exact copies are first reduced to one text. Then each text is compared with one leader of every
    bucket it is in, which joins most groups at once. After that, only texts of different groups are
    compared: those of a small bucket by a join, those of a crowded one inside tasks that return no
    more links than they join groups. A bucket too large for one task is first compared within parts;
    then its texts outside the largest group are compared with those of the other parts, so that no
    link is lost.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    chosen = docs.select(
        F.col(doc_id).alias("name"), F.col(text).alias("text"), text_key(doc_id, text).alias("same")
    ).where(F.col("text").rlike(WORDED))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys = band_keys(signatures(batch["text"]))
            bounds = np.arange(len(keys) + 1, dtype=np.int32) * BANDS
            bands = pa.ListArray.from_arrays(bounds, keys.view(np.int64).ravel())
            size = pc.binary_length(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["name"], batch["same"], size, bands], ["name", "same", "bytes", "bands"]
            )

    columns = f"name {kind}, same struct<a:long,b:long>, bytes long, bands array<long>"
    signed = chosen.mapInArrow(sign, columns)
    named_first = F.struct(F.col("name").isNull().alias("unnamed"), "name", "bytes", "bands")
    copies = signed.groupBy("same").agg(F.min(named_first).alias("first"))
    texts = settle(copies.select(F.monotonically_increasing_id().alias("id"), "same", "first.*"))
    banded = texts.select("id", "bytes", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.count("*").alias("texts"), parts_of(F.count("*"), F.sum("bytes")).alias("parts")
    )
    members = settle(banded.join(shared.where("texts > 1"), "band"))
    wanted = texts.join(members.select("id").distinct(), "id").select("id", "name", "same")
    named = chosen.join(wanted, ["name", "same"]).select("id", "text").dropDuplicates(["id"])
    # Any number of rows can lack an id: their copies are reduced before they meet.
    unnamed = chosen.where("name is null").select("same", "text").dropDuplicates(["same"])
    unnamed = unnamed.join(wanted.where("name is null"), "same").select("id", "text")
    candidates = settle(named.unionByName(unnamed))

    first = settle(similar_pairs(leader_pairs(members), candidates, threshold))
    groups = settle(connected_components(first))
    small = in_groups(members.where(F.col("texts") <= SMALL_BUCKET), groups)
    found = similar_pairs(small_bucket_pairs(small), candidates, threshold)
    crowded = members.where(F.col("texts") > SMALL_BUCKET)
    part = F.xxhash64("band", F.pmod(F.xxhash64("id"), "parts"))
    within = in_groups(crowded.withColumn("band", part), groups)
    found = found.unionByName(crowded_links(within, candidates, threshold))
    groups = settle(connected_components(with_links(groups, found)))
    divided = crowded.where("parts > 1")
    if not divided.isEmpty():
        found = crowded_links(in_groups(divided, groups), candidates, threshold)
        groups = settle(connected_components(with_links(groups, found)))
    return texts.join(groups, "id", "left").select(
        "same", F.col("name").alias("id"), F.coalesce("group", "id").alias("group")
    )


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """One row (id, class_id) for each row: documents linked by a weighted Jaccard similarity of
    `threshold` or more over five-word shingles, directly or through others, share the smallest id
    among them as class_id.

    Rows without an id are grouped by their text like all others; class_id is null only where no
    document of a group has an id. Texts without words, null ones included, are groups of their
    own. Rows that repeat an id are each grouped by their own text. An empty table gives no rows.
    """
    texts = settle(group_texts(docs, doc_id, text, threshold))
    classes = texts.groupBy("group").agg(F.min("id").alias("class_id"))
    classed = texts.join(classes, "group").select("same", "class_id")
    rows = docs.select(F.col(doc_id).alias("id"), text_key(doc_id, text).alias("same"))
    return rows.join(classed, "same", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id")
    )


def keep_one_of_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Exactly one row of each group of near duplicates, the one with the smallest id; a row
    without an id only where no document of the group has one. Repeated rows are reduced to one,
    also those of texts without words."""
    texts = group_texts(docs, doc_id, text, threshold)
    smallest = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "same")).alias("first")
    kept = settle(texts.groupBy("group").agg(smallest).select("first.same", "first.id"))
    row = F.struct(*(f"`{name}`" for name in docs.columns)).alias("row")
    rows = docs.select(
        text_key(doc_id, text).alias("same"), F.col(doc_id).alias("id"), row,
        F.coalesce(F.col(text).rlike(WORDED), F.lit(False)).alias("worded"),
    )
    repeats = Window.partitionBy("same", "id").orderBy("same")
    named = (
        rows.where("worded and id is not null")
        .join(kept, ["same", "id"], "left_semi")
        .withColumn("repeat", F.row_number().over(repeats))
        .where("repeat = 1")
    )
    # Any number of rows can lack an id or words: they are reduced before they meet.
    others = rows.where("not worded or id is null").dropDuplicates(["same"])
    unnamed = others.where("worded").join(kept.where("id is null"), "same", "left_semi")
    found = [part.select("row.*") for part in (named, unnamed, others.where("not worded"))]
    return found[0].unionByName(found[1]).unionByName(found[2])


def with_links(groups: DataFrame, found: DataFrame) -> DataFrame:
    """New links, and for each group links that stand for those that made it."""
    return groups.select(F.col("id").alias("a"), F.col("group").alias("b")).unionByName(found)


def in_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with the group that each belongs to so far."""
    return members.select("id", "bytes", "band").join(groups, "id", "left").select(
        "id", "bytes", "band", F.coalesce("group", "id").alias("group")
    )


def leader_pairs(members: DataFrame) -> DataFrame:
    """Each text of a bucket with the bucket's smallest id."""
    leaders = members.groupBy("band").agg(F.min("id").alias("a"))
    pairs = members.join(leaders, "band").select("a", F.col("id").alias("b"))
    return pairs.where("a <> b").distinct()


def small_bucket_pairs(placed: DataFrame) -> DataFrame:
    """The pairs of texts of different groups within each bucket."""
    mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    open_ones = placed.join(mixed.where("low < high").select("band"), "band")
    left, right = open_ones.alias("x"), open_ones.alias("y")
    apart = F.expr("x.band = y.band and x.id < y.id and x.group <> y.group")
    return left.join(right, apart).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")
    ).distinct()


def similar_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Those pairs (a, b) of ids whose texts overlap enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
            similar = overlaps(batch["text_a"], batch["text_b"]) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long")


def crowded_links(
    placed: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Links that join all groups of a bucket that hold similar texts. Each text outside the bucket's
    largest group asks all others. Both the asking and the asked are dealt into parts of bounded
    size, and each pair of parts is one piece of work."""
    grouped = placed.groupBy("band", "group").agg(
        F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
    )
    largest = F.max(F.struct("texts", "bytes", "group"))
    asking = F.sum("texts") - largest["texts"], F.sum("bytes") - largest["bytes"]
    buckets = grouped.groupBy("band").agg(
        largest["group"].alias("largest"),
        parts_of(F.sum("texts"), F.sum("bytes")).alias("parts"),
        parts_of(*asking).alias("turns"),
    )
    dealt = F.xxhash64("id")
    mixed = placed.join(buckets.where("turns > 0"), "band").select(
        "band", "id", "group", "parts", "turns",
        (F.col("group") != F.col("largest")).alias("asks"),
        F.pmod(dealt, "parts").alias("own_part"),
        F.pmod(dealt, "turns").alias("own_turn"),
    )
    zero = F.lit(0).cast("long")
    asked = mixed.withColumn("turn", F.explode(F.sequence(zero, F.col("turns") - 1))).select(
        "band", F.col("own_part").alias("part"), "turn", "id", "group",
        (F.col("asks") & (F.col("turn") == F.col("own_turn"))).alias("asks"),
    )
    elsewhere = (
        mixed.where("asks and parts > 1")
        .withColumn("part", F.explode(F.sequence(zero, F.col("parts") - 1)))
        .where("part <> own_part")
        .select("band", "part", F.col("own_turn").alias("turn"), "id", "group", "asks")
    )
    work = asked.unionByName(elsewhere).join(texts, "id")

    def compare(table: pa.Table) -> pa.Table:
        return joining_links(table, threshold)

    return work.groupBy("band", "part", "turn").applyInArrow(compare, "a long, b long")


def parts_of(texts: Column, size: Column) -> Column:
    """How many sides of a comparison so many texts and bytes fill."""
    return F.ceil(F.greatest(texts / SIDE_TEXTS, size / SIDE_BYTES))


def joining_links(table: pa.Table, threshold: float) -> pa.Table:
    """Compare each text that asks with all texts of the table, and return a link for each two
    groups that this joins."""
    tokens, sizes = [], []
    for batch in text_slices(table.select(["text"]).to_batches()):
        owner, hashed, counts = shingles(batch["text"])
        # The second occurrence of a shingle is a token of its own: overlaps are then those of sets.
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        tokens.append(mix(np.repeat(hashed, counts) + turn.astype(np.uint64) * _NEXT))
        sizes.append(np.bincount(owner, counts, minlength=batch.num_rows).astype(np.int64))
    distinct, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    sizes = np.concatenate(sizes)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    group = table["group"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    marked = np.zeros(len(distinct), np.int32)
    left, right = [], []
    for asking in np.flatnonzero(table["asks"].to_numpy()):
        own = codes[starts[asking] : ends[asking]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        similar = common / (sizes + sizes[asking] - common) >= threshold
        joined, first = np.unique(np.where(similar, group, group[asking]), return_index=True)
        for other, place in zip(joined, first):
            if other != group[asking]:
                left.append(asking)
                right.append(place)
        group[np.isin(group, joined)] = group[asking]
    ids = table["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})
