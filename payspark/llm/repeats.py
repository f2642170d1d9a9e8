"""Removing passages that occur more than once in a corpus, by suffix sorting.

Suffixes are sorted by bucket-pointer refinement: buckets of equal first bytes are split by the
bucket numbers found at later offsets, and each step reuses the numbers of the one before. Only
suffixes that can have an equal partner are sorted: each window of the wanted length is filed
under one shorter string inside it, chosen by its content alone, so that equal windows meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .settle import settle
from .text_batches import byte_keys, flat_bytes, mix, powers, text_slices

#: Positions worked on at a time.
CHUNK = 1 << 19
FILTER_BITS = 26
#: Files with more different texts than this are counted window by window instead of sorted.
MOST_SORTED = 4096
#: Run texts that a task remembers, so as not to send them again. Forgetting them only costs time.
REMEMBERED = 1 << 17
_BASE = 0x9E3779B97F4A7C15


@cache
def _chunk_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return powers(size, np.uint64(_BASE)), powers(size, np.uint64(inverse))


class Hashes:
    """64-bit hashes of any stretch of a byte array, independent of where it lies."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _chunk_powers(2 * CHUNK)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_keys(data) * up[: len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:count]) * self.down[:count])


def reach(length: int) -> int:
    """How many neighbouring places the string that files a window is chosen from."""
    return 1 << max(length // 3, 1).bit_length() - 1


def text_pieces(bounds: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Stretches [from, to) of bytes to work on: whole texts of up to CHUNK bytes together, or
    CHUNK windows of a longer one. Where a text is cut depends on nothing but the text."""
    text = 0
    while text < len(bounds) - 1:
        first = int(bounds[text])
        after = int(np.searchsorted(bounds, first + CHUNK, side="right")) - 1
        if after > text:
            yield first, int(bounds[after])
        else:
            after, end = text + 1, int(bounds[text + 1])
            for start in range(first, end - length + 1, CHUNK):
                yield start, min(start + CHUNK + length - 1, end)
        text = after


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple]:
    """Runs of neighbouring windows of `length` bytes that are filed under the same string.

    Yields for each piece of the data: the hashes of that string and of the run's whole text, and
    the run's first and last window. Each window that lies within one text is in exactly one run,
    and a text has the same runs whatever other texts come with it.
    """
    choice = reach(length)
    size = length - choice + 1
    low = np.uint64(CHUNK * 2 - 1)
    for first, end in text_pieces(bounds, length):
        if end - first < length:
            continue
        hashes = Hashes(data[first:end])
        grams = hashes.all_of(size)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while span < choice:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        chosen = (least & low).astype(np.int64)
        inside = np.zeros(len(chosen), bool)
        new = np.ones(len(chosen), bool)
        new[1:] = chosen[1:] != chosen[:-1]
        text = max(int(np.searchsorted(bounds, first, side="right")) - 1, 0)
        while text < len(bounds) - 1 and bounds[text] < first + len(chosen):
            start = max(int(bounds[text]) - first, 0)
            inside[start : max(int(bounds[text + 1]) - length + 1 - first, start)] = True
            new[start] = True
            text += 1
        starts = np.flatnonzero(new & inside)
        if not len(starts):
            continue
        breaks = np.flatnonzero(new | ~inside)
        ends = np.append(breaks, len(chosen))[np.searchsorted(breaks, starts, side="right")] - 1
        place = mix((chosen[starts] - starts).astype(np.uint64))
        whole = hashes.of(starts, ends + length) ^ place
        yield grams[chosen[starts]], whole, starts + first, ends + first


def file_runs(docs: DataFrame, length: int) -> DataFrame:
    """How often each filing string occurs, for those that do more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for core, *_ in window_runs(*flat_bytes(batch["text"]), length):
                cores, times = np.unique(core, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cores.view(np.int64)), pa.array(times)], ["core", "n"]
                )

    counted = docs.select("text").mapInArrow(count, "core long, n long")
    return counted.groupBy("core").agg(F.sum("n").alias("n")).where("n > 1").select("core")


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A table of 2**FILTER_BITS bits in which the hashed keys are set, whatever their number. It
    spares most other rows a shuffle; the more keys it holds, the more others pass as well, so
    nothing may rely on it."""
    place = F.shiftrightunsigned(F.col(key), 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    found = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = found.toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys may be in a filter."""
    place = keys >> np.uint64(64 - FILTER_BITS)
    found = table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))
    return (found & np.uint64(1)).astype(bool)


def find_runs(docs: DataFrame, length: int, cores: DataFrame) -> DataFrame:
    """The runs (core, whole, key, start, windows) filed under strings that occur repeatedly."""
    table = docs.sparkSession.sparkContext.broadcast(key_filter(cores, "core"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = flat_bytes(batch["text"])
            keys = batch["key"].to_numpy()
            for core, whole, first, last in window_runs(data, bounds, length):
                kept = passes(table.value, core)
                text = np.searchsorted(bounds, first[kept], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(core[kept].view(np.int64)),
                        pa.array(whole[kept].view(np.int64)),
                        pa.array(keys[text]),
                        pa.array(first[kept] - bounds[text]),
                        pa.array((last - first + 1)[kept].astype(np.int32)),
                    ],
                    ["core", "whole", "key", "start", "windows"],
                )

    return docs.select("key", "text").mapInArrow(
        find, "core long, whole long, key long, start long, windows int"
    )


def run_texts(docs: DataFrame, length: int, runs: DataFrame) -> DataFrame:
    """The given runs, unique in (core, whole), with the bytes that each covers as `part`."""
    table = docs.sparkSession.sparkContext.broadcast(key_filter(runs, "whole"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in text_slices(batches):
            data, bounds = flat_bytes(batch["text"])
            for core, whole, first, last in window_runs(data, bounds, length):
                kept = np.flatnonzero(passes(table.value, whole))
                kept = kept[np.unique(whole[kept], return_index=True)[1]]
                hashes = whole[kept].tolist()
                kept = kept[np.fromiter((h not in sent for h in hashes), bool, len(hashes))]
                if len(sent) > REMEMBERED:
                    sent.clear()
                sent.update(hashes)
                parts = [
                    data[a:b].tobytes() for a, b in zip(first[kept], last[kept] + length)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(core[kept].view(np.int64)),
                        pa.array(whole[kept].view(np.int64)),
                        pa.array(parts, pa.binary()),
                    ],
                    ["core", "whole", "part"],
                )

    found = docs.select("text").mapInArrow(cut, "core long, whole long, part binary")
    return found.join(runs, ["core", "whole"]).dropDuplicates(["core", "whole"])


def refine_buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket number of the `length` bytes at each place, equal for equal bytes; places with fewer
    bytes left are compared as if zeros followed.

    Starts with buckets of four bytes, numbered by their place in sorted order. Each step splits the
    buckets that still hold several places by the bucket at the end of what is sorted so far, which
    doubles the sorted length; the first part of a split bucket keeps its number, and buckets of one
    place are never touched again.
    """
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    gram = sum(padded[i : i + len(data)] << np.uint32(24 - 8 * i) for i in range(4))
    buckets = np.zeros(len(data), np.int64)
    open_places = split_buckets(buckets, np.arange(len(data)), gram.astype(np.int64))
    done = min(4, length)
    while done < length and len(open_places):
        ahead = min(done, length - done)
        later = open_places + ahead
        inside = later < len(data)
        pointers = np.where(inside, buckets[np.where(inside, later, 0)], -1)
        open_places = split_buckets(buckets, open_places, pointers)
        done += ahead
    return buckets


def split_buckets(buckets: np.ndarray, places: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Split the buckets that hold `places` by their pointers, and return the places that still share
    one. `places` are all members of their buckets."""
    order = np.lexsort((pointers, buckets[places]))
    places, pointers, old = places[order], pointers[order], buckets[places[order]]
    new_bucket = np.append(True, old[1:] != old[:-1])[: len(old)]
    new_part = new_bucket | np.append(True, pointers[1:] != pointers[:-1])[: len(old)]
    at = np.arange(len(places))
    start = np.maximum.accumulate(np.where(new_part, at, 0))
    buckets[places] = old + start - np.maximum.accumulate(np.where(new_bucket, at, 0))
    sizes = np.diff(np.append(np.flatnonzero(new_part), len(places)))
    return places[np.repeat(sizes > 1, sizes)]


def repeated_windows(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, which of its windows occur in another part or again in the same one."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    ends = np.cumsum(sizes)
    buckets = refine_buckets(data, length)
    window = np.arange(len(data))
    inside = window + length <= np.repeat(ends, sizes)
    repeated = np.zeros(len(data), bool)
    repeated[inside] = (np.bincount(buckets[inside]) > 1)[buckets[inside]]
    return [repeated[e - s : e - length + 1] for s, e in zip(sizes, ends)]


def sort_files(parts: DataFrame, length: int) -> DataFrame:
    """(core, whole, found) for the parts of each core: which windows another part shares, as
    bytes of 0 and 1."""

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            if held["part"].map(len).sum() > 2 * CHUNK:
                whole = held["core"] != held["core"].iloc[-1]  # the last file may go on
                if whole.any():
                    yield from pieces(held[whole])
                    held = held[~whole]
        if len(held):
            yield from pieces(held)

    def pieces(held: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Whole files of about CHUNK bytes together, however many a batch holds."""
        sizes = held["part"].map(len)
        new_file = held["core"] != held["core"].shift()
        file_start = (sizes.cumsum() - sizes).where(new_file).ffill()
        for _, piece in held.groupby(file_start // CHUNK):
            yield marked(piece)

    def marked(held: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(held["part"].tolist(), length)
        marks = [f.astype(np.uint8).tobytes() for f in found]
        return held[["core", "whole"]].assign(found=marks)

    return (
        parts.repartition("core")
        .sortWithinPartitions("core")
        .mapInPandas(sort, "core long, whole long, found binary")
    )


def count_windows(parts: DataFrame, length: int) -> DataFrame:
    """The same as `sort_files` for files of any size: each window is counted by its hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, whole, part in zip(*(column.to_pylist() for column in batch.columns)):
                hashed = Hashes(np.frombuffer(part, np.uint8)).all_of(length).view(np.int64)
                count = len(hashed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed), pa.array(np.arange(count, dtype=np.int32))]
                    + [pa.array(np.full(count, value)) for value in (core, whole)],
                    ["window", "place", "core", "whole"],
                )

    each = parts.select("core", "whole", "part").mapInArrow(
        windows, "window long, place int, core long, whole long"
    )
    repeated = each.groupBy("window").count().where("count > 1").select("window")
    places = each.join(repeated, "window").groupBy("core", "whole")

    @F.pandas_udf("binary")
    def marks(found: pd.Series) -> pd.Series:
        return found.map(lambda at: np.bincount(at).astype(np.uint8).tobytes())

    return places.agg(F.collect_list("place").alias("at")).select(
        "core", "whole", marks("at").alias("found")
    )


def removed_spans(starts: list, found: list, windows: list, length: int) -> list[list[int]]:
    """Merge a text's repeated windows into runs of covered bytes [from, to). `found` holds 0 or 1
    for each window of a run, or None if all are repeated."""
    begins = []
    for start, marks, count in zip(starts, found, windows):
        at = np.arange(count) if marks is None else np.flatnonzero(np.frombuffer(marks, np.uint8))
        begins.append(at + start)
    at = np.sort(np.concatenate(begins))
    if not len(at):
        return []
    new = np.append(True, at[1:] > at[:-1] + length)
    last = np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)
    return np.stack([at[new], at[last] + length], axis=1).tolist()


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """(key, spans) of every text, given as (key, text), that holds a window of `length` bytes
    which also starts elsewhere."""
    runs = settle(find_runs(docs, length, settle(file_runs(docs, length))))
    texts = runs.groupBy("core", "whole").agg(F.count("*").alias("n"))
    files = texts.groupBy("core").agg(F.count("*").alias("texts"), F.sum("n").alias("runs"))
    texts = settle(texts.join(files.where("runs > 1"), "core"))
    parts = settle(run_texts(docs, length, texts.where("texts > 1").select("core", "whole", "texts")))
    sorted_ = sort_files(parts.where(F.col("texts") <= MOST_SORTED), length)
    counted = count_windows(parts.where(F.col("texts") > MOST_SORTED), length)
    some = sorted_.unionByName(counted)
    alone = texts.where("n = 1").select("core", "whole").join(some, ["core", "whole"])
    several = texts.where("n > 1").select("core", "whole", F.lit(None).cast("binary").alias("found"))
    verdicts = settle(alone.unionByName(several))

    @F.pandas_udf("array<array<long>>")
    def merge(starts: pd.Series, found: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([removed_spans(*row, length) for row in zip(starts, found, windows)])

    at = F.collect_list(F.struct("start", "found", "windows")).alias("at")
    per_text = runs.join(verdicts, ["core", "whole"]).groupBy("key").agg(at)
    spans = merge("at.start", "at.found", "at.windows").alias("spans")
    return per_text.select("key", spans).where(F.size("spans") > 0)


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400
) -> DataFrame:
    """Add to each document `removed`, the spans [from, to) of its UTF-8 bytes covered by a string
    of `length` bytes (at most 2**19) that also starts anywhere else in the corpus, and `kept`,
    the remaining bytes.

    Every occurrence is removed, the first one too, and all are judged on the texts as given, not
    on what is left. Matches never cross documents but may lie within one. Null texts are empty;
    texts shorter than `length` stay whole; repeated rows repeat each other. Columns already named
    `removed` or `kept` are replaced, others pass through.
    """
    key = "repeats key"
    keyed = docs.withColumn(key, F.xxhash64(doc_id, text))
    found = settle(find_repeats(keyed.select(F.col(key).alias("key"), F.col(text).alias("text")), length))
    table = docs.sparkSession.sparkContext.broadcast(key_filter(found, "key"))

    @F.pandas_udf("boolean")
    def touched(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(table.value, keys.to_numpy(np.int64).view(np.uint64)))

    @F.pandas_udf("binary")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_out(t.encode(), s) for t, s in zip(texts, spans)])

    none = F.array().cast("array<array<long>>")
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = keyed.withColumn("repeats touched", touched(key))
    joined = marked.where("`repeats touched`").join(
        found.select(F.col("key").alias(key), F.col("spans").alias("repeats spans")), key, "left"
    )
    cut = joined.withColumn("removed", F.coalesce("repeats spans", none)).withColumn(
        "kept", without(whole, F.col("removed"))
    )
    rest = marked.where("not `repeats touched`").withColumns(
        {"removed": none, "kept": whole.cast("binary")}
    )
    columns = [c for c in docs.columns if c not in ("removed", "kept")] + ["removed", "kept"]
    names = [f"`{c}`" for c in columns]
    return cut.select(*names).unionByName(rest.select(*names))


def cut_out(data: bytes, spans: list) -> bytes:
    """The bytes outside the spans, which are in order and apart."""
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done:start])
        done = end
    return b"".join(kept) + data[done:]
