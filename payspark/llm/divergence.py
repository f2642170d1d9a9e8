"""How far the sources of each language differ in the terms they use, and which terms set them apart.

Terms are counted in Arrow on each partition, partial counts are added up by term, and shards of
terms then compare all sources of their language. Shares are whole numbers per billion, so that a
result does not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .settle import settle
from .text_batches import text_slices

#: What lies between terms: ASCII characters other than letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Partial counts that a task holds before it hands them on.
HELD_COUNTS = 400_000
#: Counts of one language that are compared at a time.
SHARD_COUNTS = 250_000
#: Cells of a table of terms by sources.
BLOCK_CELLS = 1 << 20

_KEYS = ["lang", "source", "term"]


def slice_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term and documents that hold it, by language and source."""
    lists = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), pattern=SEPARATORS)
    terms, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(terms), 0)
    coded = terms.filter(filled).dictionary_encode()
    found = pa.table({"row": row.filter(filled), "term": coded.indices})
    in_text = found.group_by(["row", "term"]).aggregate([([], "count_all")])
    by_source = pa.table(
        {
            "lang": batch["lang"].take(in_text["row"]),
            "source": batch["source"].take(in_text["row"]),
            "term": in_text["term"],
            "count": in_text["count_all"],
        }
    )
    counts = by_source.group_by(_KEYS).aggregate([("count", "sum"), ("count", "count")])
    names = coded.dictionary.take(counts["term"].combine_chunks())
    columns = [counts["lang"], counts["source"], names, counts["count_sum"], counts["count_count"]]
    return pa.table(columns, names=[*_KEYS, "count", "docs"])


def added_up(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(_KEYS).aggregate([("count", "sum"), ("docs", "sum")])
    return sums.select([*_KEYS, "count_sum", "docs_sum"]).rename_columns([*_KEYS, "count", "docs"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a partition, added up as far as HELD_COUNTS of them allow."""
    held: list[pa.Table] = []
    for batch in text_slices(batches):
        held.append(slice_counts(batch))
        if sum(part.num_rows for part in held) > HELD_COUNTS:
            held = [added_up(held)]
            if held[0].num_rows > HELD_COUNTS // 2:
                yield from sent(held.pop())
    if held:
        yield from sent(added_up(held))


def sent(table: pa.Table) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 3 + [pa.int64()] * 2
    yield from table.cast(pa.schema(list(zip(table.column_names, types)))).to_batches(50_000)


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (total + terms)), by long division, so that counts up to
    9 * 10**15 are exact."""
    rest, whole = count + 1, total + terms
    found = np.zeros(np.broadcast_shapes(rest.shape, np.shape(whole)), np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_sources(counts: pa.Table, sources: pa.Table, most_terms: int) -> pa.Table:
    """For one shard of a language's terms: each ordered pair of sources with its summed distance,
    and each source's `most_terms` terms that it uses most above the language's share."""
    names = sources["source"].combine_chunks()
    totals = sources["total"].to_numpy()
    terms, lang_total = sources["terms"][0].as_py(), sources["lang_total"][0].as_py()
    source = pc.index_in(counts["source"], names).to_numpy()
    count = counts["count"].to_numpy()
    coded = counts["term"].combine_chunks().dictionary_encode()
    term = coded.indices.to_numpy()

    sums = np.zeros((len(names), len(names)), np.int64)
    order = np.argsort(term, kind="stable")
    step = max(1, BLOCK_CELLS // len(names))
    for first in range(0, len(coded.dictionary), step):
        last = min(first + step, len(coded.dictionary))
        part = order[np.searchsorted(term, first, sorter=order) : np.searchsorted(term, last, sorter=order)]
        table = np.zeros((last - first, len(names)), np.int64)
        table[term[part] - first, source[part]] = count[part]
        shares = share(table, totals, terms)
        for one in range(len(names)):
            sums[one] += distance(shares[:, one, None], shares).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    pairs = pa.table(
        {
            "source": names.take(pa.array(one)),
            "part": pa.repeat("pair", len(one)),
            "item": names.take(pa.array(other)),
            "value": sums[one, other],
        }
    )
    p = share(count, totals[source], terms)
    q = share(counts["lang_count"].to_numpy(), np.int64(lang_total), terms)
    above = np.flatnonzero(p > q)
    found = pa.table(
        {
            "source": counts["source"].take(above),
            "part": pa.repeat("term", len(above)),
            "item": counts["term"].take(above),
            "value": distance(p[above], q[above]),
        }
    ).sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
    group = pc.index_in(found["source"], names).to_numpy()
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
    return pa.concat_tables([pairs, found.filter(pa.array(place < most_terms))])


def source_divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_documents: int = 3,
    most_terms: int = 200,
) -> DataFrame:
    """(lang, source, part, item, value, rank): part 'pair' compares a source with every other one of
    its language, part 'term' names the `most_terms` terms that it uses most above the language's
    share.

    Terms are runs of letters and of characters outside ASCII, with A to Z in lower case; those in
    fewer than `least_documents` documents of a language are left out of its vocabulary. With p and
    q the shares per billion, smoothed by one occurrence of each term, the distance is the whole part
    of (p - q)**2 / q. Null texts, languages and sources count as empty strings; repeated rows count
    each time; a source without terms is compared all the same; an empty table gives no rows. Other
    columns are not read.
    """
    chosen = docs.select(
        F.coalesce(F.col(lang), F.lit("")).alias("lang"),
        F.coalesce(F.col(source), F.lit("")).alias("source"),
        F.col(text).alias("text"),
    )
    partial = chosen.mapInArrow(
        count_terms, "lang string, source string, term string, count long, docs long"
    )
    of_term = Window.partitionBy("lang", "term")
    kept = settle(
        partial.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("spread", F.sum("docs").over(of_term))
        .where(F.col("spread") >= least_documents)
        .select(
            "lang", "term", "source", "count",
            F.sum("count").over(of_term).alias("lang_count"),
            (F.col("source") == F.min("source").over(of_term)).alias("first"),
        )
    )
    per_lang = kept.groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum("count").alias("lang_total")
    )
    per_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    shards = max(1, -(-kept.count() // SHARD_COUNTS))
    groups = (
        chosen.select("lang", "source")
        .distinct()
        .join(per_source, ["lang", "source"], "left")
        .join(per_lang, "lang", "left")
        .na.fill(0)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard")
    dealt = kept.select("lang", shard, "term", "source", "count", "lang_count")

    def compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
        found = compare_sources(counts, sources, most_terms)
        return found.add_column(0, "lang", pa.repeat(key[0].as_py(), found.num_rows))

    compared = (
        dealt.groupBy("lang", "shard")
        .cogroup(groups.groupBy("lang", "shard"))
        .applyInArrow(compare, "lang string, source string, part string, item string, value long")
    )
    of_source = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(of_source))
        .where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
    )
