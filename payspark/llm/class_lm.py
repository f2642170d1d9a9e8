"""Scoring texts with a class-based bigram model in the manner of Brown et al.: exchange clustering
assigns words to classes, and a text's probability is made of class transitions and of words given
their class.

The most frequent words and word endings are clustered first, among themselves. Then every word of the
corpus moves to the class that suits the classes of the words before it best. These counts stay spread
over the cluster; tasks hold only words that make up a fixed share of all tokens, of which there can
only be so many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .settle import settle
from .text_batches import flat_bytes, hash_strings, split_words, text_slices

CLASSES = 40
#: One in so many tokens must be the same word for every task to hold its count and class; the counts
#: and classes of all others are joined.
HELD_SHARE = 500_000
#: One in so many tokens must be the same word, or have the same ending, for it to be clustered first.
FIRST_WORDS, FIRST_ENDINGS = 4000, 1000
#: How often the words before each word are counted, and how often all words may move each time.
PASSES, MOVES = 2, 2


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts: words in lower-case A-Z, then one end for each text.

    Returns each token's number, the hash and the ending (last two bytes) of each number, and the
    bounds of each text. The end has the last number, the hash 0 and the ending 0.
    """
    words, firsts = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    data, bounds = flat_bytes(coded.dictionary)
    hashes = np.append(hash_strings(coded.dictionary), np.uint64(0)).view(np.int64)
    endings = np.zeros(len(hashes), np.int64)
    if len(data):
        last = bounds[1:] - 1
        before = np.where(np.diff(bounds) > 1, data[last - 1], 0)
        endings[:-1] = data[last] + 256 * before.astype(np.int64)
    tokens = np.full(len(words) + len(texts), len(hashes) - 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    tokens[np.arange(len(words)) + owner] = coded.indices.to_numpy()
    return tokens, hashes, endings, firsts + np.arange(len(texts) + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) for every distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, hashes, endings, _ = tokens_of(batch["text"])
            counts = np.bincount(tokens, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(endings), pa.array(counts)], ["word", "ending", "n"]
            )

    found = docs.select("text").mapInArrow(count, "word long, ending long, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Units:
    """What is clustered first: unit numbers of frequent words, by hash, and of endings."""

    words: np.ndarray
    of_word: np.ndarray
    of_ending: np.ndarray
    count: int

    def number(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        return look_up(self.words, self.of_word, hashes, self.of_ending[endings])


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise) -> np.ndarray:
    """The values of the wanted keys; `keys` are in order."""
    if not len(keys):
        return np.broadcast_to(otherwise, wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def choose_units(held: pd.DataFrame, endings: pd.DataFrame, total: int) -> Units:
    """Units of the held words (word, n), ordered by word, and of all endings (ending, n)."""
    words = held["word"][held["n"] * FIRST_WORDS >= total].to_numpy(np.int64)
    own = endings["ending"][endings["n"] * FIRST_ENDINGS >= total].to_numpy(np.int64)
    of_ending = np.zeros(1 << 16, np.int64)  # unit 0: all endings that are not clustered
    of_ending[own] = np.arange(1, len(own) + 1)
    first = 1 + len(own)
    return Units(words, np.arange(first, first + len(words)), of_ending, first + len(words))


def count_transitions(docs: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one, the end of a text also standing before it."""
    size = units.count

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in text_slices(batches):
            tokens, hashes, endings, _ = tokens_of(batch["text"])
            unit = units.number(hashes, endings)[tokens]
            total += np.bincount(np.roll(unit, 1) * size + unit, minlength=size * size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    pairs = docs.select("text").mapInArrow(count, "pair long, n long")
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size * size)
    counts[found["pair"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(size, size)


def exchange_classes(counts: np.ndarray, classes: int, sweeps: int = 5) -> np.ndarray:
    """Class of each unit. Units move one by one, frequent ones first, to the class with which the
    classes' bigrams say most about each other, until a sweep moves none."""

    firsts, seconds = counts.sum(axis=1), counts.sum(axis=0)
    order = np.argsort(-firsts, kind="stable")
    chosen = np.empty(len(counts), np.int64)
    chosen[order] = np.arange(len(counts)) % classes
    member = np.eye(classes)[chosen]
    table = member.T @ counts @ member
    for _ in range(sweeps):
        moved = False
        for unit in order[firsts[order] > 0]:
            old, itself = chosen[unit], counts[unit, unit]
            member[unit] = 0
            after, before = counts[unit] @ member, counts[:, unit] @ member
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            own, now = np.diag(table), weigh(table)
            gain = (weigh(table + after) - now).sum(axis=1)
            gain += (weigh(table + before[:, None]) - now).sum(axis=0)
            gain += weigh(own + after + before + itself) + weigh(own)
            gain -= weigh(own + after) + weigh(own + before)
            for sums, size in ((table.sum(axis=1), firsts[unit]), (table.sum(axis=0), seconds[unit])):
                gain -= weigh(sums + size) - weigh(sums)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            member[unit, new], chosen[unit] = 1, new
            moved |= new != old
        if not moved:
            break
    return chosen


@dataclass
class History:
    """The class that a word has for the word after it: its own if tasks hold the word, else that of its
    ending."""

    held: np.ndarray  # hashes of the held words, in order
    of_held: np.ndarray
    of_ending: np.ndarray

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        return look_up(self.held, self.of_held, hashes, self.of_ending[endings])


def first_history(docs: DataFrame, vocabulary: DataFrame, total: int) -> History:
    """Classes of the most frequent words and endings, given all words as (word, ending, n)."""
    held = vocabulary.where(F.col("n") * HELD_SHARE >= total).toPandas().sort_values("word")
    endings = vocabulary.groupBy("ending").agg(F.sum("n").alias("n")).toPandas()
    units = choose_units(held, endings, total)
    class_of = exchange_classes(count_transitions(docs, units), CLASSES)
    hashes = held["word"].to_numpy(np.int64)
    of_held = class_of[units.number(hashes, held["ending"].to_numpy(np.int64))]
    return History(hashes, of_held, class_of[units.of_ending])


def count_contexts(docs: DataFrame, history: History) -> DataFrame:
    """For every word: its count `n`, the class that `history` gives it, and how often it follows each
    class, as the lists `before` and `times`."""
    shared = docs.sparkSession.sparkContext.broadcast(history)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, hashes, endings, _ = tokens_of(batch["text"])
            classes = shared.value.classes(hashes, endings)
            before = np.roll(classes[tokens], 1)
            pairs, times = np.unique(tokens * CLASSES + before, return_counts=True)
            words = pairs // CLASSES
            columns = hashes[words], classes[words], pairs % CLASSES, times
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(np.int64)) for c in columns], ["word", "class", "before", "times"]
            )

    found = docs.select("text").mapInArrow(count, "word long, class long, before long, times long")
    # A word has one row at most for each class and slice of text, so no word fills a partition.
    return (
        found.repartition("word")
        .groupBy("word", "class", "before")
        .agg(F.sum("times").alias("times"))
        .groupBy("word", "class")
        .agg(F.sum("times").alias("n"), F.collect_list("before").alias("before"),
             F.collect_list("times").alias("times"))
    )


def count_classes(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each class (column) follows each other one (row), and the distinct words of each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1, CLASSES))  # the last row counts distinct words
        for batch in batches:
            own, before = batch["class"].to_numpy(), batch["before"]
            class_of = np.repeat(own, pc.list_value_length(before).to_numpy())
            pairs, times = before.flatten().to_numpy() * CLASSES + class_of, batch["times"].flatten()
            total[:-1] += np.bincount(pairs, times, CLASSES**2).reshape(CLASSES, CLASSES)
            total[-1] += np.bincount(own, minlength=CLASSES)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(total.ravel()[places].astype(np.int64))], ["place", "n"]
        )

    found = words.select("class", "before", "times").mapInArrow(count, "place long, n long")
    found = found.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((CLASSES + 1, CLASSES))
    table.flat[found["place"].to_numpy(np.int64)] = found["n"]
    return table[:-1], table[-1]


def weigh(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def best_classes(
    own: np.ndarray, n: np.ndarray, bounds: np.ndarray, before: np.ndarray, times: np.ndarray,
    table: np.ndarray,
) -> np.ndarray:
    """For each word the class in which it makes the words of the corpus likeliest, if all others stay.
    `before` and `times` hold the words' contexts one after the other, cut at `bounds`."""
    rows, word = np.arange(len(own)), np.repeat(np.arange(len(own)), np.diff(bounds))

    def gained(counts: np.ndarray, at, added: np.ndarray, own: np.ndarray) -> np.ndarray:
        """What adding to each class's counts changes, once they are taken from the word's own class."""
        entries = np.arange(len(added))
        left, now = counts[at], weigh(counts)[at]
        left[entries, own] -= added
        now[entries, own] = weigh(left[entries, own])
        return weigh(left + added[:, None]) - now

    gain = np.add.reduceat(gained(table, before, times, own[word]), bounds[:-1])
    gain -= gained(table.sum(axis=0)[None], np.zeros(len(own), np.int64), n, own)
    best = gain.argmax(axis=1)
    return np.where(gain[rows, best] > gain[rows, own] + 1e-6, best, own)


def move_words(words: DataFrame, table: np.ndarray) -> DataFrame:
    """Every word of `count_contexts` in its best class, given the classes' counts."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                before, times = batch["before"], batch["times"]
                bounds = np.append(0, np.cumsum(pc.list_value_length(before).to_numpy()))
                chosen = best_classes(
                    batch["class"].to_numpy(), batch["n"].to_numpy(), bounds,
                    before.flatten().to_numpy(), times.flatten().to_numpy(), table,
                )
                place = batch.schema.get_field_index("class")
                yield batch.set_column(place, "class", pa.array(chosen))

    return words.mapInArrow(move, words.schema)


@dataclass
class ClassModel:
    """Everything a task needs to score texts, but for the counts and classes of rarer words."""

    history: History
    held_counts: np.ndarray
    held_classes: np.ndarray
    step: np.ndarray  # log10 of a class's (column) share after another (row), over the class's room


def class_steps(table: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """What a word adds to a text's log10 probability besides its own count, by the class before it and
    its class. A class has room for its tokens, with one added for each word and one for the unseen."""
    general = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    backing = 10.0  # transitions seen less often than this lean on the class's general share
    smoothed = (table + backing * general) / (table.sum(axis=1, keepdims=True) + backing)
    return np.log10(smoothed) - np.log10(table.sum(axis=0) + distinct + 1)


def train_class_model(
    docs: DataFrame, vocabulary: DataFrame, total: int
) -> tuple[ClassModel, DataFrame]:
    """Cluster the words of (text) rows, given as settled (word, ending, n) with the sum of n. Returns the
    model and every word's count and class as (word, n, class)."""
    history = first_history(docs, vocabulary, total)
    for last in [False] * (PASSES - 1) + [True]:
        words = settle(count_contexts(docs, history))
        for _ in range(MOVES):
            words = move_words(words, count_classes(words)[0])
        words = settle(words)
        held = words.where(F.col("n") * HELD_SHARE >= total).select("word", "n", "class")
        held = held.toPandas().sort_values("word")
        classes = held["class"].to_numpy(np.int64)
        if not last:
            history = replace(history, of_held=classes)
    model = ClassModel(history, held["n"].to_numpy(np.int64), classes, class_steps(*count_classes(words)))
    return model, words.select("word", "n", "class")


def score_texts(
    docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    The model learns from the rows where `learns` is true, and from all of them. Returns the id,
    `n_tokens`, `n_known` (tokens that occur in the learning texts), `train_tokens` (all tokens of
    those), `base_score` (the same text under a unigram model with one added to each count) and
    `score`. Null texts are empty, and an empty text is one end of text. Without learning texts
    both scores treat every token as unseen. Repeated rows are scored each; an empty table gives
    no rows.
    """
    chosen = docs.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), learns.alias("learns")
    )
    learning = chosen.where("learns")
    vocabulary = settle(count_words(learning))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    trained, words = train_class_model(learning, vocabulary, total)
    model = docs.sparkSession.sparkContext.broadcast(trained)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = model.value, TaskContext.get().partitionId() << 33
        for batch in text_slices(batches):
            tokens, hashes, endings, bounds = tokens_of(batch["text"])
            history = known.history.classes(hashes, endings)
            count = look_up(known.history.held, known.held_counts, hashes, -1)
            classes = look_up(known.history.held, known.held_classes, hashes, history)
            gained = np.add.reduceat(np.log10(np.maximum(count, 0) + 1)[tokens], bounds[:-1])
            before, at = np.roll(history[tokens], 1), classes[tokens]
            steps = known.step[before, at]
            rare = count[tokens] < 0
            rare_bounds = np.append(0, np.cumsum(rare))[bounds].astype(np.int32)
            rows = len(bounds) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + rows)),
                    batch["id"],
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(bounds) - np.diff(rare_bounds)),
                    pa.array(gained),
                    pa.array(gained + np.add.reduceat(steps, bounds[:-1])),
                    pa.ListArray.from_arrays(rare_bounds, pa.array(hashes[tokens[rare]])),
                    pa.ListArray.from_arrays(rare_bounds, pa.array((before * CLASSES + at)[rare])),
                ],
                ["row", "id", "n_tokens", "held", "base", "score", "rare", "taken"],
            )
            row += rows

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = settle(
        chosen.select("id", "text").mapInArrow(
            score,
            f"row long, id {kind}, n_tokens long, held long, base double, score double, "
            "rare array<long>, taken array<long>",
        )
    )
    # Rarer words were taken to be unseen, in the class of their ending.
    steps = F.array(*map(F.lit, trained.step.ravel().tolist()))
    taken = F.col("token.taken")
    own = F.get(steps, taken - taken % CLASSES + F.col("class")) - F.get(steps, taken)
    rest = (
        scored.select("row", F.explode(F.arrays_zip("rare", "taken")).alias("token"))
        .join(words, F.col("token.rare") == F.col("word"))
        .select("row", F.log10(F.col("n") + 1).alias("more"), own.alias("own"))
        .groupBy("row")
        .agg(F.sum("more").alias("more"), F.sum("own").alias("own"), F.count("*").alias("found"))
    )
    more, own = F.coalesce("more", F.lit(0.0)), F.coalesce("own", F.lit(0.0))
    room = F.log10(F.lit(float(total + distinct + 1)))
    return scored.drop("rare", "taken").join(rest, "row", "left").select(
        F.col("id").alias(doc_id),
        "n_tokens",
        (F.col("held") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * room).alias("base_score"),
        (F.col("score") + more + own).alias("score"),
    )
