"""Toxicity scoring: subword embeddings averaged per passage into a linear softmax, trained jointly.

A document is as toxic as its most toxic passage, so one insult counts the same in a short and in
a very long text. Misspelt and inflected words share the vectors of their character n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import byte_keys, flat_bytes, mix, powers, split_words, text_slices
from .training_sample import labelled_sample

BITS = 19
#: Lengths of the character n-grams, in bytes, with the marks around a word counted in.
SIZES = (4, 5, 6)
PASSAGE_WORDS = 12
#: A passage is averaged over at least so many subwords, so a few words alone prove little.
LEAST_SUBWORDS = 60


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams of each distinct word, flat, and the bounds of each word's slots."""
    cased = pc.utf8_lower(pc.utf8_trim(words, ".,;:!?\"'()[]{}«»¡¿*#%&$|"))
    opening, closing, joint = (pa.scalar(mark, pa.large_string()) for mark in ("<", ">", ""))
    marked = pc.binary_join_element_wise(opening, cased, closing, joint)
    data, bounds = flat_bytes(marked)
    keys, starts, ends = byte_keys(data), bounds[:-1], bounds[1:]
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    owners, slots = [], []
    for size in SIZES:
        if len(data) < size:
            continue
        total = np.zeros(len(data) - size + 1, dtype=np.uint64)
        for place, step in enumerate(powers(size)):
            total += keys[place : place + len(total)] * step
        inside = np.arange(len(total)) + size <= ends[owner[: len(total)]]
        owners.append(owner[: len(total)][inside])
        slots.append((mix(total[inside]) >> np.uint64(64 - BITS)).astype(np.int64))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
    owners, slots = np.concatenate(owners), np.concatenate(slots)
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(starts))
    return slots[order], np.concatenate([[0], np.cumsum(counts)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments of the first axis; empty segments give 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float32)
    filled = np.diff(bounds) > 0
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return sums


def passages(first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the passages, in words, and each text's first passage. What is left of a text goes
    to its last passage; every text has at least one, if only an empty one."""
    sizes = np.diff(first_words)
    counts = np.maximum(1, sizes // PASSAGE_WORDS)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    starts = np.repeat(first_words[:-1], counts) + place * PASSAGE_WORDS
    return np.append(starts, first_words[-1]), firsts


@dataclass
class ToxicityModel:
    """What each subword slot adds to the log-odds of a passage that consists of it alone."""

    slot_odds: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each whole text to be toxic; 0 for a text without words."""
        words, first_words = split_words(texts)
        if len(words) == 0:
            return np.zeros(len(texts))
        bounds, firsts = passages(first_words)
        coded = words.dictionary_encode()
        slots, ends = subwords(coded.dictionary)
        word = coded.indices.to_numpy()
        odds = segment_sums(self.slot_odds[slots], ends)[word]
        weight = np.diff(ends).astype(float)[word]
        sizes = np.maximum(segment_sums(weight, bounds), LEAST_SUBWORDS)
        means = segment_sums(odds, bounds) / sizes
        chances = 1 / (1 + np.exp(-(np.maximum.reduceat(means, firsts[:-1]) + self.bias)))
        return np.where(np.diff(first_words) > 0, chances, 0.0)


def fit_toxicity(
    rows: list[tuple[str, int]],
    size: int = 8,
    steps: int = 36,
    rate: float = 0.2,
    least_share: float = 0.01,
    clean_weight: float = 4.0,
    decay: float = 0.95,
    whole_steps: int = 8,
    seed: int = 11,
) -> ToxicityModel:
    """Fit on (text, 0 or 1) rows.

    The first third of the steps learns from whole documents. After that a toxic document stands
    for its most toxic passage, and a clean one for all its passages. Subwords found in fewer texts
    than three, or than `least_share` of the toxic ones, stay neutral. With fewer than two labels among the rows, the model
    gives every text the share of toxic rows, or 0 without rows.
    """
    truth = np.array([label for _, label in rows], dtype=np.float32)
    if len(set(truth)) < 2:
        share = float(truth.mean()) if len(truth) else 0.0
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 40.0 * (2 * share - 1))
    words, first_words = split_words(pa.array([t for t, _ in rows], pa.large_string()))
    coded = words.dictionary_encode()
    slots, ends = subwords(coded.dictionary)
    word = coded.indices.to_numpy()
    weight = np.diff(ends).astype(np.float32)[word]
    row_of_word = np.repeat(np.arange(len(rows)), np.diff(first_words))
    word_texts = np.bincount(np.unique(word.astype(np.int64) << 32 | row_of_word) >> 32)
    least_texts = max(3, least_share * truth.sum())
    common = np.bincount(slots, np.repeat(word_texts, np.diff(ends)), 1 << BITS) >= least_texts
    kept = common[slots]
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    known, slots = np.flatnonzero(common), (np.cumsum(common) - 1)[slots[kept]]
    order = np.argsort(word, kind="stable")
    word_bounds = np.searchsorted(word[order], np.arange(len(ends)))
    bounds, firsts = passages(first_words)
    passage_of_word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    clean = np.repeat(truth == 0, np.diff(firsts))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(known), size)).astype(np.float32)
    output, bias = rng.normal(0, 0.3, size).astype(np.float32), np.zeros(1, np.float32)
    pace = [np.zeros_like(value) for value in (vectors, output, bias)]
    for step in range(steps):
        whole = step < whole_steps
        spans, span_of_word = (
            (first_words, row_of_word) if whole else (bounds, passage_of_word)
        )
        sums = segment_sums(segment_sums(vectors[slots], ends)[word], spans)
        counts = np.maximum(segment_sums(weight, spans), LEAST_SUBWORDS)
        means = sums / counts[:, None]
        odds = means @ output
        if whole:
            wanted, share = truth, np.where(truth > 0, truth.mean(), 1 - truth.mean())
        else:
            wanted, share = np.zeros(len(odds)), np.where(clean, clean.sum() / clean_weight, np.inf)
            top = most_in_each(odds, firsts)[truth > 0]
            wanted[top], share[top] = 1, len(top)
        errors = (1 / (1 + np.exp(-(odds + bias[0]))) - wanted) / share
        errors = errors / len(rows) if whole else errors
        by_word = segment_sums((errors / counts)[span_of_word][order], word_bounds)
        by_slot = np.bincount(slots, np.repeat(by_word, np.diff(ends)), minlength=len(known))
        slopes = (by_slot[:, None] * output, means.T @ errors, np.array([errors.sum()]))
        for value, slope, moving in zip((vectors, output, bias), slopes, pace):
            # The clearest subword moves by the whole rate, others in proportion, rare ones hardly.
            moving *= 0.8
            moving += rate * slope / max(float(np.abs(slope).max()), 1e-12)
            value -= moving
        vectors *= decay
    slot_odds = np.zeros(1 << BITS, np.float32)
    slot_odds[known] = vectors @ output
    return ToxicityModel(slot_odds, float(bias[0]))


def most_in_each(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Place of the largest value of each segment, the first one on ties. No segment is empty."""
    largest = np.repeat(np.maximum.reduceat(values, firsts[:-1]), np.diff(firsts))
    places = np.where(values == largest, np.arange(len(values)), len(values))
    return np.minimum.reduceat(places, firsts[:-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    per_label: int = 1_000,
    max_chars: int = 8_000,
) -> ToxicityModel:
    """Fit on at most `per_label` documents of each label, each of at most `max_chars` characters.
    `labels` holds (id, label): 0, 1, or null for documents that are not labelled."""
    return fit_toxicity(labelled_sample(docs, labels, doc_id, text, per_label, max_chars))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row (id, score) for each document, whatever other columns it has.

    The whole text counts. Texts without words, null ones included, score 0; repeated
    rows give repeated, equal results.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = pa.array(model.score(batch["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["id"], scores], ["id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return chosen.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", doc_id)
