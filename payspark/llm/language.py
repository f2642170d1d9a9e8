"""Language identification: sparse multinomial logistic regression over TF-IDF weighted character
n-grams, fitted with follow-the-regularised-leader and an elastic net, then calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .training_sample import labelled_sample

UNDETERMINED = "und"
BITS = 14
_MIXERS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character 1-, 2- and 3-grams of a whole text with their counts. Characters other
    than letters count as spaces; a text without letters has no n-grams."""
    raw = (text or "").lower().encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(raw, dtype=np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    points = np.concatenate([[32], np.where(is_letter, points, 32), [32]]).astype(np.uint32)
    single = points[(points != 32) | np.roll(points != 32, 1)]  # one space between words
    grams = [single * _MIXERS[0]]
    for size in (2, 3):
        grams.append((grams[-1][:-1] ^ (single[size - 1 :] + np.uint32(size))) * _MIXERS[size - 1])
    slots = np.concatenate(grams) >> np.uint32(32 - BITS)
    counts = np.bincount(slots, minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass
class LanguageModel:
    """Weights per n-gram slot and language, with the slots' rarity and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        slots, counts = ngram_counts(text)
        values = np.log1p(counts) * self.rarity[slots]
        return slots, values / max(float(np.linalg.norm(values)), 1e-12)

    def logits(self, text: str | None) -> np.ndarray | None:
        slots, values = self.features(text)
        return values @ self.weights[slots] if len(slots) else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 for a text without letters."""
        scores = self.logits(text) if self.languages else None
        if scores is None:
            return UNDETERMINED, 0.0
        chances = softmax(scores / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram slot occurs, and how many texts there are. Each partition
    adds up its own, so the driver receives one number for each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for one in batch["text"]:
                seen[ngram_counts(one)[0]] += 1
            seen[-1] += len(batch)
        yield pd.DataFrame({"slot": np.flatnonzero(seen), "texts": seen[seen > 0]})

    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "slot int, texts long")
    found = np.zeros((1 << BITS) + 1)
    for slot, texts in counts.groupBy("slot").agg(F.sum("texts")).collect():
        found[slot] = texts
    return found[:-1], int(found[-1])


def fit_languages(
    rows: list[tuple[str, str]],
    frequencies: tuple[np.ndarray, int] | None = None,
    epochs: int = 3,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.02,
    seed: int = 7,
) -> LanguageModel:
    """Fit on (text, language) rows; every fifth row is kept back to set the temperature. The rarity of
    n-grams comes from `frequencies`, by default from the rows themselves.

    Without rows the model knows no language and answers `und` to everything.
    """
    languages = sorted({language for _, language in rows})
    if frequencies is None:
        seen = np.zeros(1 << BITS)
        for text, _ in rows:
            seen[ngram_counts(text)[0]] += 1
        frequencies = seen, len(rows)
    model = LanguageModel(
        languages,
        np.log((1 + frequencies[1]) / (1 + frequencies[0])) + 1,
        np.zeros((1 << BITS, len(languages))),
    )
    order = np.random.default_rng(seed).permutation(len(rows))
    kept_back, fitted = order[::5], np.setdiff1d(order, order[::5])
    places = {language: place for place, language in enumerate(languages)}
    leader, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leading(slots: np.ndarray) -> np.ndarray:
        z, n = leader[slots], squares[slots]
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((1 + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for row in np.random.default_rng(seed).permutation(fitted):
            slots, values = model.features(rows[row][0])
            if not len(slots):
                continue
            weights = leading(slots)
            errors = softmax(values @ weights)
            errors[places[rows[row][1]]] -= 1
            step = values[:, None] * errors
            grown = squares[slots] + step**2
            leader[slots] += step - (np.sqrt(grown) - np.sqrt(squares[slots])) / rate * weights
            squares[slots] = grown
    model.weights = leading(np.arange(1 << BITS)).astype(np.float32)
    model.temperature = calibrated(model, [rows[i] for i in kept_back], places)
    return model


def calibrated(model: LanguageModel, rows: list, places: dict[str, int]) -> float:
    """The temperature under which kept-back rows are likeliest."""
    scored = [(model.logits(text), places[language]) for text, language in rows]
    scored = [(scores, place) for scores, place in scored if scores is not None]
    if not scored:
        return 1.0
    scores = np.stack([s for s, _ in scored])
    truth = np.array([p for _, p in scored])

    def surprise(temperature: float) -> float:
        chances = softmax(scores / temperature)[np.arange(len(truth)), truth]
        return -float(np.log(np.maximum(chances, 1e-12)).mean())

    return float(min(np.geomspace(0.05, 5, 60), key=surprise))


def train_language_model(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    language: Column | str = "lang",
    per_language: int = 800,
    max_chars: int = 20_000,
) -> LanguageModel:
    """Fit on at most `per_language` documents of each language, each of at most `max_chars`
    characters; rows with a null text or language are left out. How rare an n-gram is, is counted over
    all documents with a language."""
    label = F.col(language) if isinstance(language, str) else language
    labels = docs.where(F.length(text) <= max_chars).select(F.col(doc_id).alias("id"), label.alias("label"))
    rows = labelled_sample(docs, labels, doc_id, text, per_language, max_chars)
    return fit_languages(rows, document_frequencies(docs.where(label.isNotNull()), text))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    into: tuple[str, str] = ("lang_pred", "lang_score"),
) -> DataFrame:
    """Add the predicted language of each whole text and its probability, under the names `into`.

    Null texts and texts without a letter get `und` with probability 0. Columns that already have
    the names `into` are replaced; other columns, repeated rows and their number stay as they are.
    """

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(
                [model.predict(t) for t in texts], columns=["language", "score"]
            )

    name = "language prediction"
    return (
        docs.withColumn(name, predict(F.col(text)))
        .withColumns({into[0]: F.col(name)["language"], into[1]: F.col(name)["score"]})
        .drop(name)
    )
