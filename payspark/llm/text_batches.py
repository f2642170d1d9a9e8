"""Vectorised text handling inside Arrow batches: words, stable hashes and bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so a task's memory does not depend on
#: how many rows Spark puts in a batch. A single longer text is a slice of its own.
SLICE_BYTES = 3 << 20

_keys = np.random.Generator(np.random.PCG64(20240229))
_BYTE_KEYS = _keys.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about SLICE_BYTES of text; null texts are empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        place = batch.schema.get_field_index(text)
        texts = pc.fill_null(batch.column(place).cast(pa.large_string()), "")
        batch = batch.set_column(place, text, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(first, last - first)
            first = last


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order (runs of anything but space, tab, line and page breaks), and
    the place of each text's first word, with one closing entry."""
    texts = pa.concat_arrays([texts])
    parts = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(parts).cast(pa.large_string())
    filled = pc.greater(pc.binary_length(words), 0)
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[bounds].astype(np.int64)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of strings, and the bounds of each string in them."""
    strings = pa.concat_arrays([strings.cast(pa.large_binary())])
    bounds = np.frombuffer(strings.buffers()[1], dtype=np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    if len(strings) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    data = np.frombuffer(strings.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def powers(count: int, base: np.uint64 = _STEP) -> np.ndarray:
    """The first powers of an odd number, modulo 2**64."""
    steps = np.full(max(count, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def byte_keys(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit number for each byte."""
    return _BYTE_KEYS[data]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process. Pass distinct strings."""
    data, bounds = flat_bytes(strings)
    sizes = np.diff(bounds)
    found = np.zeros(len(sizes), dtype=np.uint64)
    if len(data):
        place = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
        terms = byte_keys(data) * powers(int(sizes.max()))[place]
        filled = sizes > 0
        found[filled] = np.add.reduceat(terms, bounds[:-1][filled])
    return mix(found + sizes.astype(np.uint64))


def hash_words(words: pa.Array) -> np.ndarray:
    """`hash_strings` for arrays in which most strings repeat."""
    coded = words.dictionary_encode()
    return hash_strings(coded.dictionary)[coded.indices.to_numpy()]
