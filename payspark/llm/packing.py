"""Packing documents into fixed-length token sequences: bounded-space online best fit.

Each task packs the documents it reads as they come, so nothing is shuffled. It holds a fixed
number of open sequences, found by their free space through a bitset; when it needs another one,
the fullest closes first.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_batches import flat_bytes, text_slices

#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_ID = 0
#: The special token of these vocabularies.
END_OF_TEXT = "<|endoftext|>"

_ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: Bytes that can begin a space character outside ASCII, and those that can precede its last byte.
_WIDE_SPACE_START = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_WIDE_SPACE_BODY = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


class Encoder:
    """Encodes with a vocabulary file of base64 byte strings and their ranks. The id behind the last
    rank is that of END_OF_TEXT where a text spells it out."""

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: special}
        )
        self.token_bytes = np.full(special + 1, len(END_OF_TEXT), np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has.

        Pieces that begin with one space and end in none are encoded in one go: no token crosses
        from one to the next, so the tokens' lengths tell where each piece ends.
        """
        data, bounds = flat_bytes(pieces)
        first, last, size = bounds[:-1], bounds[1:] - 1, np.diff(bounds)
        plain = size > 2
        at = first[plain]
        plain[plain] = _ASCII_SPACE[data[at]] & ~_ASCII_SPACE[data[at + 1]]
        at, end = first[plain], last[plain]
        wide_end = (data[end] >= 0x80) & _WIDE_SPACE_BODY[data[end - 1]]
        plain[plain] = ~(_WIDE_SPACE_START[data[at + 1]] | _ASCII_SPACE[data[end]] | wide_end)
        joined, ends = flat_bytes(pieces.filter(pa.array(plain)))
        many = np.asarray(self.encoding.encode_to_numpy(joined.tobytes().decode(), allowed_special="all"))
        token_ends = np.cumsum(self.token_bytes[many])
        counts = np.diff(np.searchsorted(token_ends, ends, side="right"))
        others = [
            self.encoding.encode(piece.decode(), allowed_special="all")
            for piece in pieces.filter(pa.array(~plain)).to_pylist()
        ]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain], sizes[~plain] = counts, [len(ids) for ids in others]
        ids = np.zeros(int(sizes.sum()), np.uint32)
        in_many = np.repeat(plain, sizes)
        ids[in_many], ids[~in_many] = many, list(chain.from_iterable(others))
        return ids, sizes


@cache
def load_encoder(ranks_file: str) -> Encoder:
    """One encoder per process and file."""
    return Encoder(ranks_file)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places of single spaces between other characters. No token crosses such a place, so what
    lies between two of them can be encoded by itself."""
    if len(data) < 4:
        return np.zeros(0, np.int64)
    place = np.flatnonzero(_ASCII_SPACE[data[2:-1]]) + 2
    before, after = data[place - 1], data[place + 1]
    wide_before = (before >= 0x80) & _WIDE_SPACE_BODY[data[place - 2]]
    return place[
        ~(_ASCII_SPACE[before] | wide_before | _ASCII_SPACE[after] | _WIDE_SPACE_START[after])
    ]


def encode_texts(texts: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each text closed by END_ID, and the bounds of each text's ids.
    Every distinct word is encoded once."""
    data, bounds = flat_bytes(texts)
    is_start = np.zeros(len(data), bool)
    is_start[bounds[:-1][np.diff(bounds) > 0]] = True
    is_start[word_starts(data)] = True
    starts = np.flatnonzero(is_start)
    if len(starts) == 0:
        return np.full(len(texts), END_ID, np.uint32), np.arange(len(texts) + 1)
    ends = pa.py_buffer(np.append(starts, len(data)))
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, ends, pa.py_buffer(data)]
    ).dictionary_encode()
    flat, sizes = encoder.encode(pieces.dictionary)
    firsts = np.cumsum(sizes) - sizes
    piece = pieces.indices.to_numpy()
    lengths = sizes[piece]
    text_of_piece = np.searchsorted(bounds, starts, side="right") - 1
    out_first = np.cumsum(lengths) - lengths + text_of_piece  # one END_ID for each earlier text
    ids = np.full(int(lengths.sum()) + len(texts), END_ID, np.uint32)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids[np.repeat(out_first, lengths) + within] = flat[np.repeat(firsts[piece], lengths) + within]
    per_text = np.bincount(text_of_piece, lengths, minlength=len(texts)).astype(np.int64) + 1
    return ids, np.concatenate([[0], np.cumsum(per_text)])


class OpenSequences:
    """At most `most_open` unfinished sequences, keyed by their free space."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = 0  # bit f is set if a sequence has f free places
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: where the least space stays free."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most_open and length < self.capacity:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.started
            self.started += 1
        if space > length:
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    most_open: int = 512,
) -> DataFrame:
    """Pack whole documents, each closed by END_ID, into sequences of at most `capacity` tokens.

    Only documents longer than that are cut, into full pieces behind a shorter first one. Returns
    for each piece: the document's id, `piece` (from 0), `start` (ids of the document before it),
    `length`, `ids` (little-endian unsigned 32-bit numbers), `sequence_id` and `offset`. Null and
    empty texts are packed as a single END_ID; repeated rows are packed each time; an empty table
    gives no pieces. Other columns of the input are not read. `ranks_file` must be readable on
    every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = load_encoder(ranks_file), OpenSequences(capacity, most_open)
        first_sequence = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches):
            ids, bounds = encode_texts(batch["text"], encoder)
            totals = np.diff(bounds)
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = totals[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            placed = [sequences.place(length) for length in (end - start).tolist()]
            sequence, offset = np.array(placed, np.int64).reshape(-1, 2).T
            ends = np.append(0, bounds[row] + end) * ids.itemsize
            raw = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(end - start, pa.int64()),
                    raw.cast(pa.binary()),
                    pa.array(sequence + first_sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                ["id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    columns = "piece int, start long, length long, ids binary, sequence_id long, offset long"
    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return chosen.mapInArrow(pack, f"id {kind}, {columns}").withColumnRenamed("id", doc_id)
