"""Token ids of a corpus as flat binary files that a training job can map into memory.

A folder holds, for each part, the ids of its documents one after another (unsigned 16-bit or 32-bit
integers, little-endian), the 64-bit offset of each document in them, and the documents' own ids. The
table `parts` lists the parts in order with the number of ids before each, so that every document has
a place in the whole corpus.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .settle import settle
from .text_batches import split_words, text_slices

#: Ids that a task reads at a time; a longer document is read by itself.
READ_IDS = 1 << 20
#: Words whose ids a process remembers; beyond them it starts anew.
KNOWN_WORDS = 1_000_000
#: Words that are encoded as one text.
JOINED_WORDS = 200
#: Marks that often follow a word.
PUNCTUATION = string.punctuation
#: Latin and Cyrillic letters that stay letters when a vocabulary composes characters or folds case.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{400}-\x{481}\x{48A}-\x{52F}"


class WordEncoder:
    """Encodes word by word and remembers the words it met. Spark runs a task on each core, so it
    starts no threads.

    `words` are the known ones, `ids` theirs one after another, and `sizes` the number of each word's.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.forget()
        upper, lower, self.mark = self.encode(["A", "a", "."])
        self.folds_case = upper == lower

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [found.ids for found in encoded]

    def encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of words of letters. Many are encoded as one text, which is faster, with a mark
        behind each that no such word holds."""
        texts = [
            " . ".join([*words[first : first + JOINED_WORDS], ""])
            for first in range(0, len(words), JOINED_WORDS)
        ]
        ids = np.fromiter(chain.from_iterable(self.encode(texts)), np.uint32)
        marks = ids == self.mark[0]
        ends = np.flatnonzero(marks)
        return ids[~marks], np.diff(ends, prepend=-1) - 1

    def parted(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Words of letters and the punctuation behind them, which share no token; other words stay
        whole. Where the vocabulary folds case, so does the first part."""
        stems = pc.ascii_rtrim(words, characters=PUNCTUATION)
        lettered = pc.match_substring_regex(stems, f"^[{LETTERS}]+$")
        tails = pc.replace_substring_regex(words, f"^[{LETTERS}]+", "")
        stems = pc.ascii_lower(stems) if self.folds_case else stems
        return pc.if_else(lettered, stems, words), pc.if_else(lettered, tails, "")

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the known ones, which they all join."""
        distinct = words.unique()
        new = distinct.filter(pc.invert(pc.is_in(distinct, value_set=self.words)))
        if len(self.words) + len(new) > KNOWN_WORDS:
            self.forget()
            new = distinct
        self.learn(new)
        return pc.index_in(words, value_set=self.words).to_numpy()

    def learn(self, words: pa.Array) -> None:
        lettered = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
        if len(self.mark) != 1:
            lettered = pc.and_(lettered, False)
        joined, others = words.filter(lettered), words.filter(pc.invert(lettered))
        ids, sizes = self.encode_letters(joined.to_pylist())
        lists = self.encode(others.to_pylist())
        other_sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        other_ids = np.fromiter(chain.from_iterable(lists), np.uint32, int(other_sizes.sum()))
        self.words = pa.concat_arrays([self.words, joined, others])
        self.ids = np.concatenate([self.ids, ids, other_ids])
        self.sizes = np.concatenate([self.sizes, sizes, other_sizes])


@cache
def load_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per process and file."""
    return WordEncoder(vocabulary)


def encode_texts(texts: pa.Array, encoder: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by `end_id`, and the bounds of each text's ids. Words are encoded
    by themselves, so no token may hold or depend on white space, nor join letters to punctuation."""
    words, firsts = split_words(texts)
    coded = words.dictionary_encode()
    places = encoder.places(pa.concat_arrays(encoder.parted(coded.dictionary)))
    # Each word is two parts; the closing id is one more part behind the last word of each text.
    part = places.reshape(2, -1).T[coded.indices.to_numpy()].ravel()
    part = np.insert(part.astype(np.int64), 2 * firsts[1:], len(encoder.sizes))
    sizes, flat = np.append(encoder.sizes, 1), np.append(encoder.ids, np.uint32(end_id))
    lengths = sizes[part]
    ends = np.cumsum(lengths)
    source = np.repeat((np.cumsum(sizes) - sizes)[part] - (ends - lengths), lengths)
    ids = flat[source + np.arange(len(source))]
    closing = 2 * firsts[1:] + np.arange(len(texts))
    return ids, np.concatenate([[0], ends[closing]])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it; files of mounted folders are memory-mapped."""
    if "://" in folder:
        system, path = fs.FileSystem.from_uri(folder)
    else:
        system, path = fs.LocalFileSystem(), folder.removeprefix("file:")
    if isinstance(system, fs.LocalFileSystem):
        system = fs.LocalFileSystem(use_mmap=True)
    return system, path


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write the ids of all texts to a new folder, in ascending order of `doc_id`, nulls first.

    `vocabulary` is a tokenizer file whose tokens hold no white space and no mix of letters and
    punctuation, but for special tokens; special tokens written out
    in a text get their own ids. Null and empty texts hold `end_id` alone; repeated rows are written
    each time, next to one another; an empty table gives a folder without parts. `folder` and
    `vocabulary` must be reachable from every executor. Each attempt of a task writes files of its
    own, and only those of finished tasks are listed.
    """
    narrow = load_encoder(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
    kind = np.dtype("<u2" if narrow else "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        system, path = open_folder(folder)
        name, total, documents = uuid.uuid4().hex, 0, 0
        slices = text_slices(batches)
        first = next(slices, None)
        if first is None:
            return
        system.create_dir(path, recursive=True)
        names = pa.schema([("id", first.schema.field("id").type)])
        with (
            system.open_output_stream(f"{path}/{name}.ids") as ids_file,
            system.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
            system.open_output_stream(f"{path}/{name}.documents") as names_file,
            pa.ipc.new_file(names_file, names) as names_writer,
        ):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            while first is not None:
                ids, bounds = encode_texts(first["text"], encoder, end_id)
                ids_file.write(ids.astype(kind).tobytes())
                offsets_file.write((bounds[1:] + total).astype("<i8").tobytes())
                names_writer.write_batch(pa.record_batch([first["id"]], schema=names))
                total, documents = total + len(ids), documents + first.num_rows
                first = next(slices, None)
        row = [TaskContext.get().partitionId(), name, documents, total, kind.itemsize]
        columns = ["part", "name", "documents", "ids", "id_bytes"]
        yield pa.RecordBatch.from_pylist([dict(zip(columns, row))])

    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # The last two keys part rows that share an id, so that no id can fill a task.
    keys = ["id", F.xxhash64("text"), F.monotonically_increasing_id()]
    ordered = chosen.repartitionByRange(*keys).sortWithinPartitions("id", F.xxhash64("text"))
    parts = settle(
        ordered.mapInArrow(write, "part long, name string, documents long, ids long, id_bytes long")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_id = F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id")
    parts.select("*", first_id).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a folder of token files: `start` counts the
    ids of all documents before it, `ids` are little-endian unsigned 32-bit integers. `id_type` is the
    type that the documents' ids had."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with (
                system.open_input_file(f"{path}/{part['name']}.ids") as ids_file,
                system.open_input_file(f"{path}/{part['name']}.offsets") as offsets_file,
                system.open_input_file(f"{path}/{part['name']}.documents") as names_file,
            ):
                yield from documents_of(part, ids_file, offsets_file, pa.ipc.open_file(names_file))

    parts = spark.read.parquet(f"{folder}/parts")
    count = max(1, parts.count())
    columns = f"doc_id {id_type}, start long, n_tokens long, ids binary"
    return parts.repartition(count).mapInArrow(read, columns)


def documents_of(part: dict, ids_file, offsets_file, names) -> Iterator[pa.RecordBatch]:
    """The documents of one part, about READ_IDS ids at a time."""
    size = part["id_bytes"]
    offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
    done = 0
    for batch in (names.get_batch(i) for i in range(names.num_record_batches)):
        first = 0
        while first < batch.num_rows:
            start = offsets[done + first]
            fitting = int(np.searchsorted(offsets, start + READ_IDS, side="right")) - 1 - done
            last = min(max(first + 1, fitting), batch.num_rows)
            bounds = offsets[done + first : done + last + 1]
            raw = ids_file.read_at(int(bounds[-1] - start) * size, int(start) * size)
            ids = np.frombuffer(raw, f"<u{size}").astype("<u4")
            ends = pa.py_buffer((bounds - start) * ids.itemsize)
            lists = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), last - first, [None, ends, pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(first, last - first),
                    pa.array(bounds[:-1] + part["first_id"]),
                    pa.array(np.diff(bounds)),
                    lists.cast(pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )
            first = last
        done += batch.num_rows
