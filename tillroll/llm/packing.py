"""Packing tokenized documents into sequences of fixed length.

Documents become token ids, each followed by an end mark, and only those longer than
a sequence are cut.  The pieces then go online to the fullest open sequence in which
they fit.  A task keeps a bounded number of sequences open; when one more is needed,
the fullest closes.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.session import saved
from tillroll.llm.token_counts import vocabulary_path
from tillroll.sources.tables import read_table

#: Words after which a task begins to forget those that it has not met again.
REMEMBERED = 600_000
CLOSING = re.compile(rb"(?<=[a-z])([,.])(?=[ \n])")
PIECE = "piece int, start bigint, length bigint, ids binary"


def small_words(text: str | None) -> list[bytes]:
    """Stretches between ASCII white space, ASCII capitals made small.

    The vocabulary does that itself, but after composing accents, and some accents only
    compose with small letters; a text with separate accents keeps its capitals.  So does a
    stretch with `<|`, which in small letters could become a special token.  A comma
    or full stop after a small letter stands by itself, as it does in the vocabulary.
    """
    data = (text or "").encode()
    if b"\xcc" not in data and b"\xcd" not in data:
        data = b" ".join(w if b"<|" in w else w.lower() for w in data.split()) if b"<|" in data else data.lower()
    return CLOSING.sub(rb" \1", data).split()


class WordIds(dict):
    """Stretch of text without ASCII white space -> its token ids, as packed 32-bit numbers.

    For vocabularies that drop white space, so that such stretches are independent.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        super().__init__()
        self.remembered = remembered
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def load_word_ids(path: str, remembered: int) -> WordIds:
    return WordIds(path, remembered)


def cut_documents(docs: DataFrame, size: int = 4096, end_id: int = 1, vocabulary: str = "word_bpe_49k.json",
                  folder: str | None = None, remembered: int = REMEMBERED) -> DataFrame:
    """The pieces of every document: doc_id, piece (from 0), start, length and ids.

    `ids` holds little-endian 32-bit token ids.  `end_id` follows each document's
    tokens, so null and empty texts give one piece of one id.  A document of more than
    `size` ids is cut into pieces of `size`; the last may be shorter.  Repeated rows give
    repeated pieces.  The file `vocabulary` must lie in the same folder on every executor.
    Tasks remember the ids of up to twice `remembered` words; fewer take less memory and more time.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_word_ids(vocabulary_path(vocabulary, folder), remembered)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [small_words(text) for text in rows.column("text").to_pylist()]
                doc, piece, start, ids = [], [], [], []
                for i, text in enumerate(texts):
                    packed = b"".join(map(known.__getitem__, text)) + end
                    for k, first in enumerate(range(0, len(packed), width)):
                        doc.append(i)
                        piece.append(k)
                        start.append(first // 4)
                        ids.append(packed[first:first + width])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id").take(pa.array(doc, pa.int32())),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECE}")


class OpenSequences:
    """A bounded set of unfinished sequences, found by free space through a bitset."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.with_space: dict[int, list[int]] = defaultdict(list)  # free space -> sequences
        self.spaces = 0  # bit n is set if a sequence has n free places
        self.count = 0

    def _take(self, free: int) -> int:
        stack = self.with_space[free]
        sequence = stack.pop()
        if not stack:
            self.spaces &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.with_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.size - free


def pack(pieces: DataFrame, size: int = 4096, open_sequences: int = 1024, per_task: int = 200_000) -> DataFrame:
    """`pieces` (with `length`, 1 to `size`) with `sequence_id` and `offset`.

    Pieces are dealt evenly over tasks of about `per_task` pieces, whatever their
    document or source.  Within a sequence, offsets follow each other without gaps.
    Repeated pieces are packed separately.
    """
    tasks = max(1, -(-pieces.count() // per_task))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            sequence, offset = zip(*placed, strict=True) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    order = F.xxhash64(*(c for c, kind in pieces.dtypes if not kind.startswith("map")))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return (pieces.withColumn("_order", order).repartition(tasks, "_order").sortWithinPartitions("_order")
            .drop("_order").mapInArrow(packed, schema))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its ids in their place."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"))
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_texts(docs: DataFrame, task_tokens: int = 8_000_000) -> DataFrame:
    """The packed pieces of `docs`, each with its token ids.

    The ids travel with the pieces, so a task takes pieces of about `task_tokens` ids (32 MB),
    fewer than it could by length alone, and remembers fewer words.
    """
    pieces = saved(cut_documents(docs, remembered=150_000), "pieces")
    count, tokens = pieces.agg(F.count("*"), F.sum("length")).first()
    return pack(pieces, per_task=max(1, count * task_tokens // max(1, tokens or 0)))
