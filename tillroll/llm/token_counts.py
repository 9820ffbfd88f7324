"""Counting a text's tokens without making them.

A byte-pair encoding starts from single bytes and merges the adjacent pair of lowest
rank until none is left, so a piece of text has as many tokens as it has bytes less
the merges made.  Pairs wait in a heap; symbols form a linked list, so a merge costs
two new pairs.  Pieces repeat, so each worker remembers the counts of those it has met.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop as pop, heappush as push
from itertools import repeat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import read_table

#: How byte-level encodings cut text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space whose cut depends on more than the word after it.
LONG_SPACE = re.compile(r"\s \s|  ")
REMEMBERED = 1_200_000
SYMBOL_BITS = 20
SYMBOL = (1 << SYMBOL_BITS) - 1


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the letters
    from code point 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Piece of text -> number of tokens, by the merges of a byte-level vocabulary file."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        ids = described["model"]["vocab"]
        self.symbols = [ids[letter] for letter in _byte_letters()]
        self.merges = {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << SYMBOL_BITS | ids[right]] = rank << SYMBOL_BITS | ids[left + right]
        special = sorted((t["content"] for t in described["added_tokens"] if t["special"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.cut = regex.compile(PIECES)

    def merged_length(self, piece: bytes) -> int:
        """Symbols left of `piece` when no adjacent pair can merge."""
        rank_of, symbols = self.merges.get, [self.symbols[b] for b in piece]
        end = left = len(symbols)
        merges = [rank_of(a << SYMBOL_BITS | b) for a, b in zip(symbols, symbols[1:])] + [None]
        heap = [merge << 32 | i for i, merge in enumerate(merges) if merge is not None]
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while heap:
            lowest = pop(heap)
            merge, i = lowest >> 32, lowest & 0xFFFFFFFF
            if merges[i] != merge:
                continue  # one of the two has merged with another since
            j = after[i]
            symbols[i] = symbol = merge & SYMBOL
            left -= 1
            merges[i] = merges[j] = None
            after[i] = k = after[j]
            before[k] = i
            if k < end:
                merges[i] = merge = rank_of(symbol << SYMBOL_BITS | symbols[k])
                if merge is not None:
                    push(heap, merge << 32 | i)
            h = before[i]
            if h >= 0:
                merges[h] = merge = rank_of(symbols[h] << SYMBOL_BITS | symbol)
                if merge is not None:
                    push(heap, merge << 32 | h)
        return left

    def __missing__(self, text: str) -> int:
        pieces = self.cut.findall(text)
        count = self.merged_length(text.encode()) if len(pieces) == 1 else sum(map(self.__getitem__, pieces))
        if len(text) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = count
        return count

    def _plain(self, text: str) -> int:
        if not text:
            return 0
        if LONG_SPACE.search(text):
            return sum(map(self.__getitem__, self.cut.findall(text)))
        first, *rest = text.split(" ")  # a space belongs to the word after it
        return (self[first] if first else 0) + sum(map(self.__getitem__, map(str.__add__, repeat(" "), rest)))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        if not text:
            return 0
        if self.special is None:
            return self._plain(text)
        parts = self.special.split(text)
        return sum(map(self._plain, parts)) + len(parts) - 1


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file on the machine that asks; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None,
                 limit: int = 1024) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes, n_tokens and over_limit (more than `limit`).

    Null and empty texts have 0 bytes and 0 tokens; repeated rows return as often as
    they come, and other columns are ignored.  The file `vocabulary` must lie in the
    same folder on every executor.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(vocabulary_path(vocabulary, folder))
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch.column("text")]
            sizes = [text.as_buffer().size if text.is_valid else 0 for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it passes 1,024."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
