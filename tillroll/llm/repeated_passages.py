"""Removing passages that stand more than once in a corpus, to the byte.

Every position of every text starts a string of `length` bytes; strings that occur at
two positions are repeated.  Positions are sorted by their strings, most significant
part first, in distributed sorts, and only groups with two members or more go on:

1. The leading digit of a string is the least hash among its shorter substrings.  It
   stays the same over a stretch of neighbouring positions, so one row sorts them all.
2. The next digit is the text that a whole stretch covers.  Equal stretches are
   repeated at every position.
3. Stretches that share only the first digit are where a passage begins or ends.
   Their positions are sorted one by one, through the full length.

All comparisons are between neighbours in sorted order, so no group is ever held in
memory, however often a passage occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import in_small_batches, saved
from tillroll.llm.text_blocks import blocks, byte_sums, scramble, stretch_hashes
from tillroll.sources.tables import read_table

LENGTH = 200
#: Length of the substrings whose least hash leads.
PART = 40
PLACE = np.uint64((1 << 31) - 1)
#: Stretches whose positions a task hands over at once; each has fewer than LENGTH.
SENT = 300
#: Bytes of text that a task works on at once; its arrays take some hundred times as much.
TEXT_BYTES = 1 << 18

#: What is known of a stretch: repeated throughout, or to be sorted position by position, or both.
REPEATED, SORT = 1, 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Stretches of starting positions with one leading digit: row, first, last, digit, whole.

    `first` and `last` count from the start of the row's text.  `whole` identifies the
    bytes that the stretch's strings cover and where the leading substring is in them.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = byte_sums(data)
    at = np.arange(len(data) - PART + 1)
    parts = stretch_hashes(sums, at, at + PART)
    lead = (_sliding_least(parts & ~PLACE | at.astype(np.uint64), length - PART + 1) & PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(lead)]
    inside = np.arange(len(lead)) + length <= offsets[row + 1]
    edge = np.append(True, (lead[1:] != lead[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1])
    first = np.flatnonzero(edge & inside)
    ends = np.append(np.flatnonzero(edge | ~inside), len(lead))
    last = ends[np.searchsorted(ends, first, "right")] - 1
    whole = scramble(stretch_hashes(sums, first, last + length) + (lead[first] - first).astype(np.uint64))
    begin = offsets[row[first]]
    return row[first], first - begin, last - begin, parts[lead[first]], whole


def text_names(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each whole text."""
    return stretch_hashes(byte_sums(data), offsets[:-1], offsets[1:]).view(np.int64)


def _sorted_runs(df: DataFrame, by: list[str], keep: Callable, columns: str) -> DataFrame:
    """Sort `df` over the cluster by columns `by` and pass each row with its neighbours to `keep`.

    `keep(rows, same)` gets arrays of a stretch of rows and, per column prefix of `by`,
    whether each row equals the one before and the one after it.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = None, None
        for batch in _then_none(batches):
            new = None if batch is None else {n: batch.column(n).to_numpy() for n in batch.schema.names}
            if held is not None:
                same, equal_before, equal_after = [], True, True
                for name in by:
                    x = held[name]
                    left = np.append(before is not None and before[name] == x[0], x[1:] == x[:-1])
                    right = np.append(x[1:] == x[:-1], new is not None and new[name][0] == x[-1])
                    equal_before, equal_after = equal_before & left, equal_after & right
                    same.append((equal_before, equal_after))
                yield keep(held, same)
                before = {name: held[name][-1] for name in by}
            held = new
    return df.repartition(by[0]).sortWithinPartitions(*by).mapInArrow(scan, columns)


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def _compare_stretches(rows: dict[str, np.ndarray], same: list) -> pa.RecordBatch:
    """Stretches whose digit occurs again, with what follows from their neighbours."""
    (digit_before, digit_after), (whole_before, whole_after) = same
    repeated = whole_before | whole_after
    mixed = digit_before & ~whole_before | digit_after & ~whole_after
    state = REPEATED * repeated + SORT * mixed
    found = state > 0
    return pa.RecordBatch.from_pydict(
        {name: pa.array(rows[name][found]) for name in ("name", "size", "first", "last")}
        | {"state": pa.array(state[found].astype(np.int32))})


def _compare_positions(rows: dict[str, np.ndarray], same: list) -> pa.RecordBatch:
    found = same[0][0] | same[0][1]
    return pa.RecordBatch.from_pydict({name: pa.array(rows[name][found]) for name in ("name", "size", "first")})


def _over_texts(docs: DataFrame, columns: str, make: Callable) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text", TEXT_BYTES):
                yield from make(part, data, offsets)
    return docs.mapInArrow(run, columns)


def _covered(runs: list[dict], starts: list[int] | None, length: int) -> list[tuple[int, int]]:
    """Maximal stretches of bytes under repeated strings."""
    spans = [(r["first"], r["last"] + length) for r in runs if r["state"] & REPEATED]
    spans += [(s, s + length) for s in starts or ()]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


@in_small_batches
def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Distinct texts of `docs` (text) that hold repeated strings: name, size, text, spans.

    `name` and `size` are those of `with_names`; `spans` are the maximal stretches
    [start, end) of UTF-8 bytes under strings of `length` bytes that start at two
    positions or more, in other texts, in copies of this one or in itself.
    """
    def cut(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        row, first, last, digit, whole = stretches(data, offsets, length)
        yield pa.RecordBatch.from_pydict({
            "digit": pa.array(digit.view(np.int64)), "whole": pa.array(whole.view(np.int64)),
            "name": pa.array(text_names(data, offsets)[row]), "size": pa.array(np.diff(offsets)[row]),
            "first": pa.array(first), "last": pa.array(last)})

    where = "name bigint, size bigint, first bigint"
    rows = _over_texts(docs.select("text"), f"digit bigint, whole bigint, {where}, last bigint", cut)
    shared = _sorted_runs(rows, ["digit", "whole"], _compare_stretches, f"{where}, last bigint, state int")
    runs = (shared.groupBy("name", "size", "first", "last").agg(F.bit_or("state").alias("state"))
            .groupBy("name", "size").agg(F.collect_list(F.struct("first", "last", "state")).alias("runs")))
    texts = saved(with_names(docs.select("text")).join(runs, ["name", "size"]).dropDuplicates(["name", "size"]),
                  "texts-with-repeats")

    def positions(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums = byte_sums(data)
        unsure = [(i, r["first"], r["last"] + 1) for i, runs in enumerate(part.column("runs").to_pylist())
                  for r in runs if r["state"] & SORT]
        for at in range(0, len(unsure), SENT):
            some = unsure[at:at + SENT]
            row = np.repeat([i for i, _, _ in some], [end - first for _, first, end in some])
            first = np.concatenate([np.arange(first, end) for _, first, end in some])
            start = offsets[row] + first
            yield pa.RecordBatch.from_pydict({
                "string": pa.array(stretch_hashes(sums, start, start + length).view(np.int64)),
                "name": part.column("name").take(pa.array(row)), "size": part.column("size").take(pa.array(row)),
                "first": pa.array(first)})

    unsure = texts.where(F.exists("runs", lambda r: r["state"].bitwiseAND(SORT) > 0))
    strings = _over_texts(unsure, f"string bigint, {where}", positions)
    starts = saved(_sorted_runs(strings, ["string"], _compare_positions, where)
                   .groupBy("name", "size").agg(F.collect_set("first").alias("starts")), "starts-of-repeats")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                spans = [[{"start": a, "end": b} for a, b in _covered(r, s, length)] for r, s in
                         zip(part.column("runs").to_pylist(), part.column("starts").to_pylist())]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("name", "size", "text")),
                                                  pa.array(spans, kind)], names=["name", "size", "text", "spans"])
    return texts.join(starts, ["name", "size"], "left").mapInArrow(
        merge, "name bigint, size bigint, text string, spans array<struct<start bigint, end bigint>>")


def with_names(docs: DataFrame) -> DataFrame:
    """`docs` with `name` and `size` (bytes) of each text; equal texts have equal ones.  Null is empty."""
    def named(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [*part.columns, pa.array(text_names(data, offsets)), pa.array(np.diff(offsets))],
            names=[*part.schema.names, "name", "size"])
    docs = docs.drop("name", "size")
    schema = docs.withColumns({"name": F.lit(0).cast("long"), "size": F.lit(0).cast("long")}).schema
    return _over_texts(docs, schema, named)


def _kept(text: str, spans: list[dict]) -> bytes:
    data, parts, at = text.encode(), [], 0
    for span in spans:
        parts.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


def repeat_summary(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Bytes under a string of `length` bytes that starts anywhere else go, every
    occurrence of it; `kept_sha256` is of the bytes that stay, joined.  Null texts are
    empty; texts shorter than `length` lose nothing.  Repeated rows count as copies.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [s.as_py() for s in batch.column("spans")]
            kept = [hashlib.sha256(_kept(t.as_py(), s)).hexdigest() for t, s in zip(batch.column("text"), spans)]
            yield pa.RecordBatch.from_pydict({
                "name": batch.column("name"), "size": batch.column("size"),
                "n_removed": pa.array([sum(x["end"] - x["start"] for x in s) for s in spans], pa.int64()),
                "n_spans": pa.array([len(s) for s in spans], pa.int64()), "kept": pa.array(kept)})

    changed = (find_repeats(docs, length).mapInArrow(
        summarise, "name bigint, size bigint, n_removed bigint, n_spans bigint, kept string")
        .dropDuplicates(["name", "size"]))
    rows = (with_names(docs.select("doc_id", "text"))
            .select("doc_id", "name", "size", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("whole")))
    zero = F.lit(0).cast("long")
    return rows.join(changed, ["name", "size"], "left").select(
        "doc_id", F.col("size").alias("n_bytes"), F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with repeated passages cut out of `text`; a character that is cut through goes whole.

    Rows and other columns stay as they are; a text that held nothing else is empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [_kept(t.as_py(), s.as_py()).decode("utf-8", "ignore")
                    for t, s in zip(batch.column("text"), batch.column("spans"))]
            yield pa.RecordBatch.from_pydict({"name": batch.column("name"), "size": batch.column("size"),
                                              "left_text": pa.array(left, pa.string())})

    changed = (find_repeats(docs, length).mapInArrow(cut, "name bigint, size bigint, left_text string")
               .dropDuplicates(["name", "size"]).withColumnsRenamed({"name": "_name", "size": "_size"}))
    named = with_names(docs.select(F.struct("*").alias("_row"), "text"))
    text = F.coalesce("left_text", "text")
    return (named.join(changed, (F.col("name") == F.col("_name")) & (F.col("size") == F.col("_size")), "left")
            .select(*(text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns)))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands elsewhere in the corpus, and what is left without it."""
    return repeat_summary(read_table(spark, tables_dir, "documents"))
