"""A quality classifier: logistic regression over hashed word n-grams.

Features are hashes of single words, of word pairs, and of the same n-grams over word
shapes: which kinds of characters a word holds and whether it repeats the one before.
Shapes carry over to words that training never saw.  Training follows the regularised
leader, one document after another; scoring is a sparse dot product.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_blocks import blocks, byte_sums, scramble, stretch_hashes, words
from tillroll.sources.tables import read_table

SLOTS = 1 << 18
#: A document's features are shares of its words, times this.
SCALE = 20.0

#: Kinds of bytes in a word's shape: lower case, upper case, digits, sentence marks,
#: other ASCII marks, and bytes of other letters.
_KINDS = np.full(256, 32, np.uint8)
_KINDS[:128] = 16
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 1, 2, 4
_KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 8


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four feature slots for every word, and how many words lie before each row."""
    starts, ends, rows = words(data, offsets)
    if not len(starts):
        return np.zeros((4, 0), np.int64), rows
    word = stretch_hashes(byte_sums(data), starts, ends)
    first = np.zeros(len(starts), bool)
    first[rows[:-1][rows[:-1] < len(starts)]] = True
    before = np.where(first, np.uint64(0), np.roll(word, 1))
    bounds = np.column_stack([starts, ends]).ravel()
    kinds = np.bitwise_or.reduceat(np.append(_KINDS[data], np.uint8(0)), bounds)[::2].astype(np.uint64)
    shape = kinds << np.uint64(1) | (word == before)
    shape_before = np.where(first, np.uint64(255), np.roll(shape, 1))
    grams = (word, scramble(word + np.uint64(3) * before), scramble(shape + np.uint64(1 << 40)),
             scramble(shape + (shape_before << np.uint64(8)) + np.uint64(1 << 41)))
    return np.stack([(g & np.uint64(SLOTS - 1)).astype(np.int64) for g in grams]), rows


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Label, slots and shares of at most `most` labelled documents, the same ones in every run."""
    chosen = (labels.groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `most` short rows

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                slots, rows = word_features(data, offsets)
                found = [np.unique(slots[:, a:b], return_counts=True) for a, b in zip(rows, rows[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").cast(pa.string()), "label": part.column("label").cast(pa.float64()),
                    "slots": pa.array([x.astype("<i4").tobytes() for x, _ in found], pa.binary()),
                    "shares": pa.array([(SCALE * n / max(1, n.sum() / 4)).astype("<f4").tobytes() for _, n in found],
                                       pa.binary())})

    rows = labelled.mapInArrow(featured, "doc_id string, label double, slots binary, shares binary").collect()
    rows.sort(key=lambda r: (zlib.crc32(r.doc_id.encode()), r.doc_id, r.slots))  # labels mixed, however rows arrive
    return [(r.label, np.frombuffer(r.slots, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows]


def follow_the_leader(examples: list[tuple[float, np.ndarray, np.ndarray]], passes: int = 4, rate: float = 0.3,
                      smooth: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights per slot, learned one example at a time (FTRL-proximal); slot SLOTS is the bias.

    The rarer label counts for more, so that both have equal weight in total.
    """
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def current(slots: np.ndarray) -> np.ndarray:
        lead = z[slots]
        return np.where(np.abs(lead) <= l1, 0.0,
                        (np.sign(lead) * l1 - lead) / ((smooth + np.sqrt(n[slots])) / rate + l2))

    positive = sum(label for label, _, _ in examples)
    share = {1.0: max(1.0, positive), 0.0: max(1.0, len(examples) - positive)}
    for _ in range(passes):
        for label, slots, values in examples:
            slots, values = np.append(slots, SLOTS), np.append(values, np.float32(1))
            weights = current(slots)
            error = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label
            gradient = error * values * min(10.0, len(examples) / (2 * share[label]))
            added = gradient * gradient
            z[slots] += gradient - (np.sqrt(n[slots] + added) - np.sqrt(n[slots])) / rate * weights
            n[slots] += added
    return current(np.arange(SLOTS + 1))


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 8000, threshold: float = 0.3) -> DataFrame:
    """`docs` (doc_id, text, any others) with `score` (0 to 1, higher is better) and `predicted`.

    `labels` has doc_id and `label` (0 or 1; others are ignored); a document labelled
    twice counts once, as 1 if any label says so.  Training uses at most
    `most_labelled` documents, chosen by a hash of their id, so the model's size and
    cost don't grow with the corpus; scoring covers every row and whole texts.
    Null and blank texts get the score of a text without features.  Without labels
    every score is 0.5.  Columns named `score` or `predicted` are replaced.
    """
    docs = docs.drop("score", "predicted")
    weights = follow_the_leader(_sample(docs, labels.where("label in (0, 1)"), most_labelled))
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # SLOTS numbers, always

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                slots, rows = word_features(data, offsets)
                sums = np.zeros(slots.shape[1] + 1)
                np.cumsum(model.value[slots].sum(0, dtype=np.float64), out=sums[1:])
                raw = model.value[SLOTS] + SCALE * (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(1, np.diff(rows))
                score = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in passed), pa.array(score)], names=[*passed, "score"])

    passed = [c for c in docs.columns if c != "text"]
    schema = docs.drop("text").withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: one in `folds`, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them never had their labels read."""
    docs = (read_table(spark, tables_dir, "documents").select("doc_id", "text")
            .withColumn("held_out", held_out(F.col("doc_id"), 5)))
    labels = (read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"), 5))
              .select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs, labels)
