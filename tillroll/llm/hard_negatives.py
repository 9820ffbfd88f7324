"""Mining hard negatives: rows of another label that an anchor resembles almost as much as its own.

Every search asks for the best rows of an anchor within a window of scores, and windows
are filled from above: thresholds start high and sink only for windows that are not full
yet.  Under a threshold, most of each comparison is left undone:

* Dimensions are taken heaviest first.  A row's last ones stay out of the index where
  their length, times that of the longest anchor, falls short of every threshold.
* Products are added up over the indexed dimensions.  Only rows that can still reach
  some anchor's threshold, by the lengths of what is left out, are completed.

Vectors are scaled to whole numbers first, so scores are exact and ties are real.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import saved

#: Thresholds of the searches as shares of the most a window can hold; after them, the window's own end.
SINKING = (0.8, 0.4, None)
#: Rows and anchors that meet in one task, and anchors that it compares at once.
ROWS, ANCHORS, TOGETHER = 8192, 2048, 128
PARTS = 4
LONGEST = float(1 << 26)  # products of two vectors this long are exact in double precision
LOWEST = -(1 << 60)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows of `vectors` (vec_id, label, embedding), once each, with components floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    square = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    return (vectors.where("vec_id is not null and label is not null").select("vec_id", "label", scaled.alias("scaled"))
            .where(square < LONGEST ** 2)  # neither null nor NaN nor infinite
            .select("vec_id", "label", F.transform("scaled", lambda x: F.floor(x)).alias("vector")).distinct())


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists as rows, filled up with zeros."""
    lists = column.combine_chunks()
    filled = np.zeros((len(lists), size))
    filled[np.arange(size) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return filled


class Index:
    """Rows by dimension, heaviest first, without dimensions that no product can need.

    `least` is the lowest score that counts and `longest` the length of the longest anchor
    in each part of the dimensions and after it.
    """

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, least: float):
        self.order = np.argsort(-(rows * rows).sum(0), kind="stable")
        self.edges = np.linspace(0, rows.shape[1], PARTS + 1).astype(int)
        rows = rows[:, self.order]
        rest = self.rest(rows)
        depth = (rest[:, :-1] * self.rest(anchors[:, self.order]).max(0)[:-1] * 1.001 >= least).sum(1)
        #: The deepest rows come first, so that every part of the dimensions holds a run of rows.
        self.place = np.argsort(-depth, kind="stable")
        self.depth, self.remaining = depth[self.place], rest[self.place]
        exact = rest[:, 0].max(initial=0) * self.rest(anchors)[:, 0].max(initial=0) < 1 << 24
        self.rows = rows[self.place].astype(np.float32 if exact else np.float64)

    def rest(self, vectors: np.ndarray) -> np.ndarray:
        """Length of each vector from each edge on."""
        squares = np.add.accumulate((vectors * vectors)[:, ::-1], 1)[:, ::-1]
        return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))[:, self.edges])

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products by anchor and row; those below the anchor's `least` may be LOWEST instead."""
        anchors = anchors[:, self.order]
        rest, anchors = self.rest(anchors), anchors.astype(self.rows.dtype)
        total = np.zeros((len(anchors), len(self.rows)), self.rows.dtype)
        for part, (start, end) in enumerate(zip(self.edges, self.edges[1:])):
            listed = int((self.depth > part).sum())
            total[:, :listed] += anchors[:, start:end] @ self.rows[:listed, start:end].T
        for part in range(PARTS):
            left_out = np.flatnonzero(self.depth == part)
            bound = np.outer(rest[:, part], self.remaining[left_out, part]) * 1.001
            possible = (total[:, left_out] + bound >= least[:, None]).any(0)
            total[:, left_out[~possible]] = LOWEST
            some, start = left_out[possible], self.edges[part]
            total[:, some] += anchors[:, start:] @ self.rows[some, start:].T
        found = np.empty_like(total)
        found[:, self.place] = total
        return found


def _best(rows: pa.Table, asked: pa.Table, most: int, same: bool) -> pa.Table:
    """The `most` best rows of each window among these rows; equal scores go by id."""
    found = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
    if rows.num_rows and asked.num_rows:
        rows = rows.sort_by("vec_id")
        size = max(max(t.combine_chunks().value_lengths().to_numpy().max() for t in (rows["vector"], asked["anchor"])), PARTS)
        vectors, anchors = _matrix(rows["vector"], size), _matrix(asked["anchor"], size)
        labels = np.concatenate([rows["label"].to_numpy(), asked["own"].to_numpy()])
        labels = np.unique(labels, return_inverse=True)[1]
        labels, own = labels[:len(vectors)], labels[len(vectors):]
        ids, anchor_ids = rows["vec_id"].to_numpy(), asked["anchor_id"].to_numpy()
        windows = asked["windows"].combine_chunks()
        of, windows = np.repeat(np.arange(len(anchors)), windows.value_lengths()), windows.flatten()
        name, low, high = (windows.field(x).to_numpy() for x in ("window", "low", "high"))
        least = np.full(len(anchors), np.inf)
        np.minimum.at(least, of, low)
        index = Index(vectors, anchors, least.min())
        for at in range(0, len(anchors), TOGETHER):
            some = slice(at, at + TOGETHER)
            scores = index.scores(anchors[some], least[some])
            allowed = (labels == own[some, None]) == same
            scores[~allowed | (ids == anchor_ids[some, None])] = LOWEST
            mine = np.flatnonzero((of >= at) & (of < at + TOGETHER))
            scores = scores[of[mine] - at]
            scores[(scores < low[mine, None]) | (scores > high[mine, None])] = LOWEST
            for _ in range(min(most, len(ids))):
                best = scores.argmax(1)  # the first of equal ones has the smallest id
                score = scores[np.arange(len(mine)), best]
                hit = score > LOWEST
                for column, values in zip(found, (anchor_ids[of[mine]], name[mine], ids[best], score.astype(np.int64))):
                    found[column].append(values[hit])
                scores[np.arange(len(mine)), best] = LOWEST
    return pa.table({k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()})


def fill_windows(rows: DataFrame, anchors: DataFrame, windows: DataFrame, most: int, same: bool) -> DataFrame:
    """The first `most` rows of every window: anchor_id, window, vec_id, score and rank from 1.

    `windows` (anchor_id, window, low, high) holds bounds of scores, both included.  Rows
    of the anchor's label count if `same`, those of other labels if not; never the anchor.
    """
    row_parts, anchor_parts = rows.count() // ROWS + 1, anchors.count() // ANCHORS + 1
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = rows.select("*", part("vec_id", row_parts).alias("row_part"), every(anchor_parts).alias("anchor_part"))
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    asking = anchors.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own"), F.col("vector").alias("anchor"),
                            length.alias("most"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    full, waiting = [], windows.where("low <= high")
    for share in SINKING:
        reach = F.least("high", "most")
        low = F.col("low") if share is None else F.greatest("low", F.ceil(reach * share))
        asked = (asking.join(waiting, "anchor_id").groupBy("anchor_id", "own", "anchor")
                 .agg(F.collect_list(F.struct("window", low.alias("low"), "high")).alias("windows"))
                 .select("*", part("anchor_id", anchor_parts).alias("anchor_part"), every(row_parts).alias("row_part")))
        together = dealt.groupBy("row_part", "anchor_part").cogroup(asked.groupBy("row_part", "anchor_part"))
        found = together.applyInArrow(lambda left, right: _best(left, right, most, same),
                                      "anchor_id bigint, window bigint, vec_id bigint, score bigint")
        best = saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "windows")
        if share is None:
            full.append(best)
            break
        filled = best.where(F.col("rank") == most).select("anchor_id", "window")
        full.append(best.join(filled, ["anchor_id", "window"], "left_semi"))
        waiting = saved(waiting.join(filled, ["anchor_id", "window"], "left_anti"), "open-windows")
        if waiting.isEmpty():
            break
    found = full[0]
    for more in full[1:]:
        found = found.unionByName(more)
    return found


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    `vectors` has vec_id (bigint), label and embedding; `is_anchor` picks the anchors.  A
    score is the inner product of vectors scaled by `scale` and rounded down.  An anchor's
    positives are its `positives` best rows of the same label, and each gets the
    `negatives` best rows of other labels that score between `least_percent` and
    `most_percent` of it.  Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows without id, label or vector take no part, nor do vectors with missing or
    non-finite components or, scaled, a length of 2^26 or more.  Shorter vectors count as
    filled up with zeros, repeated rows once.  No rows give none.
    """
    rows = saved(whole_vectors(vectors, scale), "whole-vectors")
    anchors = rows.where(is_anchor)
    everything = anchors.select(F.col("vec_id").alias("anchor_id"), F.lit(0).cast("long").alias("window"),
                                F.lit(LOWEST + 1).alias("low"), F.lit(-LOWEST).alias("high"))
    near = saved(fill_windows(rows, anchors, everything.distinct(), positives, same=True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                         F.col("rank").cast("long").alias("window")), "positives")
    percent = lambda p, up: F.expr(f"({p} * positive_score + {up} - pmod({p} * positive_score + {up}, 100L)) div 100")
    windows = near.select("anchor_id", "window", percent(least_percent, 99).alias("low"),
                          percent(most_percent, 0).alias("high"))
    hard = fill_windows(rows, anchors, windows, negatives, same=False)
    return hard.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
