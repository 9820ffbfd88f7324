"""Linking vectors by cosine, with most of each comparison left undone.

Vectors are turned onto their principal axes, where the first few coordinates hold most
of their length.  They are dealt into tiles that lie close together on the leading axes,
and only tiles near enough to hold a similar pair meet.  Two tiles add up products from
the leading axes on; what the rest can still add is bounded by the lengths that remain,
and rows whose bound falls short are dropped before the next axes.

Vectors spread evenly leave nearly all tiles near each other.  Tiles are therefore as
large as a task can hold, and they meet in waves: each wave sends a vector to a few pairs
of tiles only, and its files are removed before the next, so the disk that is needed
follows the number of vectors and not its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import saved
from tillroll.sources.tables import read_table

#: Rows that are multiplied at once.
TILE = 2048
#: Most vectors of a tile, and the number of tiles that smaller tables are dealt into.
LARGEST_TILE, FEWEST_TILES = 1 << 15, 8
#: How often a wave sends each vector, on average.
SENT_AT_ONCE = 2
#: Tiles are cut from at most this many vectors' coordinates; every vector is then dealt.
CUT_SAMPLE = 20_000
SLACK = 1e-9


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # very small or large ones keep their direction
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes as columns, the one that holds most of the vectors' length first."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                unit = _unit(_matrix(batch.column("vector").slice(at, TILE)))
                total = total + unit.T @ unit
        if not np.isscalar(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})
    sums = (vectors.select("vector").mapInArrow(products, "i bigint, j bigint, x double")
            .groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    size = 1 + max(row.i for row in sums)
    matrix = np.zeros((size, size))
    for row in sums:
        matrix[row.i, row.j] = row.x
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def cut_tiles(points: np.ndarray, depth: int) -> list[np.ndarray]:
    """Halving cuts: level by level, the value at which each cell is cut on its widest axis."""
    cuts, cells = [], [points]
    for _ in range(depth):
        axis = [int(np.ptp(c, 0).argmax()) if len(c) else 0 for c in cells]
        value = [float(np.median(c[:, a])) if len(c) else 0.0 for c, a in zip(cells, axis)]
        cuts.append(np.array([axis, value]))
        cells = [half for c, a, v in zip(cells, axis, value) for half in (c[c[:, a] <= v], c[c[:, a] > v])]
    return cuts


def _cell_of(points: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    cell = np.zeros(len(points), np.int64)
    for axis, value in cuts:
        cell = 2 * cell + (points[np.arange(len(points)), axis[cell].astype(int)] > value[cell])
    return cell


def compare_tiles(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of `a` and of `b` that may take part in a link, and the links among them."""
    rows, columns, size = np.arange(len(a)), np.arange(len(b)), a.shape[1]
    total, start = np.zeros((len(a), len(b))), 0
    for end in sorted({size // 8, size // 4, size // 2, size} - {0}):
        total += a[rows, start:end] @ b[columns, start:end].T
        rest = [np.sqrt((x[some, end:] ** 2).sum(1)) for x, some in ((a, rows), (b, columns))]
        possible = total + np.outer(*rest) >= least - (SLACK if end < size else 0)
        some, others = possible.any(1), possible.any(0)
        rows, columns, total, start = rows[some], columns[others], total[np.ix_(some, others)], end
        if not len(rows):
            break
    return rows, columns, total >= least


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a block of links, the smallest id that each row and column reaches within it."""
    highest = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], highest).min(0, initial=highest))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], highest).min(1, initial=highest))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """`vectors` (vec_id, embedding) to vec_id, n_links, component_id and kept, one row per row.

    Two vectors link when their cosine, in double precision, is `least` or more.  Vectors
    that are null, empty, zero, or hold null or non-finite numbers link with nothing, and
    so do vectors of another length than most.  Equal vectors are compared once and count
    as often as they occur.  Rows without an id take part and return without a component.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                  & (F.abs(x) < F.lit(float("inf")))) & F.exists("embedding", lambda x: x != 0)
    kept = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding"))
                          .alias("vector"))
    length = (kept.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    alone = kept.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if length is None:
        return alone
    kept = kept.withColumn("vector", F.when(F.size("vector") == length.n, F.col("vector")))
    # equal vectors share a name; each name is compared once
    kept = kept.withColumn("name", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = saved(kept.where("vector is not null").groupBy("name")
                     .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")),
                     "vectors")

    count, axes = distinct.count(), principal_axes(distinct)
    most = min(LARGEST_TILE, max(TILE, math.ceil(count / FEWEST_TILES)))
    depth = max(0, math.ceil(math.log2(count / most)))
    sample = distinct.orderBy("name").limit(CUT_SAMPLE).select("vector").toArrow().combine_chunks()["vector"]
    leading = min(8, length.n)
    points = (_unit(_matrix(sample.combine_chunks())) @ axes)[:, :leading]
    cuts = cut_tiles(points, min(depth, 12))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = (_unit(_matrix(batch.column("vector"))) @ axes)[:, :leading]
                yield pa.RecordBatch.from_pydict({"name": batch.column("name"), "cell": _cell_of(turned, cuts),
                                                  "at": pa.array(list(turned))})

    dealt = distinct.select("name", "vector").mapInArrow(deal, "name bigint, cell bigint, at array<double>")
    edges = [f(F.col("at")[i]).alias(f"{side}{i}") for i in range(leading) for side, f in (("low", F.min), ("high", F.max))]
    boxes = dealt.groupBy("cell").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"), *edges).collect()  # 4,096 at most
    low, high = (np.array([[row[f"{side}{i}"] for i in range(leading)] for row in boxes]) for side in ("low", "high"))
    parts = np.array([row.parts for row in boxes])
    near = []
    for i in range(len(boxes)):
        gap = np.maximum(0, np.maximum(low - high[i], low[i] - high))
        near.append((gap * gap).sum(1) <= 2 - 2 * least + SLACK)
    place = np.zeros(1 << len(cuts), np.int64)  # of a cell among the boxes
    place[[row.cell for row in boxes]] = np.arange(len(boxes))

    def tiles_of(vectors: np.ndarray, names: np.ndarray) -> np.ndarray:
        box = place[_cell_of((_unit(vectors) @ axes)[:, :leading], cuts)]
        return (np.cumsum(parts) - parts)[box] + names % parts[box]

    of_box = np.repeat(np.arange(len(boxes)), parts)
    found = _compare_in_waves(distinct, tiles_of, np.array(near)[np.ix_(of_box, of_box)], axes, least)
    return _gathered(kept.select("vec_id", "name"), distinct.drop("vector"), found)


def _compare_in_waves(distinct: DataFrame, tiles_of: Callable, near: np.ndarray, axes: np.ndarray, least: float) -> DataFrame:
    """Compare all tiles that are `near` each other: name, links, and the smallest name reached, per block of rows."""
    tiles = len(near)
    waves = max(1, math.ceil(near.sum() / tiles / SENT_AT_ONCE))

    def compare(table: pa.Table) -> pa.Table:
        side, name = table["side"].to_numpy(), table["name"].to_numpy()
        copies, same = table["copies"].to_numpy().astype(np.float64), table["same"][0].as_py()
        turned = _unit(_matrix(table["vector"].combine_chunks())) @ axes
        one, two = np.flatnonzero(side == 0), np.flatnonzero(side == int(not same))
        found = [(name[:0], np.zeros(0), name[:0])]
        for i in range(0, len(one), TILE):
            for j in range(i if same else 0, len(two), TILE):
                a, b = one[i:i + TILE], two[j:j + TILE]
                rows, columns, linked = compare_tiles(turned[a], turned[b], least)
                a, b, itself = a[rows], b[columns], same and i == j
                if itself:
                    linked = linked & (a[:, None] != b[None, :])
                left, right = _roots(linked, name[a], name[b])
                found.append((name[a], linked @ copies[b], left))
                if not itself:
                    found.append((name[b], copies[a] @ linked, right))
        names, links, roots = (np.concatenate(x) for x in zip(*found))
        some = links > 0
        return pa.table({"name": names[some], "links": links[some].astype(np.int64), "root": roots[some]})

    def run_wave(wave: int) -> DataFrame:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each vector goes to every pair of tiles of this wave that its own tile is in."""
            for batch in batches:
                for part in (batch.slice(at, TILE) for at in range(0, batch.num_rows, TILE)):
                    own = tiles_of(_matrix(part.column("vector")), part.column("name").to_numpy())
                    for other in range(tiles):
                        row = np.flatnonzero(near[own, other] & ((own + other) % tiles * waves // tiles == wave))
                        if len(row):
                            mine = own[row]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.minimum(mine, other) * tiles + np.maximum(mine, other)),
                                 pa.array((mine > other).astype(np.int32)), pa.array(mine == other),
                                 *(part.column(c).take(pa.array(row)) for c in ("name", "copies", "vector"))],
                                names=["job", "side", "same", "name", "copies", "vector"])

        kind = distinct.schema["vector"].dataType.simpleString()
        return saved(distinct.select("name", "copies", "vector")
                     .mapInArrow(send, f"job bigint, side int, same boolean, name bigint, copies bigint, vector {kind}")
                     .groupBy("job").applyInArrow(compare, "name bigint, links bigint, root bigint"), "vector-links")

    return reduce(DataFrame.unionByName, [run_wave(wave) for wave in range(waves)])


def _gathered(kept: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    """Links and components of all rows, from those of the names."""
    links = found.groupBy("name").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("name").alias("a"), F.col("root").alias("b")))
    placed = saved(distinct.join(links, "name", "left").join(component.withColumnRenamed("node", "name"), "name", "left")
                   .withColumn("component", F.coalesce("component", "name")), "vector-components")
    least_id = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    placed = placed.drop("least_id").join(least_id, "component")
    component_id = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return kept.join(placed, "name", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"), F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding how many others it nearly equals, and which one stands for its group."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
