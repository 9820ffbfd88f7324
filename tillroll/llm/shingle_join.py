"""Linking documents whose sets of word n-grams overlap by a Jaccard similarity.

A size-aware join.  Two sets that are similar enough share a given number of members
among the first few of each, in any common order, so those few serve as keys:

* a small set enumerates all pairs of its first members: many keys, each rare;
* a large set enters one inverted list per first member, and lists are scanned.

The boundary between small and large is where the estimated cost is least, among those
that need few more keys than any other: lists grow with the corpus, so scanning them
looks ever dearer, but the keys of a document must not become more.  Members
are ordered by how often they occur in the corpus, rare ones first, from a table of
counts of fixed size; a passage that many documents share therefore comes last and is
no key unless a document holds little else.

Within a list, members meet one pivot first, the one most like the rest, and each set is
compared with the nearest of its pivots.
Only lists whose members are still in different components are then compared pair by
pair, by outlines of their sets and within the task that reads the list, so that only
pairs that can be similar leave it.  A group of copies costs as many comparisons as it
has members, yet no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.marks import marks
from tillroll.session import in_small_batches, saved
from tillroll.llm.text_blocks import LOWER, blocks, byte_sums, scramble, stretch_hashes, words
from tillroll.sources.tables import read_table

WORDS, PERCENT = 5, 80
COUNT_SLOTS = 1 << 21
SLOT_BLOCK = 1 << 10
#: Bytes of text that a task works on at once; its arrays take many times as much.
TEXT_BYTES = 1 << 19
OUTLINE_BITS = 1 << 11
#: Cost of reading one entry of an inverted list, against writing one key.
SCAN_COST = 0.05
#: How many keys may be written for each one that the smallest boundary needs.
MOST_KEYS = 1.03


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = WORDS) -> list[np.ndarray]:
    """For each row of text its distinct n-word shingles as sorted 64-bit hashes.

    ASCII capitals count as small letters.  A text of fewer words is one shingle; one
    without words has none.
    """
    data = LOWER[data]
    starts, ends, rows = words(data, offsets)
    word = stretch_hashes(byte_sums(data), starts, ends)
    grams = word[:max(0, len(word) - n + 1)].copy()
    for k in range(1, n):
        grams = scramble(grams * np.uint64(3) + word[k:k + len(grams)])
    found = []
    for first, last in zip(rows, rows[1:]):
        if last - first >= n:
            found.append(np.unique(grams[first:last - n + 1]))
        elif last > first:
            placed = scramble(word[first:last] + np.arange(1, last - first + 1, dtype=np.uint64))
            found.append(scramble(placed.cumsum(dtype=np.uint64)[-1:]))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal numbers."""
    with np.errstate(over="ignore"):
        mixed = np.sum(scramble(shingles + np.uint64(7)), dtype=np.uint64) + np.uint64(len(shingles))
    return int(np.array([mixed]).view(np.int64)[0])


def _over_sets(docs: DataFrame, columns: str, make: Callable, finish: Callable | None = None) -> DataFrame:
    """Run `make(part, sets)` over the shingle sets of `docs`; rows are dicts of columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            for part, data, offsets in blocks(batch, "text", TEXT_BYTES):
                made = make(part, shingle_sets(data, offsets), state)
                if made is not None:
                    yield made
        if finish:
            yield from finish(state)
    return docs.mapInArrow(run, columns)


def _corpus_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how often the shingles of each slot occur, and the number of sets per size.

    Every document counts.  The result has COUNT_SLOTS bytes whatever the corpus.
    """
    def add(part: pa.RecordBatch, sets: list[np.ndarray], state: dict) -> None:
        counts = state.setdefault("slots", np.zeros(COUNT_SLOTS, np.int32))
        np.add.at(counts, (np.concatenate(sets) >> np.uint64(43)).astype(np.int64), 1)
        sizes = np.bincount([len(s).bit_length() for s in sets], minlength=64)
        state["sizes"] = state.get("sizes", 0) + sizes

    def hand_over(state: dict) -> Iterator[pa.RecordBatch]:
        if state:
            parts = [x.astype("<i4").tobytes() for x in state["slots"].reshape(-1, SLOT_BLOCK)]
            parts.append(np.resize(state["sizes"], SLOT_BLOCK).astype("<i4").tobytes())
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts)})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, np.zeros(SLOT_BLOCK, np.int64)
        for batch in batches:
            block = batch.column("block")[0]
            for x in batch.column("counts"):
                counts += np.frombuffer(x.as_buffer(), "<i4")
        yield pa.RecordBatch.from_pydict({"block": pa.array([block.as_py()], pa.int32()),
                                          "counts": pa.array([counts.astype("<i8").tobytes()])})

    sums = (_over_sets(docs.select("text"), "block int, counts binary", add, hand_over)
            .groupBy("block").applyInArrow(total, "block int, counts binary").collect())
    found = {row.block: np.frombuffer(row.counts, "<i8") for row in sums}
    if not found:
        return np.zeros(COUNT_SLOTS, np.uint8), np.zeros(64, np.int64)
    slots = np.concatenate([found[i] for i in range(COUNT_SLOTS // SLOT_BLOCK)])
    return (4 * np.log2(1 + slots)).astype(np.uint8), found[COUNT_SLOTS // SLOT_BLOCK][:64]


def _first(size: int, shared: int) -> int:
    """How many first members of a set must be keys, if similar sets share `shared` of them."""
    return min(size, size - -(-PERCENT * size // 100) + shared)


def choose_boundary(levels: np.ndarray, sizes: np.ndarray) -> int:
    """The largest size of a set for which enumerating pairs costs less than scanning lists.

    The keys of a document stay within MOST_KEYS times the fewest, however large the corpus.
    """
    counts = np.exp2(levels[levels > 0] / 4.0)
    if len(counts):  # what every slot holds by chance says nothing about single shingles
        usual = np.median(counts)
        counts = np.maximum(1, counts - usual - 4 * np.sqrt(usual))
    scanned = 1 + SCAN_COST * (float((counts ** 2).sum() / counts.sum()) if len(counts) else 0.0)

    def cost(boundary: int, of_entry: float = scanned) -> float:
        total = 0.0
        for bits, n in enumerate(sizes):
            size = 3 << bits >> 2
            if size <= boundary:
                total += float(n) * _first(size, 2) * (_first(size, 2) - 1) / 2
            if 100 * size > PERCENT * boundary:
                total += float(n) * _first(size, 1) * of_entry
        return total
    boundaries = [3 << bits >> 2 for bits in range(2, 12)]
    keys = [cost(boundary, 1.0) for boundary in boundaries]
    return min((b for b, n in zip(boundaries, keys) if n <= MOST_KEYS * min(keys)), key=cost)


def _set_keys(shingles: np.ndarray, levels: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of a set, each key's place in the set's order, and how common the set's members are."""
    level = levels[(shingles >> np.uint64(43)).astype(np.int64)].astype(np.uint64)
    ordered = np.sort(level << np.uint64(56) | shingles & np.uint64((1 << 56) - 1))
    size, keys, places = len(ordered), [ordered[:0]], [np.zeros(0, np.int64)]  # a set of one only matches equals
    if size > 1 and 100 * size > PERCENT * boundary:
        keys.append(ordered[:_first(size, 1)])
        places.append(np.arange(len(keys[-1])))
    if 2 <= size <= boundary:
        first = ordered[:_first(size, 2)]
        a, b = np.triu_indices(len(first), 1)
        keys.append(scramble(first[a] * np.uint64(3) + first[b]))
        places.append(np.zeros(len(a), np.int64))
    # sets that meet by chance in a shortened key fail the comparison later
    return np.concatenate(keys) >> np.uint64(16), np.concatenate(places), int(1000 * level.mean())


def _may_match(size_a, place_a, size_b, place_b):
    """Whether two sets that meet first at these places can still share enough members."""
    shared = np.minimum(size_a - place_a, size_b - place_b)
    return (100 + PERCENT) * shared >= PERCENT * (size_a + size_b)


def _listed(docs: DataFrame, levels: np.ndarray, boundary: int) -> DataFrame:
    """Entries of the inverted lists: key, set, size, place, common; a task enters equal sets once."""
    model = docs.sparkSession.sparkContext.broadcast(levels)  # COUNT_SLOTS bytes, always

    def enter(part: pa.RecordBatch, sets: list[np.ndarray], state: dict) -> pa.RecordBatch | None:
        rows = []
        for shingles in sets:
            if len(shingles) and (name := set_id(shingles)) not in state:
                state[name] = True
                keys, places, common = _set_keys(shingles, model.value, boundary)
                rows.append((keys, np.full(len(keys), name), np.full(len(keys), len(shingles)), places,
                             np.full(len(keys), common)))
        if not rows:
            return None
        keys, names, sizes, places, common = map(np.concatenate, zip(*rows))
        return pa.RecordBatch.from_pydict({
            "key": pa.array(keys.view(np.int64)), "set": pa.array(names, pa.int64()),
            "size": pa.array(sizes, pa.int32()), "place": pa.array(places, pa.int32()),
            "common": pa.array(common, pa.int32())})
    return _over_sets(docs.select("text"), "key bigint, set bigint, size int, place int, common int", enter)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Whole runs of equal keys from batches ordered by key, many runs at a time."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        rest = {name: np.concatenate([rest[name], x]) for name, x in new.items()} if rest else new
        end = int(np.searchsorted(rest["key"], rest["key"][-1]))
        if end:
            yield {name: x[:end] for name, x in rest.items()}
            rest = {name: x[end:] for name, x in rest.items()}
    if rest:
        yield rest


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists with two sets or more, each entry with the list's pivot: its first entry."""
    for run in _groups(batches):
        new_key = np.append(True, run["key"][1:] != run["key"][:-1])
        fresh = new_key | np.append(True, run["set"][1:] != run["set"][:-1])
        run, new_key = {name: x[fresh] for name, x in run.items()}, new_key[fresh]
        first = np.flatnonzero(new_key)
        length = np.diff(np.append(first, len(new_key)))
        pivot = np.repeat(first, length)
        near = _may_match(run["size"], run["place"], run["size"][pivot], run["place"][pivot])
        keep = np.repeat(length > 1, length)
        yield pa.RecordBatch.from_pydict(
            {name: pa.array(x[keep]) for name, x in run.items() if name != "common"}
            | {"pivot": pa.array(run["set"][pivot][keep]), "near": pa.array(near[keep])})


def _open_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists whose sets, apart from the pivot, which all have met, are in different components."""
    for run in _groups(batches):
        run = {name: x[run["set"] != run["pivot"]] for name, x in run.items() if name != "pivot"}
        if not len(run["key"]):
            continue
        first = np.flatnonzero(np.append(True, run["key"][1:] != run["key"][:-1]))
        length = np.diff(np.append(first, len(run["key"])))
        component = run["component"]
        differs = np.add.reduceat(component != np.repeat(component[first], length), first) > 0
        keep = np.repeat(differs, length)
        yield pa.RecordBatch.from_pydict({name: pa.array(x[keep]) for name, x in run.items()})


def _unsettled_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a list whose sets are in different components and may match, by place and by outline."""
    for run in _groups(batches):
        first = np.flatnonzero(np.append(True, run["key"][1:] != run["key"][:-1]))
        for start, end in zip(first, np.append(first[1:], len(run["key"]))):
            part = {name: x[start:end] for name, x in run.items()}
            outlines = np.frombuffer(b"".join(part["outline"]), np.uint64).reshape(end - start, -1)
            a, b = [], []
            for i in range(end - start - 1):
                others = i + 1 + np.flatnonzero(
                    (part["component"][i + 1:] != part["component"][i])
                    & _may_match(part["size"][i], part["place"][i], part["size"][i + 1:], part["place"][i + 1:]))
                sizes = part["size"][i], part["size"][others]
                shared = _most_shared(outlines[i], outlines[others], *sizes)
                others = others[(100 + PERCENT) * shared >= PERCENT * (sizes[0] + sizes[1])]
                a.append(np.full(len(others), part["set"][i]))
                b.append(part["set"][others])
            if a:
                yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})


def _outline(shingles: np.ndarray) -> bytes:
    """Which of OUTLINE_BITS remainders occur among the shingles."""
    bits = np.zeros(OUTLINE_BITS, bool)
    bits[(shingles & np.uint64(OUTLINE_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _most_shared(a: np.ndarray, b: np.ndarray, size_a, size_b) -> np.ndarray:
    """How many members two sets can share: a remainder that only one outline has is a member it doesn't share."""
    return np.minimum(size_a - np.bitwise_count(a & ~b).sum(1, dtype=np.int64),
                      size_b - np.bitwise_count(b & ~a).sum(1, dtype=np.int64))


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose outlines allow the similarity, and the share of members that they allow to be common."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(f"outline_{x}").to_pylist()), np.uint64)
                .reshape(batch.num_rows, -1) for x in "ab")
        size_a, size_b = (batch.column(f"size_{x}").to_numpy() for x in "ab")
        shared, both = _most_shared(a, b, size_a, size_b), size_a + size_b
        possible = pa.array((100 + PERCENT) * shared >= PERCENT * both)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared / both)],
                                         names=["a", "b", "alike"]).filter(possible)


def _possible(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose outlines allow the similarity, and how alike they can be."""
    a, b = (outlines.select(*(F.col(c).alias(f"{c}_{x}" if c != "set" else x) for c in outlines.columns)) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "size_a", "size_b", "outline_a", "outline_b").mapInArrow(
        _possible_pairs, "a bigint, b bigint, alike double")


def _matching(likely: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is high enough, by their whole sets.

    Only the sets that occur in `likely` are taken from the texts and sent.
    """
    likely = saved(likely, "likely-pairs")
    wanted = marks(likely.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set")

    def shingled(part: pa.RecordBatch, sets: list[np.ndarray], state: dict) -> pa.RecordBatch:
        names = np.array([set_id(s) for s in sets], np.int64)
        found = []
        for i in np.flatnonzero(wanted(names.view(np.uint64))):
            if len(sets[i]) and names[i] not in state:
                state[names[i]] = True
                found.append(i)
        return pa.RecordBatch.from_pydict({
            "set": pa.array(names[found], pa.int64()),
            "shingles": pa.array([sets[i].view(np.int64) for i in found], pa.list_(pa.int64()))})

    sets = saved(_over_sets(docs.select("text"), "set bigint, shingles array<bigint>", shingled), "sets")
    a, b = (sets.select(F.col("set").alias(x), F.col("shingles").alias(f"of_{x}"))
            .join(likely.select(x).distinct(), x, "left_semi") for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (likely.join(b, "b").join(a, "a")
            .where(100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both)).select("a", "b").distinct())


@in_small_batches
def link_documents(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) to doc_id, n_shingles and component_id, one row per row.

    Documents link when their sets of five-word shingles have a Jaccard similarity of
    0.8 or more; `component_id` is the smallest doc_id reachable by links.  Equal sets
    always link, however many documents have them.  Null and blank texts have no
    shingles and link with nothing.  Rows with a null doc_id take part and get the
    component of their copies, if those have ids.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def describe(part: pa.RecordBatch, sets: list[np.ndarray], state: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set": pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            "outline": pa.array([_outline(s) for s in sets], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_shingles bigint, set bigint, outline binary"
    described = saved(_over_sets(docs, columns, describe), "set-names")
    named = described.drop("outline")
    levels, sizes = _corpus_counts(docs)
    entries = _listed(docs, levels, choose_boundary(levels, sizes))
    by_key = lambda df, *then: df.repartition("key").sortWithinPartitions("key", *then)
    lists = saved(by_key(entries, F.desc("common"), "set").mapInArrow(
        _shared_lists, "key bigint, set bigint, size int, place int, pivot bigint, near boolean"), "shared-lists")

    in_lists = lists.select("set").distinct()
    outlines = saved(described.select("set", F.col("n_shingles").alias("size"), "outline")
                     .join(in_lists, "set", "left_semi").dropDuplicates(["set"]), "outlines")
    to_pivots = (lists.where("near and set <> pivot")
                 .select(F.col("pivot").alias("a"), F.col("set").alias("b")).distinct())
    possible = saved(_possible(to_pivots, outlines), "possible-pairs")
    nearest = possible.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")).select("a", "b")
    links = saved(_matching(nearest, docs), "set-links")

    found = connected_components(links).withColumnRenamed("node", "set")
    placed_lists = (lists.join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
                    .select("key", "set", "size", "place", "pivot", "component"))
    open_lists = saved(by_key(placed_lists, "set").mapInArrow(
        _open_lists, "key bigint, set bigint, size int, place int, component bigint"), "open-lists")
    outlined = open_lists.join(outlines.select("set", "outline"), "set").select(*open_lists.columns, "outline")
    pairs = by_key(outlined, "set").mapInArrow(_unsettled_pairs, "a bigint, b bigint")
    of_a, of_b = (found.select(F.col("set").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab")
    other_pivots = (possible.join(nearest, ["a", "b"], "left_anti").join(of_a, "a", "left").join(of_b, "b", "left")
                    .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))
    links = links.unionByName(_matching(pairs.unionByName(other_pivots).distinct(), docs))

    components = connected_components(links).withColumnRenamed("node", "set")
    placed = saved(named.join(components, "set", "left").withColumn("component", F.coalesce("component", "set")),
                   "set-components")
    least = placed.where("set is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near copies: of each linked group the one with the smallest doc_id stays.

    Of rows that repeat both id and text, one stays.  Rows that link with nothing, and
    rows without an id, stay.
    """
    linked = link_documents(docs)
    dropped = linked.where("doc_id <> component_id").select("doc_id").distinct()
    copy = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("doc_id", "text"))
    rows = docs.select("doc_id", copy.alias("copy"), F.struct("*").alias("row"))  # whatever their columns are called
    return rows.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "copy"]).select("row.*")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the size of its shingle set and the group of near copies it is in."""
    return link_documents(read_table(spark, tables_dir, "documents"))
