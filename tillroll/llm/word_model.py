"""Scoring texts by a compression-style language model learned from the corpus.

A text is its words in small letters and an end mark, read in order.  The common words are
the leaves of a tree, and finding a word in it takes some yes-or-no predictions.  Three
predictors, each with its own context (the kind of text so far, the previous word, the
previous two words), keep counts in slots.  A mixer adds up their log-odds with weights
chosen by how well the long contexts are known, learned online, and a last table corrects
the mixed probability by what came true.  The sum of the logarithms is the text's score.

Less common words of one kind of text share a leaf, by how often they occur.  All other
words share one leaf and are then spelled, each byte being eight predictions of the same sort.  Their six contexts are none, the last one to four bytes and the word so far,
so a word's spelling has one score, computed once per distinct word and added by a join.

The kind of text is the likeliest of a few classes of texts, judged by the words before.
Every prediction thus depends on earlier words only, and the scores are those of a
distribution over whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import in_small_batches, saved
from tillroll.llm.text_blocks import LOWER, blocks, byte_sums, cut, row_sums, scramble, stretch_hashes, text_bytes, words
from tillroll.sources.tables import read_table

END = b"\n"
PREDICTORS = 6
SLOT_BITS = 20
#: Words that every task holds; the others are looked up by a join.
COMMON_WORDS = 1 << 16
#: Leaves of the tree of words: the end mark, all words that are not common, a leaf for each
#: kind of text with its less common words, and the most common words.
LEAVES = 1 << 12
CONTEXT_BITS = 20
#: Tokens whose predictions are made at once; their arrays fit a core's cache.
TOKENS_AT_ONCE = 1 << 13
#: Tokens counted by one task, which hands over tables of fixed size.
TOKENS_A_TABLE = 16_000_000
#: Levels of how well the longest context (first) and a shorter one are known.
GATES = 8, 4
STEPS = 24
#: Words between two updates of the mixer; their arrays fit a core's cache.
WORDS_AT_ONCE = 4000
CLASSES = 6
CLASS_SLOTS = 1 << 12
CLASS_ROUNDS = 12
#: Slots of the three contexts of a word: kind of text (or none yet), previous word, previous two.
CONTEXT_SLOTS = (CLASSES + 1) * LEAVES, 1 << CONTEXT_BITS, 1 << CONTEXT_BITS


def predictions(spelled: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All yes-or-no predictions of some words, by bit: slots per predictor, answers, word of each."""
    closed = [word if word == END else word + b" " for word in spelled]
    data = np.frombuffer(b"".join(closed), np.uint8)
    sizes = np.array([len(s) for s in closed])
    word = np.repeat(np.arange(len(closed)), sizes)
    start = (np.cumsum(sizes) - sizes)[word]
    at = np.arange(len(data))
    contexts, recent = [np.zeros(len(data), np.uint64)], np.zeros(len(data), np.uint64)
    for back in range(1, 5):
        before = np.where(at - start >= back, data[at - back], 0).astype(np.uint64)
        recent = recent | before << np.uint64(8 * (back - 1))
        contexts.append(recent)
    contexts.append(stretch_hashes(byte_sums(data), start, at))
    seeds = np.stack([scramble(c + np.uint64(k << 40)) for k, c in enumerate(contexts)]).astype(np.uint32)
    node = np.ones(len(data), np.uint32)
    for bit in range(7, -1, -1):
        answer = data >> np.uint8(bit) & np.uint8(1)
        slots = (seeds ^ node * np.uint32(0x9E3779B9)) * np.uint32(0xD6E8FEB9)
        yield (slots >> np.uint32(32 - SLOT_BITS)).astype(np.int64), answer, word
        node = node << np.uint32(1) | answer


class Mixer(NamedTuple):
    """The learned part above the counts."""

    weights: np.ndarray  # (gate, predictor)
    hits: np.ndarray  # (step of the mixed log-odds, answer): how often it came true


def new_mixer(predictors: int) -> Mixer:
    steps = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS / 2 + 0.5)))
    return Mixer(np.full((GATES[0] * GATES[1], predictors), 0.3), 20 * np.stack([1 - steps, steps], 1))


def _log_odds(seen: np.ndarray) -> np.ndarray:
    return np.log((seen.imag + np.float32(0.3)) / (seen.real + np.float32(0.3)))


def _level(seen: np.ndarray, longest: bool) -> np.ndarray:
    """The part of the gate that follows from how well the longest or a shorter context is known."""
    known = np.log2(np.float32(1) + seen.real + seen.imag)
    if longest:
        return np.minimum(known / 2, GATES[0] - 1).astype(np.uint8) * np.uint8(GATES[1])
    return np.minimum(known / 4, GATES[1] - 1).astype(np.uint8)


def _mixed(mixer: Mixer, odds: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixed probability of yes, and its step."""
    total = sum(x * w.take(gate, mode="clip") for x, w in zip(odds, mixer.weights.T.astype(np.float32)))
    np.clip(total, -11.9, 11.9, out=total)
    return 1 / (1 + np.exp(-total)), (total + np.float32(STEPS / 2)).astype(np.int64)


def learn(tables: list[np.ndarray], mixer: Mixer, slots: list[np.ndarray], answer: np.ndarray, mass: np.ndarray | None,
          rate: float) -> Mixer:
    """Predict some answers, correct the mixer by what came true, then count them `mass` times (None: once).

    A slot counts no in the real and yes in the imaginary part, so that both are read at once.
    """
    seen = [table.take(at, mode="clip") for table, at in zip(tables, slots)]
    odds, gate = [_log_odds(x) for x in seen], (_level(seen[-1], True) + _level(seen[len(seen) // 2], False)).astype(np.int64)
    plain, step = _mixed(mixer, odds, gate)
    error = answer - plain if mass is None else (answer - plain) * mass
    of_gate = np.maximum(np.bincount(gate, mass, len(mixer.weights)), 1)
    slopes = np.stack([np.bincount(gate, x * error, len(mixer.weights)) for x in odds], 1)
    came = np.bincount(step * 2 + answer, mass, mixer.hits.size).reshape(mixer.hits.shape)
    for table, at in zip(tables, slots):
        np.add.at(table.view(np.float32), at * 2 + answer, np.float32(1) if mass is None else mass)
    return Mixer(mixer.weights + rate * slopes / of_gate[:, None], mixer.hits + came)


class Trained(NamedTuple):
    """What is left of the counts for scoring."""

    odds: list[np.ndarray]  # log-odds by predictor and slot
    longest: np.ndarray  # gate parts by slot
    shorter: np.ndarray
    mixer: Mixer

    def log_probability(self, slots: list[np.ndarray], answer: np.ndarray) -> np.ndarray:
        """Log10 probability of each answer."""
        gate = (self.longest.take(slots[-1], mode="clip") + self.shorter.take(slots[len(slots) // 2], mode="clip")).astype(np.int64)
        plain, step = _mixed(self.mixer, [of_slot.take(at, mode="clip") for of_slot, at in zip(self.odds, slots)], gate)
        refined = (self.mixer.hits[:, 1] / self.mixer.hits.sum(1)).astype(np.float32)
        yes = np.clip(np.float32(0.75) * plain + np.float32(0.25) * refined.take(step, mode="clip"), 1e-6, 1 - 1e-6)
        return np.log10(np.where(answer, yes, 1 - yes))


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, WORDS_AT_ONCE):
            part = batch.slice(at, WORDS_AT_ONCE)
            yield part, part.column("word").to_pylist(), part.column("times").to_numpy().astype(np.float64)


def _named_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes in small letters; start, end and 64-bit name of each word; words before each row."""
    data = LOWER[data]
    starts, ends, rows = words(data, offsets)
    return data, starts, ends, stretch_hashes(byte_sums(data), starts, ends), rows


def _class_slots(names: np.ndarray) -> np.ndarray:
    return (names & np.uint64(CLASS_SLOTS - 1)).astype(np.int64)


def _slot_counts(docs: DataFrame) -> DataFrame:
    """Per text with a word, how often its words fall into each slot: packed 64-bit numbers, count before slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                *_, names, rows = _named_words(data, offsets)
                text = np.repeat(np.arange(part.num_rows), np.diff(rows))
                found, times = np.unique(text * CLASS_SLOTS + _class_slots(names), return_counts=True)
                edges = 8 * np.searchsorted(found, np.unique(text) * CLASS_SLOTS)
                packed = (times * CLASS_SLOTS + found % CLASS_SLOTS).astype("<i8").view(np.uint8)
                yield pa.RecordBatch.from_arrays([cut(packed, edges, np.append(edges[1:], len(packed))[:len(edges)])],
                                                 names=["slots"])

    return docs.select("text").mapInArrow(count, "slots binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of `_slot_counts` with their slots, the counts, and the slots before each text."""
    for batch in batches:
        for part, data, offsets in blocks(batch, "slots"):
            packed = np.frombuffer(data.tobytes(), "<i8")
            yield part, packed % CLASS_SLOTS, packed // CLASS_SLOTS, offsets // 8


def _likeness(starts: np.ndarray, slots: np.ndarray, times: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How like each text (column) is to each start (row), from 0 to 1."""
    root = np.sqrt(times)
    return np.stack([row_sums(root * start.take(slots, mode="clip"), rows) for start in starts]) / np.sqrt(row_sums(times, rows))


def _unlike_texts(texts: DataFrame) -> np.ndarray:
    """Square roots of the word shares of texts that are unlike each other.

    The longest text comes first, then always one that is unlike all before; longer texts go
    first, but unlikeness counts more, so that long texts of one kind do not take all places.
    """
    starts = np.zeros((0, CLASS_SLOTS))
    for _ in range(CLASSES):
        def rank(batches: Iterator[pa.RecordBatch], starts: np.ndarray = starts) -> Iterator[pa.RecordBatch]:
            for part, slots, times, rows in _unpacked(batches):
                alike = _likeness(starts, slots, times, rows).max(0) if len(starts) else 0
                unlike = np.round((1 - alike) ** 3 * row_sums(times, rows), 6)
                best = int(unlike.argmax())
                yield pa.RecordBatch.from_arrays([pa.array(unlike[best:best + 1]), part.column("slots")[best:best + 1]],
                                                 names=["unlike", "slots"])

        found = texts.mapInArrow(rank, "unlike double, slots binary").orderBy(F.desc("unlike"), "slots").first()
        if found is None:
            break
        packed = np.frombuffer(found.slots, "<i8")
        shares = np.bincount(packed % CLASS_SLOTS, packed // CLASS_SLOTS, CLASS_SLOTS)
        starts = np.vstack([starts, np.sqrt(shares / shares.sum())])
    return starts


def find_classes(docs: DataFrame) -> np.ndarray:
    """Log-probabilities (slot of a word, class) of kinds of texts, from all words of all rows.

    A mixture of word distributions, fitted by expectation and maximisation.  It begins
    with texts that are unlike each other.  In each round tasks sum up tables of slots by
    classes and Spark adds these, so the driver gets one table of fixed size.
    """
    texts = saved(_slot_counts(docs), "slot-counts")
    starts = _unlike_texts(texts)
    if not len(starts):
        return np.zeros((CLASS_SLOTS, CLASSES))
    logs = prior = None
    unit = 1 << 10  # memberships are added up as whole numbers, so that their order does not matter
    for _ in range(CLASS_ROUNDS + 1):
        def add(batches: Iterator[pa.RecordBatch], logs=logs, prior=prior) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES, CLASS_SLOTS + 1))  # the last column counts texts
            for _, slots, times, rows in _unpacked(batches):
                if logs is None:
                    member = (_likeness(starts, slots, times, rows).argmax(0) == np.arange(CLASSES)[:, None]).astype(float)
                else:
                    fit = np.stack([row_sums(times * of_class.take(slots, mode="clip"), rows) for of_class in logs.T.copy()]) + prior[:, None]
                    member = np.exp(fit - fit.max(0))
                    member /= member.sum(0)
                for k in range(CLASSES):
                    total[k, :-1] += np.bincount(slots, times * np.repeat(member[k], np.diff(rows)), CLASS_SLOTS)
                total[:, -1] += member.sum(1)
            mass = np.rint(total * unit).astype(np.int64).ravel()
            some = np.flatnonzero(mass)
            yield pa.RecordBatch.from_pydict({"at": pa.array(some, pa.int32()), "mass": pa.array(mass[some])})

        found = texts.mapInArrow(add, "at int, mass bigint").groupBy("at").agg(F.sum("mass").alias("mass")).toArrow()
        table = np.zeros(CLASSES * (CLASS_SLOTS + 1))
        table[found.column("at").to_numpy()] = found.column("mass").to_numpy() / unit
        table = table.reshape(CLASSES, -1)
        shares, members = table[:, :-1].T + 0.05, table[:, -1]
        logs, prior = np.log(shares / shares.sum(0)), np.log((members + 1) / (members.sum() + CLASSES))
    return logs


def count_words(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """Distinct words of `docs` (text, training) with their number in training texts, in all and by class.

    Tasks count within blocks of text; Spark adds the blocks up by the words' bytes.
    """
    of_kind = [f"times{k}" for k in range(CLASSES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                data, starts, ends, names, rows = _named_words(data, offsets)
                slots = _class_slots(names)
                kinds = np.stack([row_sums(of_class.take(slots, mode="clip"), rows) for of_class in classes.T.copy()]).argmax(0)
                training = part.column("training").to_numpy(zero_copy_only=False).astype(np.float64)
                _, first, group = np.unique(names, return_index=True, return_inverse=True)
                of_text = np.diff(rows)
                times = np.bincount(group * CLASSES + np.repeat(kinds, of_text), np.repeat(training, of_text),
                                    len(first) * CLASSES).reshape(-1, CLASSES)
                times = np.vstack([times, np.bincount(kinds, training, CLASSES)]).astype(np.int64)
                found = pa.concat_arrays([cut(data, starts[first], ends[first]), pa.array([END], pa.binary())])
                yield pa.RecordBatch.from_arrays([found, *(pa.array(x) for x in times.T)], names=["word", *of_kind])

    return (docs.select("text", "training")
            .mapInArrow(count, "word binary, " + ", ".join(f"{c} bigint" for c in of_kind))
            .groupBy("word").agg(*(F.sum(c).alias(c) for c in of_kind))
            .select("word", sum(F.col(c) for c in of_kind).alias("times"), *of_kind))


def _train(rows: DataFrame, sizes: tuple[int, ...], read: Callable) -> Trained:
    """A model of the predictions that `read(batches)` gives: slots, answers and how often each counts.

    Every task learns online from its rows, in order.  The mixers are averaged by what they
    saw.  The counts are handed over in blocks and added up block by block; the result has
    the same size for every corpus.
    """
    block = 1 << 12
    edges = np.cumsum([0, *sizes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, mixer, rate, mass_seen = np.zeros(edges[-1], np.complex64), new_mixer(len(sizes)), 0.5, 0.0
        tables = [counts[a:b] for a, b in zip(edges, edges[1:])]
        for slots, answer, mass in read(batches):
            mixer = learn(tables, mixer, slots, answer, mass, rate)
            rate = max(0.02, rate * 0.99)
            mass_seen += len(answer) if mass is None else float(mass.sum())
        parts = counts.reshape(-1, block)
        for i in np.flatnonzero(parts.any(1)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "counts": [parts[i].tobytes()]})
        if mass_seen:
            learned = np.concatenate([mixer.weights.ravel() * mass_seen, mixer.hits.ravel(), [mass_seen]])
            yield pa.RecordBatch.from_pydict({"block": pa.array([-1], pa.int32()), "counts": [learned.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            name = batch.column("block")[:1]
            kind = "<f8" if name[0].as_py() < 0 else "<f4"
            for x in batch.column("counts"):
                total = total + np.frombuffer(x.as_buffer(), kind).astype(np.float64)
        yield pa.RecordBatch.from_arrays([name, pa.array([total.astype(kind).tobytes()])], names=["block", "counts"])

    counts, mixer = np.zeros((edges[-1] // block, block), np.complex64), new_mixer(len(sizes))
    kind = "block int, counts binary"
    for row in rows.mapInArrow(run, kind).groupBy("block").applyInArrow(add, kind).collect():
        if row.block < 0:
            learned = np.frombuffer(row.counts)
            weights, hits = learned[:mixer.weights.size] / learned[-1], learned[mixer.weights.size:-1]
            mixer = Mixer(weights.reshape(mixer.weights.shape), hits.reshape(mixer.hits.shape))
        else:
            counts[row.block] = np.frombuffer(row.counts, np.complex64)
    tables = [counts.ravel()[a:b] for a, b in zip(edges, edges[1:])]
    return Trained([_log_odds(x) for x in tables], _level(tables[-1], True), _level(tables[len(tables) // 2], False), mixer)


def _score_spellings(rare: DataFrame, tasks: int) -> DataFrame:
    """Words with their number in training texts and the log10 probability of their spelling."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, spelled, times in _word_batches(batches):
            for slots, answer, word in predictions(spelled):
                yield slots, answer, times[word].astype(np.float32)

    trained = rare.sparkSession.sparkContext.broadcast(
        _train(rare.where("times > 0").coalesce(tasks), (1 << SLOT_BITS,) * PREDICTORS, read))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, spelled, _ in _word_batches(batches):
            scores = np.zeros(len(spelled))
            for slots, answer, word in predictions(spelled):
                scores += np.bincount(word, trained.value.log_probability(slots, answer), len(spelled))
            yield pa.RecordBatch.from_arrays([part.column("word"), part.column("times"), pa.array(scores)],
                                             names=["word", "times", "spelling"])

    found = saved(rare.mapInArrow(score, "word binary, times bigint, spelling double"), "spellings")
    trained.destroy()
    return found


class WordTree(NamedTuple):
    """The common words and the way to each of them."""

    names: np.ndarray  # of the words, sorted
    leaves: np.ndarray  # of the words; the last entry, here and below, is for all other words
    shares: np.ndarray  # log10 share of each word in its leaf
    base: np.ndarray  # unigram score of the words
    end_base: float  # and of the end mark
    edges: np.ndarray  # where the path of each leaf begins, and the end
    nodes: np.ndarray  # inner nodes of all paths
    turns: np.ndarray  # the way taken at each


def tree_paths(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paths to leaves in the given order, each node parting its leaves in halves of like weight."""
    sums = np.append(0, np.cumsum(weights))
    low, high, number, found = np.array([0]), np.array([len(weights)]), 0, []
    while len(low):
        half = (sums[low] + sums[high]) / 2
        middle = np.searchsorted(sums, half)
        middle -= half - sums[middle - 1] < sums[middle] - half
        middle = np.clip(middle, low + 1, high - 1)
        size = high - low
        of_node = np.repeat(np.arange(len(low)), size)
        leaf = np.arange(len(of_node)) + np.repeat(low - (np.cumsum(size) - size), size)
        found.append((leaf, number + of_node, leaf >= middle[of_node]))
        number += len(low)
        low, high = np.append(low, middle), np.append(middle, high)
        low, high = low[high - low > 1], high[high - low > 1]
    leaf, nodes, turns = map(np.concatenate, zip(*found))
    order = np.argsort(leaf, kind="stable")
    return (np.searchsorted(leaf[order], np.arange(len(weights) + 1)), nodes[order].astype(np.uint32),
            turns[order].astype(np.uint8))


def _word_tree(common: pa.Table, ends: int, total: int, distinct: int) -> WordTree:
    """The tree of some words, in which words of one kind of text stand together."""
    times = common.column("times").to_numpy().astype(np.float64)
    of_kind = np.stack([common.column(f"times{k}").to_numpy() for k in range(CLASSES)])
    kind = (of_kind / np.maximum(1, of_kind.sum(1))[:, None]).argmax(0)
    data, offsets = text_bytes(common.column("word"))
    names = stretch_hashes(byte_sums(data), offsets[:-1], offsets[1:])
    own = np.lexsort((names, -times))[:LEAVES - 2 - CLASSES]
    leaves = 2 + kind
    leaves[own[np.argsort(kind[own], kind="stable")]] = 2 + CLASSES + np.arange(len(own))
    weights = np.bincount(leaves, times, 2 + CLASSES + len(own))
    shares = np.log10(times / weights[leaves])
    weights[:2] = ends, total - ends - times.sum()
    by_name = np.argsort(names)
    base = np.log10((np.append(times, ends) + 0.1) / (total + 0.1 * (distinct + 1)))
    return WordTree(names[by_name], np.append(leaves[by_name], 1), np.append(shares[by_name], 0),
                    np.append(base[by_name], 0), base[-1], *tree_paths(weights + 1))


class Tokens(NamedTuple):
    """The words and end marks of some texts, in order."""

    data: np.ndarray  # the texts' bytes in small letters
    words: tuple[np.ndarray, np.ndarray, np.ndarray]  # start, end and name of the words
    rows: np.ndarray  # tokens before each text, and all
    leaves: np.ndarray  # of the tokens
    common: np.ndarray  # place of each word among the common ones, or their number
    contexts: tuple[np.ndarray, np.ndarray, np.ndarray]  # of each token: kind of text so far, names of what came before


def _tokens(tree: WordTree, classes: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data, starts, ends, names, rows = _named_words(data, offsets)
    at = np.searchsorted(tree.names, names)
    at[np.append(tree.names, np.uint64(0))[at] != names] = len(tree.names)
    place = np.arange(len(names)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    rows = rows + np.arange(len(rows))
    leaves, named = np.zeros(rows[-1], np.int64), np.zeros(rows[-1] + 2, np.uint64)
    leaves[place], named[place + 2] = tree.leaves[at], names
    first = rows[:-1]
    before, earlier = named[1:-1].copy(), named[:-2].copy()
    before[first] = earlier[first] = 0
    earlier[np.minimum(first + 1, rows[1:] - 1)] = 0

    slots, fits = _class_slots(names), np.zeros(rows[-1] + 1)
    kind, best = np.zeros(rows[-1], np.uint32), np.full(rows[-1], -np.inf)
    for k, of_class in enumerate(classes.T.copy()):
        fits[place + 1] = of_class.take(slots, mode="clip")
        sums = np.cumsum(fits)[:-1]
        fit = sums - np.repeat(sums[first], np.diff(rows))
        kind[fit > best] = k
        best = np.maximum(best, fit)
    kind[first] = CLASSES
    two = scramble(before + scramble(earlier + np.uint64(1)))
    return Tokens(data, (starts, ends, names), rows, leaves, at,
                  (kind * np.uint32(LEAVES), before.astype(np.uint32), two.astype(np.uint32)))


def _decisions(tree: WordTree, tokens: Tokens) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray]]:
    """All predictions of some tokens: which tokens, the first of each, slots per predictor, answers."""
    for at in range(0, len(tokens.leaves), TOKENS_AT_ONCE):
        some = slice(at, min(at + TOKENS_AT_ONCE, len(tokens.leaves)))
        begin = tree.edges[tokens.leaves[some]]
        size = tree.edges[tokens.leaves[some] + 1] - begin
        first = np.cumsum(size) - size
        path = np.repeat(begin - first, size) + np.arange(size.sum())
        node = tree.nodes[path]
        kind, *before = (np.repeat(x[some], size) for x in tokens.contexts)
        mark = node * np.uint32(0x9E3779B9)
        hashed = [((x ^ mark) * np.uint32(0xD6E8FEB9) >> np.uint32(32 - CONTEXT_BITS)) for x in before]
        yield some, first, [x.astype(np.int64) for x in (kind + node, *hashed)], tree.turns[path]


@in_small_batches
def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Per row of `docs` (doc_id, text): the model's and a unigram model's log10 probability.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    and score.  The model learns from all rows where `training` is true and scores every
    row, repeated ones included.  A null or blank text is its end mark alone.
    """
    docs = docs.select("doc_id", "text", training.alias("training"))
    learned = docs.where("training")
    classes = find_classes(learned)
    counted = saved(count_words(docs, classes), "word-counts")
    size, distinct, total, ends = counted.agg(
        F.count("*"), F.count_if(F.col("times") > 0), F.coalesce(F.sum("times"), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("word") == END, F.col("times"))), F.lit(0))).first()
    common = saved(counted.where((F.col("word") != END) & (F.col("times") > 1))
                   .orderBy(F.desc("times"), "word").limit(COMMON_WORDS), "common-words")
    rare = counted.where(F.col("word") != END).join(F.broadcast(common.select("word")), "word", "left_anti")
    spelled = (_score_spellings(rare.select("word", "times"), max(1, math.ceil(size / 500_000)))
               .select("word", (F.col("times") > 0).cast("long").alias("known"), "spelling",
                       F.log10((F.col("times") + 0.1) / (total + 0.1 * (distinct + 1))).alias("base")))

    context = docs.sparkSession.sparkContext
    tree = context.broadcast((_word_tree(common.toArrow(), ends, total, distinct), classes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                yield part, _tokens(*tree.value, data, offsets)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, None]]:
        for _, tokens in read(batches):
            for _, _, slots, answer in _decisions(tree.value[0], tokens):
                yield slots, answer, None

    trained = context.broadcast(
        _train(learned.select("text").coalesce(max(1, math.ceil(total / TOKENS_A_TABLE))), CONTEXT_SLOTS, known))

    def score(tokens: Tokens) -> np.ndarray:
        scores = np.empty(len(tokens.leaves))
        for some, first, slots, answer in _decisions(tree.value[0], tokens):
            scores[some] = np.add.reduceat(trained.value.log_probability(slots, answer), first)
        return scores

    scored = saved(_add_up(docs, spelled, read, score, tree, ends), "text-scores")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _add_up(docs: DataFrame, spelled: DataFrame, read: Callable, score: Callable, tree, ends: int) -> DataFrame:
    """The scores of each text: its tokens in order, and the spelling of its other words by a join.

    Each text gives one row with the sums of its tokens and one per other word.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 40
        for part, tokens in read(batches):
            rows, (starts, stops, found), known = tokens.rows, tokens.words, tokens.common < len(tree.value[0].names)
            of_word = rows - np.arange(len(rows))
            number = next_row + np.arange(part.num_rows)
            next_row += part.num_rows
            no_word = np.column_stack([np.full(len(number), END[0], np.uint8),
                                       number.astype(">i8").view(np.uint8).reshape(-1, 8)])  # matches none
            width = 9 * np.arange(len(number) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), part.column("doc_id"), cut(no_word.ravel(), width[:-1], width[1:]),
                 pa.array(np.zeros(len(number), np.int64)), pa.array(np.diff(rows)),
                 pa.array(row_sums(known, of_word).astype(np.int64) + (ends > 0)),
                 pa.array(row_sums(tree.value[0].base[tokens.common], of_word) + tree.value[0].end_base),
                 pa.array(row_sums(score(tokens), rows) + row_sums(tree.value[0].shares[tokens.common], of_word))], names=names)

            other = np.flatnonzero(~known)
            text = np.repeat(number, np.diff(of_word))[other]
            order = np.lexsort((found[other], text))
            text, other = text[order], other[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (found[other][1:] != found[other][:-1]))[:len(text)])
            times, first = np.diff(np.append(new, len(text))), other[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(text[new]), pa.nulls(len(new), part.column("doc_id").type),
                 cut(tokens.data, starts[first], stops[first]), pa.array(times), pa.nulls(len(new), pa.int64()),
                 pa.nulls(len(new), pa.int64()), *[pa.nulls(len(new), pa.float64())] * 2], names=names)

    names = ["row", "doc_id", "word", "times", "tokens", "known_tokens", "base_sum", "score_sum"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        split, f"row bigint, doc_id {kind}, word binary, times bigint, tokens bigint, known_tokens bigint, "
               "base_sum double, score_sum double")
    total = lambda of_text, of_word: F.sum(F.coalesce(of_text, F.col("times") * F.col(of_word)))
    return parts.join(spelled, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), total("known_tokens", "known").alias("n_known"),
        total("base_sum", "base").alias("base_score"), total("score_sum", "spelling").alias("score")).drop("row")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a tenth of them is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
