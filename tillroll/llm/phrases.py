"""Mining phrases whose words occur together far more often than apart.

A phrase of up to five words scores by the cut that explains it best: how often it
occurs, against how often its two parts would meet by chance.  The search grows phrases
from their ends, best first:

* A part that occurs f times, at either end, bounds the score of every phrase that has
  it there by 1000 * n / f, n being the words of the language.  So phrases between rare
  words come first, and those with a common word at both ends last.
* Growth goes in waves.  Each wave expands what may score a given bound or more, counts
  it over all texts, and settles every language that then has enough phrases above the
  bound.  The others go on with a lower bound, until nothing is left to expand.
* A phrase can only be frequent if each pair of neighbouring words in it is.

Texts are turned into 64-bit names of their words once; all counting reads those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.marks import Marks, marks
from tillroll.llm.text_blocks import LOWER, byte_sums, cut, scramble, stretch_hashes, text_bytes, words
from tillroll.session import saved
from tillroll.sources.tables import read_table

MOST_WORDS, LEAST_COUNT, PER_LANGUAGE = 5, 100, 2000
#: Bounds of the waves, as multiples of chance.
LIFTS = (4096, 64, 1)
ROW_WORDS = 1 << 8  # short rows, as Spark hands them to Python by number
TEXT_BYTES = 1 << 19  # of text that is split into words at once
#: Names that a task counts at once, and phrases that it hands over at once.
COUNTED, SENT = 1 << 19, 1 << 16

BREAK, GAP = np.zeros(256, bool), np.zeros(256, bool)
BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
GAP[[9, 32]] = True
GAP |= BREAK


def _stretches(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of TEXT_BYTES that end beside a gap, so that no word is cut."""
    start = 0
    while start < len(data):
        end, look = start + TEXT_BYTES, TEXT_BYTES
        while end < len(data):
            gaps = np.flatnonzero(GAP[data[end - look:end]])
            if len(gaps):
                end += int(gaps[-1]) + 1 - look
                break
            end += look
        yield start, min(end, len(data))
        start = end


def _named_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per stretch and language: names of the words with 0 before each piece, and where the words are."""
    data, offsets = text_bytes(batch.column("text"))
    langs = batch.column("lang").to_pylist()
    seeds = {lang: stretch_hashes(byte_sums(np.frombuffer(lang.encode() + b"\n", np.uint8)), np.array([0]),
                                  np.array([len(lang.encode()) + 1])) for lang in set(langs)}
    for a, b in _stretches(data):
        part = LOWER[data[a:b]]
        first = int(np.searchsorted(offsets, a, "right")) - 1
        last = int(np.searchsorted(offsets, b, "left"))
        inner = np.clip(offsets[first:last + 1], a, b) - a
        starts, ends, rows = words(part, inner, GAP)
        new = np.zeros(len(starts) + 1, bool)
        new[np.searchsorted(starts, np.flatnonzero(BREAK[part]))] = True
        new[rows[:-1][offsets[first:last] >= a]] = True  # texts begin here
        plain = stretch_hashes(byte_sums(part), starts, ends)
        of_row = np.repeat(np.arange(first, last), np.diff(rows))
        for lang in dict.fromkeys(langs[first:last]):
            mine = np.flatnonzero(np.array([x == lang for x in langs[first:last]])[of_row - first])
            if len(mine):
                names = scramble(plain[mine] ^ seeds[lang]) | np.uint64(1)
                yield lang, np.insert(names, np.flatnonzero(new[mine]), 0), names, part, starts[mine], ends[mine]


def name_words(docs: DataFrame) -> DataFrame:
    """`docs` (lang, text) as rows of word names: lang, starts, names.

    `names` holds 8 bytes a word, with 0 wherever a piece of text begins; the first
    `starts` of them belong to this row, the rest begin the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, np.ndarray] = {}

        def rows(lang: str, text: np.ndarray, end: int) -> pa.RecordBatch:
            """Rows for the words of `text` before `end`."""
            first = range(0, end, ROW_WORDS)
            names = [text[i:i + ROW_WORDS + MOST_WORDS - 1].tobytes() for i in first]
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(names), pa.string()), "names": pa.array(names, pa.binary()),
                "starts": pa.array([min(ROW_WORDS, end - i) for i in first], pa.int32())})

        for batch in batches:
            for lang, marked, *_ in _named_words(batch):
                text = np.concatenate([waiting.get(lang, marked[:0]), marked])
                end = max(0, len(text) - MOST_WORDS) // ROW_WORDS * ROW_WORDS  # later rows need what follows
                yield rows(lang, text, end)
                waiting[lang] = text[end:]
        for lang, text in waiting.items():
            yield rows(lang, text, len(text))
    return _texts(docs).mapInArrow(run, "lang string, names binary, starts int")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def spell_words(docs: DataFrame, wanted: Marks) -> DataFrame:
    """Which word each wanted name stands for: name, word.  Some others come along."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for _, _, names, part, starts, ends in _named_words(batch):
                at = np.flatnonzero(wanted(names))
                found, first = np.unique(names[at], return_index=True)
                fresh = ~np.isin(found, known, assume_unique=True)
                at, known = at[first[fresh]], np.concatenate([known, found[fresh]])
                yield pa.RecordBatch.from_pydict({"name": pa.array(found[fresh].view(np.int64)),
                                                  "word": cut(part, starts[at], ends[at]).cast(pa.string())})
    return _texts(docs).mapInArrow(run, "name bigint, word string").distinct()


def _counted(texts: DataFrame, columns: str, find: Callable) -> DataFrame:
    """Run `find(names, starts)` over rows of names, many rows of a language at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        words_held: dict[str, int] = {}

        def ready(lang: str) -> Iterator[pa.RecordBatch]:
            for made in find(waiting.pop(lang)):
                size = len(next(iter(made.values())))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * size, pa.string())} | made)

        for batch in batches:
            for lang, starts, names in zip(*(batch.column(c) for c in ("lang", "starts", "names"))):
                text = np.frombuffer(names.as_buffer(), np.uint64)
                lang, ends = lang.as_py(), np.zeros(MOST_WORDS, np.uint64)
                held = waiting.setdefault(lang, [])
                held.append((np.concatenate([text, ends]), starts.as_py()))
                words_held[lang] = words_held.get(lang, 0) + held[-1][1]
                if words_held[lang] >= COUNTED:
                    words_held[lang] = 0
                    yield from ready(lang)
        for lang in list(waiting):
            yield from ready(lang)
    return texts.select("lang", "starts", "names").mapInArrow(run, columns)


def _joined(texts: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of names in one array, and which of them phrases may start at."""
    own = np.concatenate([np.arange(len(x)) < starts for x, starts in texts])
    return np.concatenate([x for x, _ in texts]), own


def _count_words(texts: list) -> Iterator[dict[str, pa.Array]]:
    names, own = _joined(texts)
    found, counts = np.unique(names[own & (names > 0)], return_counts=True)
    yield {"name": pa.array(found.view(np.int64)), "count": pa.array(counts)}


def _isin(names: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(names), bool)
    return table[np.minimum(np.searchsorted(table, names), len(table) - 1)] == names


def _pairs(names: np.ndarray) -> np.ndarray:
    """A name for each pair of neighbours."""
    return scramble(names[:-1] * np.uint64(3) + names[1:])


def count_phrases(texts: DataFrame, frequent: Callable, common: np.ndarray) -> DataFrame:
    """Phrases of two words or more that occur LEAST_COUNT times: lang, words, count.

    Left out are words that are not `frequent`, and phrases with `common` words at both ends.
    """
    def pairs(rows: list) -> Iterator[dict[str, pa.Array]]:
        names, own = _joined(rows)
        usable, often = frequent(names) & (names > 0), _isin(names, common)
        good = own[:-1] & usable[:-1] & usable[1:] & ~(often[:-1] & often[1:])
        found, counts = np.unique(_pairs(names)[good], return_counts=True)
        yield {"pair": pa.array(found.view(np.int64)), "count": pa.array(counts)}

    together = saved(_counted(texts, "lang string, pair bigint, count bigint", pairs)
                     .groupBy("pair").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT), "pairs")
    joined = marks(together, "pair")

    def phrases(rows: list) -> Iterator[dict[str, pa.Array]]:
        names, own = _joined(rows)
        often, pair = _isin(names, common), _pairs(names)
        usable = frequent(names) & (names > 0)
        linked = usable[:-1] & usable[1:] & (joined(pair) | often[:-1] & often[1:])
        alive, whole = np.flatnonzero(linked & own[:-1]), names
        for size in range(2, MOST_WORDS + 1):
            whole = scramble(whole[:-1] * np.uint64(3) + names[size - 1:])
            some = alive[~(often[alive] & often[alive + size - 1])]
            _, first, counts = np.unique(whole[some], return_index=True, return_counts=True)
            for at in range(0, len(first), SENT):
                starts = some[first[at:at + SENT]]
                of_phrase = names[starts[:, None] + np.arange(size)].ravel().view(np.int64)
                ends = pa.array(np.arange(len(starts) + 1) * size, pa.int32())
                yield {"words": pa.ListArray.from_arrays(ends, of_phrase),
                       "count": pa.array(counts[at:at + SENT])}
            alive = alive[linked[np.minimum(alive + size - 1, len(linked) - 1)]]

    return saved(_counted(texts, "lang string, words array<bigint>, count bigint", phrases)
                 .groupBy("lang", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT), "phrases")


def score_phrases(phrases: DataFrame, single: DataFrame, sizes: DataFrame) -> DataFrame:
    """Phrases whose parts are all counted, with their score, without those inside an equally frequent longer one.

    `single` (words, count) has the counts of single words and `sizes` (lang, n) those of
    languages.  Adds n, score, cut (words before it), l and r.
    """
    known = phrases.select("words", "count").unionByName(single)
    size = F.size("words")
    cuts = phrases.select("lang", "words", F.col("count").alias("a"),
                          F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    left = known.select(F.col("words").alias("first"), F.col("count").alias("l"))
    right = known.select(F.col("words").alias("rest"), F.col("count").alias("r"))
    score = F.expr("cast(1000 * cast(a as decimal(18,0)) * cast(n as decimal(16,0)) as decimal(38,0))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (cuts.withColumn("first", F.slice("words", F.lit(1), F.col("cut")))
              .withColumn("rest", F.slice("words", F.col("cut") + 1, size - F.col("cut")))
              .join(left, "first").join(right, "rest").join(F.broadcast(sizes), "lang")
              .groupBy("lang", "words", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"), F.count("*").alias("cuts"))
              .where(F.col("cuts") == size - 1).select("lang", "words", "a", "n", "worst.*"))
    shorter = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1),
                         F.slice("words", F.lit(2), size - 1))).alias("words"), "count")
    longer = shorter.groupBy("words").agg(F.max("count").alias("in_longer"))
    return scored.join(longer, "words", "left").where("in_longer is null or in_longer < a").drop("in_longer")


def mine_phrases(docs: DataFrame, most: int = PER_LANGUAGE) -> DataFrame:
    """The `most` best phrases of each language of `docs` (lang, text), best first.

    Columns: lang, rank from 1, phrase, a (its count), l and r (those of its parts), n
    (words of the language), score, cut.  Words are runs without spaces, tabs and the
    marks . , ; : ! ?, in small letters; phrases do not cross marks or lines.  Equal
    scores go by count, then by phrase.  A missing language is 'und'; null and empty
    texts hold no words; repeated rows count each time.  No texts give no rows.
    """
    texts = saved(name_words(docs), "word-names")
    counts = saved(_counted(texts, "lang string, name bigint, count bigint", _count_words)
                   .groupBy("lang", "name").agg(F.sum("count").alias("count")), "word-counts")
    sizes = saved(counts.groupBy("lang").agg(F.sum("count").alias("n")), "language-sizes")
    usable = counts.where(F.col("count") >= LEAST_COUNT)
    frequent = marks(usable, "name")
    single = usable.select(F.array("name").alias("words"), "count")

    best, left = [], [r.lang for r in sizes.collect()]
    for lift in LIFTS:
        if not left:
            break
        mine = F.col("lang").isin(left)
        # at most `lift` words of a language are this common
        common = (usable.where(mine).join(F.broadcast(sizes), "lang").where(F.col("count") * lift > F.col("n"))
                  .select("name").toPandas()["name"].to_numpy(np.int64).view(np.uint64))
        phrases = count_phrases(texts.where(mine), frequent, np.sort(common))
        scored = saved(score_phrases(phrases, single, sizes).where(F.col("score") >= (1000 * lift if lift > 1 else 0)),
                       "scored-phrases")
        found = {r.lang: r["count"] for r in scored.groupBy("lang").count().collect()}
        settled = [x for x in left if found.get(x, 0) >= most or lift == LIFTS[-1]]
        best.append(scored.where(F.col("lang").isin(settled)))
        left = [x for x in left if x not in settled]
    if not best:
        return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a bigint, l bigint, "
                                                     "r bigint, n bigint, score bigint, cut int")
    found = best[0]
    for more in best[1:]:
        found = found.unionByName(more)
    return _ranked(found, docs, most)


def _ranked(found: DataFrame, docs: DataFrame, most: int) -> DataFrame:
    """The first `most` phrases of each language, spelled out."""
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = saved(found.withColumn("place", F.rank().over(place)).where(F.col("place") <= most), "best-phrases")
    one = near.select("*", F.posexplode("words").alias("at", "name"))
    spelled = spell_words(docs, marks(one.select("name").distinct(), "name"))
    values = ["lang", "words", "a", "n", "score", "cut", "l", "r"]
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    phrases = one.join(spelled, "name").groupBy(*values).agg(text.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
