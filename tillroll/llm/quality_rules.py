"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits one source empties another.  Here every (language,
source) group gets its own upper fences, read from KLL quantile sketches of the
group's documents: sketches are partial before the shuffle and merge, so a source
that holds a third of the corpus costs no more per task than a small one.  They also
merge into sketches of each language and of the corpus, which hold a group's fences
down where much of the group is junk.  The fences, one row per group, are then joined
to the documents.

Everything is built-in column functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import saved
from tillroll.sources.tables import read_table

SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
WORD_CHARACTER = "[^ \\t\\n\\x0B\\f\\r]"
SYMBOLS = "[#*$%&|<>]"

#: Measure -> the smallest distance kept between a group's upper quartile and its
#: fence, so that a group in which nearly all documents measure 0 does not reject
#: the first one that measures a little more.
MEASURES = {"symbol_share": 0.05, "repeat_share": 0.3, "dup_line_share": 0.5, "capital_share": 0.15,
            "mark_share": 0.15}

#: Groups with fewer documents say too little about themselves and take the wider fences.
FEW_DOCUMENTS = 20

#: Bits for a window's position beside its hash in one sortable 64-bit number.
POSITION_BITS = 28


def _once(value: Column, f) -> Column:
    """`f(value)`, with `value` evaluated once however often `f` uses it."""
    return F.transform(F.array(value), f)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the array.

    Windows are hashed, packed with their position and sorted as plain numbers, so
    equal windows are neighbours; neighbours with equal hashes are compared word by
    word.  That is n log n for any text, however repetitive.
    """
    size = 1 << POSITION_BITS
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    packed = lambda found: F.sort_array(F.transform(
        found, lambda x, i: F.shiftleft(x, POSITION_BITS).bitwiseOR(i)))
    position = lambda x: x.bitwiseAND(size - 1).cast("int")

    def repeats(found: Column) -> Column:
        """Starts of windows equal to a neighbour, ascending."""
        pairs = F.filter(F.transform(F.filter(F.sequence(F.lit(0), F.size(found) - 2),
                                              lambda i: found[i].bitwiseXOR(found[i + 1]).between(0, size - 1)),
                                     lambda i: F.array(position(found[i]), position(found[i + 1]))),
                         lambda p: (words[p[0]] == words[p[1]]) & (words[p[0] + 1] == words[p[1] + 1])
                         & (words[p[0] + 2] == words[p[1] + 2]))
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def covered(starts: Column) -> Column:
        """A window adds three words, or fewer where the one before reaches into it."""
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")),
                           lambda s, x: F.struct((s["n"] + F.least(F.lit(3), x - s["at"])).alias("n"), x.alias("at")),
                           lambda s: s["n"])

    return F.when(F.size(words) < 4, 0).otherwise(_once(hashes, lambda found: (
        F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
        .otherwise(_once(packed(found), lambda ordered: covered(repeats(ordered)))))))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a column `measures`: counts per text, as a struct of longs.

    `n_words`, `word_chars` (code points in words), `n_symbols` (characters of
    `#*$%&|<>`), `n_dup_lines` (lines with a word that equal an earlier line),
    `n_repeat_words` (words in three-word windows found twice or more), `n_lines`
    (lines with a word), `n_capitals` and `n_marks` (exclamation marks).  A null or
    blank text has 0 everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(*(value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(body, F.lit("[A-Z]")),
            "n_marks": F.octet_length(body) - F.octet_length(F.replace(body, F.lit("!"), F.lit(""))),
        }.items()))

    words = F.array_remove(F.split(body, SPACE_RUN), "")  # one may stand at either end
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    split = F.transform(F.array(F.struct(words.alias("w"), lines.alias("l"))), lambda x: counts(x["w"], x["l"]))
    return docs.withColumn("measures", F.explode(split))


def _fences(sketches: DataFrame, keys: list[str], spread: float) -> DataFrame:
    """The upper fences of each group, as `keys` and a struct `_fences`.

    `sketches` holds `keys`, widest first, `_documents` and a sketch per measure.  A
    group's fence is its upper quartile plus `spread` times the distance between its
    quartiles, at least the distance in `MEASURES`.  It is at most the fence of the next
    wider group, moved up by as much as the group's lower quartile lies above the wider
    one: junk in up to three quarters of a group cannot lift it, while a group whose
    texts all measure more keeps its own level.
    """
    found = None
    for level in range(1, len(keys) + 1):
        named = keys[:level]
        quartile = lambda name, rank: F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(name), F.lit(rank))
        own = sketches.groupBy(*named).agg(F.sum("_documents").alias("_documents"), *(
            F.struct(quartile(m, 0.25).alias("lower"), quartile(m, 0.75).alias("upper")).alias(m) for m in MEASURES))
        fence = {m: F.col(m)["upper"] + F.greatest(F.lit(least), spread * (F.col(m)["upper"] - F.col(m)["lower"]))
                 for m, least in MEASURES.items()}
        if found is not None:
            wider = found.select(*(F.col(k).alias(f"_wider{k}") for k in named[:-1]), F.col("_fences").alias("_above"),
                                 F.col("_lower").alias("_lower_above"))
            own = own.join(wider, [F.col(k).eqNullSafe(F.col(f"_wider{k}")) for k in named[:-1]])
            for m in MEASURES:
                above, lift = F.col("_above")[m], F.col(m)["lower"] - F.col("_lower_above")[m]
                fence[m] = F.when(F.col("_documents") < FEW_DOCUMENTS, above).otherwise(
                    F.least(fence[m], above + F.greatest(F.lit(0.0), lift)))
        found = own.select(*named, F.struct(*(x.alias(m) for m, x in fence.items())).alias("_fences"),
                           F.struct(*(F.col(m)["lower"].alias(m) for m in MEASURES)).alias("_lower"))
    return found.drop("_lower")


def judge(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source"),
          spread: float = 3.0, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """`measured`, a table with the column `measures`, with `base_failed` and `kept`.

    `base_failed` is the fixed floor: fewer than `min_words` words, or more than
    `max_repeat_percent` of them in repeated windows.  Documents above the floor are
    held against their group's fences (see `_fences`); each column of `groups` divides
    the groups of those before it.  Null groups are groups of their own.  Every row returns once, repeated rows included; columns
    named `base_failed` or `kept` are replaced.

    The table is read twice, so save it first if its measures are costly.
    """
    measured = measured.drop("base_failed", "kept")
    m = F.col("measures")
    share = lambda part, whole: F.coalesce(F.try_divide(m[part].cast("double"), m[whole].cast("double")), F.lit(0.0))
    shares = {"symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
              "dup_line_share": share("n_dup_lines", "n_lines"), "capital_share": share("n_capitals", "word_chars"),
              "mark_share": share("n_marks", "word_chars")}
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])

    keys = ["_corpus", *(f"_group_{i}" for i in range(len(groups)))]
    sketches = (measured.where(~failed)
                .groupBy(F.lit(0).alias("_corpus"), *(F.col(g).alias(k) for g, k in zip(groups, keys[1:])))
                .agg(F.count("*").alias("_documents"),
                     *(F.kll_sketch_agg_double(value).alias(name) for name, value in shares.items())))
    fences = _fences(saved(sketches, "measure-sketches"), keys, spread)
    kept = ~F.col("base_failed")
    for name, value in shares.items():
        kept = kept & F.coalesce(value <= F.col("_fences")[name], F.lit(True))
    same_group = [F.col(g).eqNullSafe(F.col(f"_group_{i}")) for i, g in enumerate(groups)]
    return (measured.join(fences, same_group, "left").withColumn("base_failed", failed).withColumn("kept", kept)
            .select(*measured.columns, "base_failed", "kept"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document: which ones the rules keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge(saved(measure_text(docs).drop("text"), "text-measures"))
    return judged.select("doc_id", *(F.col("measures")[c].alias(c) for c in counts), "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, with their columns unchanged."""
    rows = docs.select("text", "lang", "source", F.struct("*").alias("row"))  # whatever their columns are called
    return judge(saved(measure_text(rows).drop("text"), "text-measures")).where("kept").select("row.*")
