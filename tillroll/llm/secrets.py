"""Finding secrets in texts: by how they are written, and by how random they look.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Beside them, every long run of code characters is tested for randomness in the
encoding it seems to have:

* chi-squared: are more symbols of the alphabet in even use than words or plain numbers need?
* runs: do letters, capitals and digits change as often as by chance, not word by word?
* serial correlation: are neighbours unrelated, unlike those of counted-up sequences?

A string has to pass all three.  How sure that must be is set by the whole collection:
among strings of one encoding and length, false finds stay below a fixed share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import saved
from tillroll.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Longer runs are tested in stretches of 4,096 characters, each a find of its own.
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}",
            "random": "[A-Za-z0-9+/_-]{20,4096}"}
KINDS = list(PATTERNS)
#: Encodings: what their strings look like, the size of the alphabet, and how many symbols
#: and which rate of changes between kinds of characters are not random.
ENCODINGS = {"hex": ("^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", 16, 10, 0.2),
             "base32": ("^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", 32, 16, 0.12),
             "base64": ("^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", 64, 24, 0.3)}
CORRELATED = 0.7
FALSE_SHARE = 0.01
CHUNK = 256


def _running_sums(values: Column) -> Column:
    """Sums of an array up to each place, in chunks, as every step copies the sums so far."""
    def sums(some: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(some, start, lambda found, x: F.array_append(found, F.element_at(found, -1) + x))
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int")),
                         lambda i: sums(F.slice(values, i * CHUNK + 1, F.lit(CHUNK))))
    before = sums(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
    return F.flatten(F.zip_with(chunks, F.slice(before, F.lit(1), F.size(chunks)), lambda chunk, base: F.transform(
        F.slice(chunk, F.lit(2), F.size(chunk) - 1), lambda x: x + base)))


def find_written(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) to doc_id and, per pattern, its matches: start, end and found."""
    matches = (F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items())
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", *matches)
    between = lambda k: F.when(F.size(k) > 0, F.transform(F.split("text", PATTERNS[k]), lambda x: F.length(x)))
    found = found.select("doc_id", *KINDS, *(between(k).alias(f"{k}_between") for k in KINDS))
    steps = lambda k: F.zip_with(F.slice(f"{k}_between", F.lit(1), F.size(k)), k,
                                 lambda gap, match: gap + F.length(match))
    sums = (F.when(F.size(k) > 0, _running_sums(steps(k))).alias(f"{k}_ends") for k in KINDS)
    ends = found.select("doc_id", *KINDS, *sums)
    spans = lambda k: F.when(F.size(k) > 0, F.zip_with(k, f"{k}_ends", lambda match, end: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("found"))))
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint, found: string>>)")
    return ends.select("doc_id", *(F.coalesce(spans(k), none).alias(k) for k in KINDS))


def randomness(text: Column, size: int, few: int, changes: float) -> Column:
    """By how many standard deviations a string differs from what isn't random, in the test where it does least.

    `size` symbols are in the alphabet.  Not random are strings that use `few` of them,
    that change between capitals, small letters, digits and signs at a rate of `changes`,
    or whose neighbours correlate by CORRELATED.
    """
    n = F.length(text).cast("double")
    symbols = F.split(text, "")
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0)))
    uneven = size * squares / n - n
    usual = size * (1 + (n - 1) / few) - n
    uniformity = (usual - uneven) / (2 * size / n * F.sqrt(n * (n - 1) / 2 / few * (1 - 1 / few)))
    changed = F.regexp_count(text, F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+")) - 1
    runs = (changed - (n - 1) * changes) / F.sqrt((n - 1) * changes * (1 - changes))
    codes = F.transform(symbols, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x * x) / n - mean * mean
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)),
                       lambda x, y: x * y)
    products = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) / (n - 1)
    related = F.least(F.abs(products - mean * mean) / F.greatest(spread, F.lit(1e-9)), F.lit(0.999))
    serial = (F.atanh(F.lit(CORRELATED)) - F.atanh(related)) * F.sqrt(n - 3)
    return F.least(uniformity, runs, serial)


def test_strings(found: DataFrame) -> DataFrame:
    """`random` of `found` as start, end, group (encoding and length) and `sure`: tenths of -log10 of the chance."""
    def tested(match: Column) -> Column:
        text, name, score = match["found"], F.lit(None).cast("string"), F.lit(None).cast("double")
        for encoding, (pattern, *limits) in reversed(ENCODINGS.items()):
            fits = text.rlike(pattern)
            name = F.when(fits, F.lit(encoding)).otherwise(name)
            score = F.when(fits, randomness(text, *limits)).otherwise(score)
        away = F.greatest(score, F.lit(0.0))
        chance = (0.416 * away * away + 0.717 * away + 0.693) / 2.3026  # the normal distribution's tail
        return F.struct(match["start"].alias("start"), match["end"].alias("end"),
                        F.concat_ws(":", name, F.floor(F.log2(F.length(text)))).alias("group"),
                        F.when(name.isNotNull(), F.floor(10 * chance).cast("int")).alias("sure"))
    return found.withColumn("random", F.filter(F.transform("random", tested), lambda x: x["sure"].isNotNull()))


def bars(tested: DataFrame) -> dict[str, int]:
    """For each group the least `sure` at which no more than FALSE_SHARE of the finds are false (Benjamini-Hochberg)."""
    counts = tested.select(F.explode("random").alias("x")).groupBy("x.group", "x.sure").agg(F.count("*").alias("n"))
    group = Window.partitionBy("group")
    above = F.sum("n").over(group.orderBy(F.desc("sure"))) / F.sum("n").over(group)
    chance = F.pow(F.lit(10.0), -F.col("sure") / 10)
    passing = counts.withColumn("above", above).where(chance <= FALSE_SHARE * F.col("above"))
    return {r.group: r.bar for r in passing.groupBy("group").agg(F.min("sure").alias("bar")).collect()}


def _span(kind: int) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) to doc_id and secrets, an array of start, kind, end in order of start.

    `kind` counts KINDS from 0: assigned values of six characters or more, access keys,
    hexadecimal strings of 24 or more, and random strings of 20 or more.  Places count
    characters; the end is the first one after.  Finds of different kinds may overlap.
    Null and empty texts hold none, repeated rows stay, no rows give none.
    """
    found = find_written(docs.select("doc_id", "text"))
    value = lambda x: F.length(F.regexp_extract(x["found"], ASSIGNED, 1))
    found = found.withColumn("assign", F.filter("assign", lambda x: value(x) >= 6))
    tested = saved(test_strings(found), "tested-strings")
    bar = F.create_map(*(F.lit(x) for pair in {"": 0, **bars(tested)}.items() for x in pair))  # some 50 groups
    sure = tested.withColumn("random", F.filter("random", lambda x: x["sure"] >= F.try_element_at(bar, x["group"])))
    spans = (F.transform(k, _span(i)) for i, k in enumerate(KINDS))
    return sure.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they are."""
    secrets = find_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    count = lambda k: F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
    written = F.filter("secrets", lambda x: x["kind"] < KINDS.index("random"))
    return secrets.select("doc_id", *map(count, KINDS[:3]), F.sha2(text(written), 256).alias("base_sha256"),
                          text(F.col("secrets")).alias("spans"))
