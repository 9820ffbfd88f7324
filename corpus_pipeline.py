"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with the
same columns; the last returns the token ids of every piece of every document and where
the piece lies among the packed sequences.  Between stages the table is written and read
again, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import packing, quality_rules, repeated_passages, shingle_join, source_mix
from tillroll.session import recorded_tables, remove_tables, saved, use_small_batches
from tillroll.sources.tables import read_table


_leftovers: list[str] = []


def _stage(make: Callable) -> Callable:
    """A stage that first removes what the one before it saved on its way, as `docs` is written by now."""
    @wraps(make)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _leftovers, still_read=docs)
        use_small_batches(spark)  # for the stage's last job too, which runs when its table is written
        with recorded_tables() as paths:
            made = make(spark, docs, sf_dir)
        _leftovers[:] = paths
        return made
    return run_stage


@_stage
def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return shingle_join.keep_one_of_each(docs)


@_stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere in the corpus."""
    return repeated_passages.remove_repeats(docs)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return source_mix.repeat_by_mix(docs)


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, and the pieces' places in sequences of 4,096 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
