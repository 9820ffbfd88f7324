"""A set of 64-bit names as a table of bits that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each name, and the most bits a table has: 16 MB.
SPARE, LARGEST = 16, 27
BLOCK = 1 << 15  # positions that one bitmap of Spark's aggregate covers


class Marks:
    """Answers, for whole arrays, whether names may be in a set; never wrong about one that is."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.last = bits, np.uint64(8 * len(bits) - 1)

    def __call__(self, names: np.ndarray) -> np.ndarray:
        at = names & self.last
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def marks(names: DataFrame, column: str) -> Marks:
    """Marks of the names in a bigint column.

    The table has 16 bits or more for each name, so about 6 of 100 other names pass by
    chance.  Beyond eight million names it stops growing and more pass; what they cost
    is work that a later exact step throws away.
    """
    count = names.count()
    size = max(BLOCK, min(1 << LARGEST, 1 << (SPARE * count).bit_length()))
    at = F.col(column).bitwiseAND(size - 1)
    blocks = (names.groupBy(F.floor(at / BLOCK).cast("int").alias("block"))
              .agg(F.bitmap_construct_agg((at % BLOCK).cast("int")).alias("bits")).collect())
    bits = np.zeros((size // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks:
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return Marks(bits.ravel())
