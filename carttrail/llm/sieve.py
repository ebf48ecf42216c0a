"""A bitmap of fixed size that tells which codes may belong to a set.

Tasks ask it before they send rows, so that most rows that can't matter never
travel.  It never denies a member.  Its size is the same for every table: the
fuller it gets, the more rows pass, and the exact join or count behind it does
more of the work.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 27    # 16 MB, unless a caller asks for more
CHUNK_BITS = 15  # slots that one row of Spark's bitmap functions holds


def slots(codes: np.ndarray, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """The slot of each unsigned 64-bit code."""
    return (codes >> np.uint64(64 - slot_bits)).astype(np.int64)


def slot_of(code: str, slot_bits: int = SLOT_BITS) -> Column:
    """The slot of a column of codes, kept as signed longs."""
    return F.shiftrightunsigned(code, 64 - slot_bits)


class Sieve:
    """Holds the slots of a table; ``passes`` tells which codes fall into one of them."""

    def __init__(self, slots_table: DataFrame, slot_bits: int = SLOT_BITS):
        """``slots_table`` has one column ``slot``; repeated slots are fine."""
        self._slot_bits = slot_bits
        chunk = F.shiftright("slot", CHUNK_BITS)
        rows = (slots_table.select(chunk.alias("chunk"), F.col("slot").bitwiseAND((1 << CHUNK_BITS) - 1).alias("bit"))
                .repartition("chunk").groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
        bits = np.zeros((1 << (slot_bits - CHUNK_BITS), (1 << CHUNK_BITS) // 8), np.uint8)
        for row in rows:
            bits[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
        packed = zlib.compress(bits.tobytes(), 1)  # a bitmap of a small table is nearly empty
        self._bits = slots_table.sparkSession.sparkContext.broadcast([packed, None])

    def passes(self, codes: np.ndarray) -> np.ndarray:
        held = self._bits.value  # a worker process keeps it from task to task, so it is unpacked once
        if held[1] is None:
            held[:] = None, np.frombuffer(zlib.decompress(held[0]), np.uint8)
        place = slots(codes, self._slot_bits)
        return (held[1][place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def admits(self, code: str) -> Column:
        """Whether each row's code, a long, passes."""

        @F.arrow_udf("boolean")
        def test(codes: pa.Array) -> pa.Array:
            return pa.array(self.passes(np.array(codes).view(np.uint64)))

        return test(code)
