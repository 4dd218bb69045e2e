"""A set of 64-bit hashes squeezed into a bit array of fixed size, to rule out most other hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits (8 MB); more distinct hashes let more strangers pass, but never lose a member.
BITS = 26


def bit_set(hashes: DataFrame, column: str) -> np.ndarray:
    """Bit array with one bit set for each value of ``column`` (bigint)."""
    bit = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    words = hashes.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(63)).cast("int")))
        .alias("bits")).toArrow()
    found = np.zeros(1 << (BITS - 6), np.int64)
    found[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return found


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values that are surely not in the set."""
    at = values.view(np.int64) & ((1 << BITS) - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1
