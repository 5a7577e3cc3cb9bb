"""Sets of 64-bit hashes as bitmaps of one fixed size, small enough to send to every task.

A bitmap answers "maybe" for a few hashes that are not in the set and never
misses one that is, so it only serves to skip work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** BITS bits are 16 MB. A larger bitmap lets fewer other hashes through.
BITS = 27


def empty_bitmap() -> np.ndarray:
    return np.zeros((1 << BITS) // 8, np.uint8)


def mark_hashes(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of all values of the bigint ``column``; its size does not depend on how many there are."""
    cell = F.shiftrightunsigned(column, 64 - BITS) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).toArrow()
    bitmap = empty_bitmap()
    for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        bitmap[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``hashes`` may be in the set."""
    cell = hashes >> np.uint64(64 - BITS)
    return (bitmap[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
