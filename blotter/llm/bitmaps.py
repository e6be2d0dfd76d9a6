"""A bitmap of 64-bit keys, small enough to send to every task whatever their number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map; it takes 8 MB.
BITS = 1 << 26


def key_bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """Bits set at each key modulo BITS. At most BITS / 64 rows reach Spark's driver."""
    place = F.pmod(key, F.lit(BITS))
    words = keys.filter(key.isNotNull()).groupBy(F.floor(place / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))).alias("bits")
    ).toArrow()
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for unsigned keys that are surely not in the map."""
    place = keys & np.uint64(BITS - 1)
    return ((bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
