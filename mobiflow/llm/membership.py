"""A small bitmap of many keys, to pass over rows without a partner before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a bitmap, 4 MB however many keys there are; more keys let more other keys pass.
BITS = 1 << 25
_BUCKET_BYTES = 4096


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """The bits set by the last binary digits of a column of longs."""
    # Spark counts the positions of its bitmaps from 1.
    at = F.col(column).bitwiseAND(F.lit(BITS - 1)) + 1
    places = keys.where(F.col(column).isNotNull()).select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("bit"))
    # Moving the positions first keeps tasks from sending a whole bitmap each.
    found = places.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for bucket, bits in found.toLocalIterator():
        start = (bucket - 1) * _BUCKET_BYTES
        bitmap[start : start + _BUCKET_BYTES] = np.frombuffer(bits, np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not among those of the bitmap."""
    at = keys & (BITS - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
