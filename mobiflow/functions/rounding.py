"""Rounding of report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_down(c, decimals: int = 3) -> Column:
    """Round to ``decimals`` places, to nearest with halves toward zero.

    sign(x) * ceil(|x| * 10^d - 0.5) / 10^d in double arithmetic, so 0.0625
    gives 0.062 and -0.0625 gives -0.062.  Spark's ``round`` (half up) and
    ``bround`` (half even) do not do this.  ``ceil`` returns a long, so NaN,
    infinities and values too large for a long pass through unchanged.
    """
    x = F.col(c) if isinstance(c, str) else c
    scale = float(10**decimals)
    rounded = F.signum(x) * F.ceil(F.abs(x) * F.lit(scale) - F.lit(0.5)) / F.lit(scale)
    return F.when(F.isnan(x) | (F.abs(x) * F.lit(scale) >= F.lit(9.0e15)), x).otherwise(rounded)
