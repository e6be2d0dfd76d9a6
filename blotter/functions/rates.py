"""Exact percentages.

A rate computed as ``round(avg(flag) * 100, 2)`` in floating point can round
the wrong way (23 of 160 gives 14.37 instead of 14.38), and a decimal division
rounds twice once groups exceed about ten thousand rows. Here the rounding is
done in integer arithmetic: round-half-up of ``100 * hits / n`` to two places is
``floor((20000 * hits + n) / (2 * n)) / 100``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(5,2)"


def percent_half_up(hits: Column, total: Column) -> Column:
    """``100 * hits / total`` rounded half up to 2 places as ``decimal(5,2)``;
    null when ``total`` is 0 or null."""
    hits = hits.cast("long")
    total = total.cast("long")
    hundredths = F.call_function("div", F.lit(20000) * hits + total, F.lit(2) * F.nullif(total, F.lit(0)))
    return F.when(total > 0, (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(PERCENT_TYPE))


def share(part: Column, total: Column) -> Column:
    """``part / total`` as a double, null when ``total`` is 0."""
    return F.when(total != 0, part.cast("double") / total.cast("double"))
