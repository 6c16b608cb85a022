"""Order-independent means and the two-decimal rounding used for output.

A mean is computed from an exact decimal sum, so it does not depend on how
Spark partitions or orders the rows. Rounding is 100x rounded half to even
in double arithmetic, then divided by 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for summing reading values: six decimals, magnitudes below 1e22.
EXACT = "decimal(28,6)"


def exact_sum(c: Column) -> Column:
    """Exact decimal sum of a double column rounded to six decimals."""
    return F.sum(c.cast(EXACT))


def mean_from_sum(total: Column, count: Column) -> Column:
    """Nearest double of an exact sum, divided by the count in double."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def exact_mean(c: Column) -> Column:
    """Mean of a column that is independent of row order and partitioning."""
    return mean_from_sum(exact_sum(c), F.count(c))


def round2(c: Column) -> Column:
    """Round to two decimals: rint(100 x) / 100, halves to even."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to one decimal, halves to even on the exact fraction.

    Works on integers so that a true half is told apart from a value just
    above or below it.
    """
    scaled = part.cast("long") * F.lit(1000)
    whole = whole.cast("long")
    rest = scaled % whole
    q = ((scaled - rest) / whole).cast("long")
    twice_rest = rest * F.lit(2)
    tenths = (
        F.when(twice_rest > whole, q + 1)
        .when((twice_rest == whole) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )
    return F.when(whole > 0, tenths.cast("double") / F.lit(10.0))
