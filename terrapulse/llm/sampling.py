"""Bounded samples of rows on which a model is fitted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def about(n: int, of: Column | int, *key: str) -> Column:
    """Whether a row is among about n of so many rows; which ones depends on key alone."""
    share = F.pmod(F.xxhash64(*key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return share * of < n
