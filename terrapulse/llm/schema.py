"""Schemas of results that add columns to their input's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def extended(df: DataFrame, added: str) -> T.StructType:
    """The schema of df and the columns in added, given as DDL."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(added).fields])
