"""Embed small collections of rows as literals in a query plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Build an array literal with one struct of type ``schema`` per row."""
    return F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(schema)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a DataFrame from ``rows`` that, unlike ``createDataFrame``, needs no Python workers."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_rows(rows, schema)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return literal_table(spark, [], schema).limit(0)
