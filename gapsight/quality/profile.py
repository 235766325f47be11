"""Profile columns to detect nulls, placeholder values and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from gapsight.functions.literals import literal_table
from gapsight.schemas import DATE, INT, TABLES, TEXT, schema_of
from gapsight.sources.tables import REPORT_TABLES, load_table

# Each value is stored in the field for its type, with the others null, to preserve its sort order.
_VALUE_FIELD_TYPES = {"number": "bigint", "day": "date", "text": "string"}

_COLUMN_METADATA_SCHEMA = schema_of(column_no=INT, table_name=TEXT, column_name=TEXT)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, distinct count, min, max and mode for each table and column.

    Each table is scanned once for all its columns. Ties for the mode go to the lowest value.
    Columns other than integers and dates are compared as strings.
    """
    qualified_names, unpivoted_dfs = [], []
    for name, df in tables.items():
        unpivoted_dfs.append(_unpivot_table(df, first_column_no=len(qualified_names)))
        qualified_names += [(name, column) for column in df.columns]
    counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("column_no", *_VALUE_FIELD_TYPES)
        .count()
    )

    is_not_null = F.isnotnull("number") | F.isnotnull("day") | F.isnotnull("text")
    value = F.when(is_not_null, F.struct(*_VALUE_FIELD_TYPES))
    mode_sort_key = F.when(
        is_not_null, F.struct((-F.col("count")).alias("rarity"), *_VALUE_FIELD_TYPES)
    )
    summary = counts.groupBy("column_no").agg(
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
        F.count_if(is_not_null).alias("distinct_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.min(mode_sort_key).alias("top"),
    )

    metadata_rows = [
        (column_no, *name) for column_no, name in enumerate(qualified_names)
    ]
    column_metadata = literal_table(
        counts.sparkSession, metadata_rows, _COLUMN_METADATA_SCHEMA
    )
    return column_metadata.join(summary, "column_no", "left").select(
        "table_name",
        "column_name",
        F.zeroifnull("null_count").alias("null_count"),
        F.zeroifnull("distinct_count").alias("distinct_count"),
        _cast_to_string("lowest").alias("min_value"),
        _cast_to_string("highest").alias("max_value"),
        _cast_to_string("top").alias("top_value"),
        F.zeroifnull(-F.col("top.rarity")).alias("top_count"),
    )


def _unpivot_table(df: DataFrame, first_column_no: int) -> DataFrame:
    """Unpivot ``df`` to one row per cell, with its column number and typed value fields."""
    structs = []
    for column_no, field in enumerate(df.schema, start=first_column_no):
        value_fields = dict.fromkeys(_VALUE_FIELD_TYPES, F.lit(None)) | {
            _get_value_field(field.dataType): F.col(field.name)
        }
        typed_cols = (
            value.cast(_VALUE_FIELD_TYPES[name]).alias(name)
            for name, value in value_fields.items()
        )
        structs.append(F.struct(F.lit(column_no).alias("column_no"), *typed_cols))
    return df.select(F.inline(F.array(*structs)))


def _get_value_field(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "number"
    return "day" if data_type == DATE else "text"


def _cast_to_string(struct_col: str) -> Column:
    return F.coalesce(
        *(F.col(f"{struct_col}.{field}").cast("string") for field in _VALUE_FIELD_TYPES)
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the report's three input tables except ``loaded_at``."""
    tables = {
        name: load_table(spark, data_dir, name).drop("loaded_at")
        for name in REPORT_TABLES
    }
    return profile_tables(tables)


_COLUMN_PROFILE_SQL = """
SELECT '{table}' AS table_name, '{column}' AS column_name,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
       (first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL))::VARCHAR AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY v)
"""

PROFILE_SQL = "UNION ALL".join(
    _COLUMN_PROFILE_SQL.format(table=table, column=column)
    for table in REPORT_TABLES
    for column in TABLES[table].names
    if column != "loaded_at"
)
