"""Find order numbers with conflicting versions, which the report could list more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.functions.predicates import any_of
from gapsight.operators.skew import salted_join
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import ITEM_KEY
from gapsight.schemas import ORDER_COLUMNS
from gapsight.sources.tables import load_table

_COMPARED_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "order_no")
_MATCH_KEYS = (*ITEM_KEY, "created_date")

# True if a column has two distinct values, or both a value and a null. Unlike a distinct count,
# this uses constant memory.
_HAS_CONFLICT_SQL = (
    "coalesce(min({0}) < max({0}) OR count({0}) < count(*) AND count({0}) > 0, false)"
)


def find_conflicting_versions(service_orders: DataFrame) -> DataFrame:
    """Return one row per order number with multiple versions, listing the columns that differ."""
    # Most orders have one row. Counting first keeps them out of the two wide aggregations.
    duplicate_keys = (
        service_orders.groupBy("order_no").count().filter(F.col("count") > 1)
    )
    candidates = salted_join(
        service_orders, duplicate_keys.select("order_no"), ["order_no"], "left_semi"
    )
    versions = candidates.groupBy(*ORDER_COLUMNS).count()
    orders = versions.groupBy("order_no").agg(
        F.count("*").alias("version_count"),
        F.sum("count").alias("row_count"),
        *(
            F.expr(_HAS_CONFLICT_SQL.format(name)).alias(name)
            for name in _COMPARED_COLUMNS
        ),
    )
    differing_columns = (F.when(F.col(name), name) for name in _COMPARED_COLUMNS)
    return orders.filter(F.col("version_count") > 1).select(
        "order_no",
        "version_count",
        "row_count",
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
        any_of(map(F.col, _MATCH_KEYS)).alias("affects_matching"),
    )


def order_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order numbers with conflicting rows, flagging conflicts in the contract join keys."""
    return find_conflicting_versions(load_table(spark, data_dir, "service_orders"))


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ORDER_COLUMNS
)

CONFLICTS_SQL = f"""
SELECT order_no, count(DISTINCT ({terms.ORDER_COLUMN_LIST})) AS version_count,
       count(*) AS row_count, concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns,
       count(DISTINCT (customer_id, order_item_suffix, created_date)) > 1 AS affects_matching
FROM service_orders WHERE order_no IS NOT NULL
GROUP BY order_no HAVING version_count > 1
"""
