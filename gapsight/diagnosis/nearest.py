"""Distance in days from each gap to its item's nearest coverage periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.operators.nearest import with_nearest_intervals
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_coverage_periods, rename_to_order_keys
from gapsight.plans.orders import ITEM_KEY, ORDER_KEY
from gapsight.plans.verdicts import classify_orders
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize


def find_nearest_contracts(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per gap with the nearest preceding and following coverage periods."""
    classified_orders = classify_orders(service_orders, product_contracts, keyword)
    gaps = materialize(classified_orders.filter("is_gap").select(*ORDER_KEY))
    periods = rename_to_order_keys(get_coverage_periods(product_contracts))
    return with_nearest_intervals(
        gaps, periods, ITEM_KEY, "created_date", "contract_id"
    ).select(
        *ORDER_KEY,
        F.col("previous.value").alias("previous_contract_id"),
        F.datediff("created_date", "previous.day").alias("days_since_end"),
        F.col("next.value").alias("next_contract_id"),
        F.datediff("next.day", "created_date").alias("days_until_start"),
    )


def gap_nearest_contracts(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """For each gap, return the item's nearest contracts before and after the order."""
    return find_nearest_contracts(*load_orders_and_contracts(spark, data_dir), keyword)


NEAREST_CONTRACTS_SQL = f"""
SELECT {terms.ORDER_KEY_LIST},
       earlier[2] AS previous_contract_id, earlier[1]::INT AS days_since_end,
       later[2] AS next_contract_id, later[1]::INT AS days_until_start
FROM (
    SELECT o.*,
           (SELECT min([created_date - last_day, contract_id]) FROM {terms.PERIODS} p
            WHERE {terms.SAME_ITEM} AND last_day < created_date) AS earlier,
           (SELECT min([first_day - created_date, contract_id]) FROM {terms.PERIODS} p
            WHERE {terms.SAME_ITEM} AND first_day > created_date) AS later
    FROM {terms.JUDGED_ORDERS} o WHERE is_gap
)
"""
