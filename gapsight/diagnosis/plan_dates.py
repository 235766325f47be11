"""Reconcile the plan dates on orders with the contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.skew import salted_join
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    deduplicate_records,
    compute_item_stats,
    filter_partner_rows,
    plan_state,
)
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts

_PLAN_DATE_COLUMNS = ("plan_start_date", "plan_expire_date")


def compare_plan_dates(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Count partner records by plan code, plan state and coverage verdict.

    ``same_dates_count`` counts records whose plan dates equal the dates of a matching contract.
    """
    order_rows = filter_partner_rows(service_orders, keyword)
    stats = compute_item_stats(order_rows)
    records = deduplicate_records(order_rows, "plan_code", *_PLAN_DATE_COLUMNS)
    classified_records = with_verdict(records, product_contracts, stats)

    join_keys = [*ITEM_KEY, *_PLAN_DATE_COLUMNS]
    intervals = get_product_intervals(product_contracts).select(
        *ITEM_KEY, FIRST_DAY, LAST_DAY
    )
    contract_dates = (
        intervals.distinct().toDF(*join_keys).withColumn("on_file", F.lit(True))
    )
    has_same_dates = F.col("on_file") & (F.col("plan_state") == "in_plan")
    return (
        salted_join(
            classified_records,
            contract_dates,
            join_keys,
            "left",
            left_hot=stats.hot(ITEM_KEY),
        )
        .withColumn("plan_state", plan_state())
        .groupBy("plan_code", "plan_state", "is_gap")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(has_same_dates).alias("same_dates_count"),
        )
    )


def plan_dates_reconciliation(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Compare the plan dates on orders with the coverage verdict from the contract table."""
    return compare_plan_dates(*load_orders_and_contracts(spark, data_dir), keyword)


PLAN_DATES_SQL = f"""
SELECT plan_code,
       CASE WHEN plan_start_date IS NULL OR plan_expire_date IS NULL THEN 'unknown'
            WHEN created_date BETWEEN plan_start_date AND plan_expire_date THEN 'in_plan'
            ELSE 'out_of_plan' END AS plan_state,
       is_gap, count(*) AS record_count, count(*) FILTER (same_dates) AS same_dates_count
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM product_contracts p
        WHERE {terms.MATCHES}
          AND product_start_date = plan_start_date AND product_end_date = plan_expire_date
    ) AS same_dates
    FROM {terms.JUDGED_RECORDS} o
)
GROUP BY ALL
"""
