"""Status transitions, showing whether uncovered orders are cancelled, stalled or completed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.predicates import all_not_null
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import ORDER_KEY, compute_item_stats, filter_partner_rows
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts


def count_status_paths(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Count orders by coverage verdict and ``status_path``, such as ``OPEN>DONE``.

    Statuses are deduplicated per order and day, which also bounds the size of the history array.
    Consecutive equal statuses collapse into one step. ``median_days`` is measured from order
    creation to the start of the last step. Orders without a dated status have a null path.
    """
    order_rows = filter_partner_rows(service_orders, keyword)
    has_dated_status = all_not_null("status", "status_date")
    status_event = F.when(
        has_dated_status, F.struct("status_date", "loaded_at", "status")
    )
    histories = (
        order_rows.groupBy(
            *ORDER_KEY, F.upper("status_code").alias("status"), "status_date"
        )
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(*ORDER_KEY)
        .agg(F.sort_array(F.collect_list(status_event)).alias("history"))
    )

    def is_status_change(event: Column, index: Column) -> Column:
        return ~event["status"].eqNullSafe(F.get("history", index - 1)["status"])

    steps = F.col("steps")
    paths = histories.withColumn("steps", F.filter("history", is_status_change)).select(
        *ORDER_KEY,
        F.when(F.size(steps) > 0, F.array_join(steps["status"], ">")).alias(
            "status_path"
        ),
        F.datediff(F.array_max(steps["status_date"]), "created_date").alias("days"),
    )
    return (
        with_verdict(paths, product_contracts, compute_item_stats(order_rows))
        .groupBy("is_gap", "status_path", "days")
        .count()
        .groupBy("is_gap", "status_path")
        .agg(
            F.sum("count").alias("order_count"),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        )
    )


def order_status_paths(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Summarize status paths and median durations for covered and uncovered partner orders."""
    return count_status_paths(*load_orders_and_contracts(spark, data_dir), keyword)


STATUS_PATHS_SQL = f"""
WITH entries AS (
    SELECT struct_pack({terms.ORDER_KEY_LIST}) AS id, upper(status_code) AS status, status_date,
           min(loaded_at) AS loaded_at
    FROM {terms.PARTNER_ROWS} WHERE status_code IS NOT NULL AND status_date IS NOT NULL
    GROUP BY ALL
),
paths AS (
    SELECT id, string_agg(status, '>' ORDER BY status_date, loaded_at, status) AS status_path,
           max(status_date) AS last_step
    FROM (
        FROM entries QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY id ORDER BY status_date, loaded_at, status)
    )
    GROUP BY id
)
SELECT is_gap, status_path, count(*) AS order_count,
       median(last_step - created_date)::DOUBLE AS median_days
FROM {terms.JUDGED_ORDERS} LEFT JOIN paths
  ON id IS NOT DISTINCT FROM struct_pack({terms.ORDER_KEY_LIST})
GROUP BY is_gap, status_path
"""
