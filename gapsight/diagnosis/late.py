"""Late-arriving gaps that no daily run could have reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import (
    ORDER_KEY,
    get_first_arrivals,
    compute_item_stats,
    filter_partner_rows,
)
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts


def find_late_arriving_gaps(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per gap whose order was first loaded after its creation date."""
    order_rows = filter_partner_rows(service_orders, keyword)
    days_late = F.datediff(F.to_date("loaded_at"), "created_date")
    late_orders = get_first_arrivals(order_rows).filter(days_late > 0)
    gaps = with_verdict(
        late_orders, product_contracts, compute_item_stats(order_rows)
    ).filter("is_gap")
    return gaps.select(
        *ORDER_KEY,
        F.col("loaded_at").alias("first_loaded_at"),
        days_late.alias("days_late"),
    )


def late_gap_orders(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return uncovered orders first loaded into the warehouse after their creation date."""
    return find_late_arriving_gaps(*load_orders_and_contracts(spark, data_dir), keyword)


LATE_ARRIVING_GAPS_SQL = f"""
SELECT {terms.ORDER_KEY_LIST}, loaded_at AS first_loaded_at,
       (loaded_at::DATE - created_date)::INT AS days_late
FROM {terms.ARRIVALS} o
WHERE loaded_at::DATE > created_date AND {terms.is_gap_sql()}
"""
