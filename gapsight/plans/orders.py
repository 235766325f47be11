"""Shared transformations of the service order table.

The table has one row per ingested version of an order, including duplicates. A partner's raw
*rows* are deduplicated at two grains:

* an *order* is a distinct order number, customer, item and creation date;
* a *record* is a distinct combination of all order columns, as the report would list it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.functions.dates import DayRange
from gapsight.functions.predicates import all_not_null, is_in_date_range
from gapsight.functions.text import clean_code, clean_serial, contains_keyword
from gapsight.operators.interval_joins import FactStats, compute_fact_stats
from gapsight.schemas import ORDER, ORDER_COLUMNS

CUSTOMER_KEY = ("customer_id",)
ITEM_KEY = ("customer_id", "order_item_suffix")
ORDER_KEY = ("order_no", "customer_id", "order_item_suffix", "created_date")
ORDER_KEY_FIELDS = tuple(ORDER[name] for name in ORDER_KEY)
APPLIANCE_KEY = ("model_no", "serial_no")


def filter_partner_rows(
    service_orders: DataFrame, keyword: str, days: DayRange | None = None
) -> DataFrame:
    """Return dated rows whose call type contains ``keyword``, optionally limited to ``days``."""
    date_filter = (
        F.col("created_date").isNotNull()
        if days is None
        else days.contains("created_date")
    )
    return service_orders.filter(date_filter & contains_keyword("call_type", keyword))


def record_digest() -> Column:
    """Return the SHA-256 digest of all order columns, used as a compact record identifier."""
    return F.unhex(F.sha2(F.to_json(F.struct(*ORDER_COLUMNS)), 256)).alias("digest")


def deduplicate_records(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record, keeping only its customer, item, creation date and ``columns``."""
    output_cols = dict.fromkeys((*ITEM_KEY, "created_date", *columns))
    return df.select(*output_cols, record_digest()).distinct().drop("digest")


def get_first_arrivals(df: DataFrame) -> DataFrame:
    """Return one row per order with its earliest ``loaded_at``."""
    return df.groupBy(*ORDER_KEY).agg(F.min("loaded_at").alias("loaded_at"))


def count_orders_per_item_day(df: DataFrame) -> DataFrame:
    """Compute ``order_count`` per non-null item key and day. Even a hot key yields few rows."""
    orders = df.filter(all_not_null(*ITEM_KEY)).select(*ORDER_KEY).distinct()
    return orders.groupBy(*ITEM_KEY, "created_date").agg(
        F.count("*").alias("order_count")
    )


def compute_item_stats(df: DataFrame) -> FactStats:
    """Compute order statistics for joins to product contracts."""
    return compute_fact_stats(df, "created_date", ITEM_KEY)


def compute_item_and_customer_stats(df: DataFrame) -> FactStats:
    """Compute order statistics for joins to both product and customer contracts."""
    return compute_fact_stats(df, "created_date", ITEM_KEY, CUSTOMER_KEY)


def plan_state() -> Column:
    """Classify a row's creation date against its plan dates as in_plan, out_of_plan or unknown."""
    return (
        F.when(~all_not_null("plan_start_date", "plan_expire_date"), "unknown")
        .when(
            is_in_date_range("plan_start_date", "plan_expire_date", "created_date"),
            "in_plan",
        )
        .otherwise("out_of_plan")
    )


def with_appliance(df: DataFrame) -> DataFrame:
    """Add normalized ``model_no`` and ``serial_no`` columns, dropping rows where either is null."""
    normalized_cols = {
        "model_no": clean_code("item_model_no"),
        "serial_no": clean_serial("item_serial_no"),
    }
    return df.withColumns(normalized_cols).filter(all_not_null(*APPLIANCE_KEY))
