"""Daily backlog of orders waiting for a covering contract to be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.functions.dates import DayRange
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY, with_min_value
from gapsight.operators.spans import count_per_day
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    get_first_arrivals,
    compute_item_stats,
    filter_partner_rows,
)
from gapsight.sources.tables import load_orders_and_contracts

# Inclusive (min, max) age of each band, in days since creation; None means unbounded.
AGE_BANDS = {"age_to_7": (None, 7), "age_8_to_30": (8, 30), "age_over_30": (31, None)}


def backlog_by_day(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    days: DayRange,
) -> DataFrame:
    """Count open orders per day, in total and by age band.

    An order is open from its load date through the day before a matching contract with a non-null
    ID is loaded. Its time in each age band is one date interval, which avoids exploding orders
    into one row per day.
    """
    partner_rows = filter_partner_rows(service_orders, keyword)
    intervals_with_id = get_product_intervals(product_contracts).filter(
        F.col("contract_id").isNotNull()
    )
    intervals = intervals_with_id.withColumn("closed_on", F.to_date("loaded_at"))
    orders = with_min_value(
        get_first_arrivals(partner_rows),
        intervals,
        ITEM_KEY,
        compute_item_stats(partner_rows),
        "closed_on",
    )

    def day_at_age(age: int | None) -> Column:
        return F.date_add("created_date", F.lit(age).cast("int"))

    last_open_day = F.least(F.date_sub("closed_on", 1), F.lit(days.last))
    band_intervals = [
        F.struct(
            F.lit(band).alias("band"),
            F.greatest(F.to_date("loaded_at"), day_at_age(min_age)).alias(FIRST_DAY),
            F.least(last_open_day, day_at_age(max_age)).alias(LAST_DAY),
        )
        for band, (min_age, max_age) in AGE_BANDS.items()
    ]
    count_conditions = {
        "open_orders": F.lit(True),
        **{band: F.col("band") == band for band in AGE_BANDS},
    }
    return count_per_day(
        orders.select(F.inline(F.array(*band_intervals))),
        days,
        "backlog_date",
        count_conditions,
    )


def gap_backlog_aging(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, days: DayRange = PERIOD
) -> DataFrame:
    """Return daily counts of partner orders with no matching contract loaded yet, by age band."""
    return backlog_by_day(*load_orders_and_contracts(spark, data_dir), keyword, days)


BACKLOG_SQL = f"""
WITH waits AS (
    SELECT created_date, loaded_at::DATE AS opened_on,
           (SELECT min(p.loaded_at::DATE) FROM product_contracts p
            WHERE {terms.MATCHES} AND contract_id IS NOT NULL) AS closed_on
    FROM {terms.ARRIVALS} o
)
SELECT day AS backlog_date, count(created_date) AS open_orders,
       count(*) FILTER (day - created_date <= 7) AS age_to_7,
       count(*) FILTER (day - created_date BETWEEN 8 AND 30) AS age_8_to_30,
       count(*) FILTER (day - created_date > 30) AS age_over_30
FROM {terms.REPORT_DAYS}
LEFT JOIN waits ON opened_on <= day AND day < coalesce(closed_on, DATE '9999-12-31')
GROUP BY day
"""
