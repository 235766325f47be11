"""Daily counts of contracts, items and customers with active coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF
from gapsight.functions.dates import DayRange
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.operators.spans import clip_intervals, count_per_day, merge_intervals
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_coverage_periods
from gapsight.sources.tables import load_table

PAST_YEAR = DayRange.before(AS_OF, 366)

_COUNT_COLUMNS = (
    "contract_count",
    "item_count",
    "customer_count",
    "items_gained",
    "items_lost",
)


def count_in_force(product_contracts: DataFrame, days: DayRange) -> DataFrame:
    """Count contracts, items and customers with active coverage per day, and items gained or lost.

    After its periods are merged, each contract, item or customer has at most one span on any day.
    Counting spans therefore gives exact distinct counts without exploding to a row per covered day.
    """
    extended_range = DayRange(days.first - timedelta(days=1), days.last)
    periods = clip_intervals(get_coverage_periods(product_contracts), extended_range)
    first_day = F.col(FIRST_DAY)
    last_day = F.col(LAST_DAY)
    lapse_day = F.date_add(LAST_DAY, 1)

    def build_metric_intervals(
        keys: list[str], **metric_bounds: tuple[Column, Column]
    ) -> DataFrame:
        """Merge periods by ``keys`` and return the interval each span adds to each metric."""
        interval_structs = [
            F.struct(
                F.lit(metric).alias("adds_to"),
                start.alias(FIRST_DAY),
                end.alias(LAST_DAY),
            )
            for metric, (start, end) in metric_bounds.items()
        ]
        return merge_intervals(periods, keys).select(
            F.inline(F.array(*interval_structs))
        )

    items = build_metric_intervals(
        ["customer_key", "item_suffix"],
        item_count=(first_day, last_day),
        items_gained=(first_day, first_day),
        items_lost=(lapse_day, lapse_day),
    )
    contracts = build_metric_intervals(
        ["contract_id"], contract_count=(first_day, last_day)
    )
    customers = build_metric_intervals(
        ["customer_key"], customer_count=(first_day, last_day)
    )
    metric_filters = {metric: F.col("adds_to") == metric for metric in _COUNT_COLUMNS}
    return count_per_day(
        items.union(contracts).union(customers), days, "cover_date", metric_filters
    )


def cover_in_force_daily(
    spark: SparkSession, data_dir: str, days: DayRange = PAST_YEAR
) -> DataFrame:
    """Count contracts, items and customers with active coverage on each day of the past year."""
    return count_in_force(load_table(spark, data_dir, "product_contracts"), days)


IN_FORCE_SQL = f"""
WITH calendar AS (SELECT DATE '2023-02-28' + n::INT AS day FROM range(367) t(n)),
covered AS (FROM calendar JOIN {terms.PERIODS} ON day BETWEEN first_day AND last_day),
today AS (SELECT day, customer_key, item_suffix FROM covered),
yesterday AS (SELECT day + 1 AS day, customer_key, item_suffix FROM covered),
gained AS (FROM today EXCEPT FROM yesterday),
lost AS (FROM yesterday EXCEPT FROM today)
SELECT cover_date,
       (SELECT count(DISTINCT contract_id) FROM covered WHERE day = cover_date) AS contract_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM today) WHERE day = cover_date) AS item_count,
       (SELECT count(DISTINCT customer_key) FROM covered WHERE day = cover_date) AS customer_count,
       (SELECT count(*) FROM gained WHERE day = cover_date) AS items_gained,
       (SELECT count(*) FROM lost WHERE day = cover_date) AS items_lost
FROM (SELECT day AS cover_date FROM calendar WHERE day >= DATE '2023-03-01')
"""
