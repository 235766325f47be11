"""Gap metrics by booking unit: top employees by gap count and daily spike detection."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD, PERIOD
from gapsight.operators.ranking import top_per_group
from gapsight.plans import sql_terms as terms
from gapsight.plans.verdicts import gap_count_aggregates, classify_records
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize

UNIT = "created_unit_no"
EMPLOYEE = "created_employee_no"

TOP_EMPLOYEES = 3
BASELINE_DAYS = 28
SPIKE_MIN_GAPS = 5
SPIKE_DEVIATIONS = 3


def rank_employees(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    top_n: int = TOP_EMPLOYEES,
) -> DataFrame:
    """Return each booking unit's ``top_n`` employees by gap count, with their share of its gaps."""
    orders_with_unit = service_orders.filter(F.col(UNIT).isNotNull())
    records = classify_records(
        orders_with_unit, product_contracts, keyword, UNIT, EMPLOYEE
    )
    counts = materialize(
        records.groupBy(UNIT, EMPLOYEE).agg(*gap_count_aggregates("record_count"))
    )

    employees_with_gaps = counts.filter(
        F.col(EMPLOYEE).isNotNull() & (F.col("gap_count") > 0)
    )
    sort_order = [F.desc("gap_count"), F.asc(EMPLOYEE)]
    top_employees = top_per_group(
        employees_with_gaps, [UNIT], sort_order, top_n, "rank_no"
    )
    unit_totals = counts.groupBy(UNIT).agg(F.sum("gap_count").alias("unit_gaps"))
    share = (F.col("gap_count") / F.col("unit_gaps")).alias("unit_gap_share")
    return top_employees.join(unit_totals, UNIT).select(
        UNIT, "rank_no", EMPLOYEE, "record_count", "gap_count", share
    )


def find_spikes(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    history_start: date,
) -> DataFrame:
    """Find the days on which a unit's gap count spikes above its rolling baseline.

    A spike has at least five gaps and is more than three standard deviations above the mean of the
    previous 28 days. Days without gaps count as 0. The first 28 days from ``history_start`` are
    used only as a baseline.
    """
    recent_orders = service_orders.dropna(subset=UNIT).filter(
        F.col("created_date") >= history_start
    )
    daily_counts = (
        classify_records(recent_orders, product_contracts, keyword, UNIT)
        .filter("is_gap")
        .groupBy(UNIT, "created_date")
        .agg(F.count("*").alias("gap_count"))
    )

    # Compare using exact integer arithmetic, scaled by the baseline length, so floating-point
    # error cannot flag a count that is exactly at the threshold.
    gap_count = F.col("gap_count").cast("decimal(16, 0)")
    baseline_window = Window.partitionBy(UNIT).orderBy(F.unix_date("created_date"))
    baseline_window = baseline_window.rangeBetween(-BASELINE_DAYS, -1)
    rolling_sums = daily_counts.withColumns(
        {
            "total": F.coalesce(F.sum(gap_count).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(
                F.sum(gap_count * gap_count).over(baseline_window), F.lit(0)
            ),
        }
    )
    baseline_sum = F.col("total")
    scaled_deviation = gap_count * BASELINE_DAYS - baseline_sum
    scaled_variance = F.col("squares") * BASELINE_DAYS - baseline_sum * baseline_sum
    return rolling_sums.filter(
        (F.col("created_date") >= history_start + timedelta(days=BASELINE_DAYS))
        & (gap_count >= SPIKE_MIN_GAPS)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * SPIKE_DEVIATIONS**2)
    ).select(
        *daily_counts.columns,
        (baseline_sum.cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_sd"),
    )


def top_gap_employees(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return the three employees in each booking unit who created the most uncovered orders."""
    return rank_employees(*load_orders_and_contracts(spark, data_dir), keyword)


def gap_spike_days(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    history_start: date = PERIOD.first,
) -> DataFrame:
    """Return the days on which a unit's uncovered orders spiked relative to the prior four weeks."""
    return find_spikes(
        *load_orders_and_contracts(spark, data_dir), keyword, history_start
    )


TOP_EMPLOYEES_SQL = f"""
WITH counts AS (
    SELECT created_unit_no, created_employee_no,
           count(*) AS record_count, count(*) FILTER (is_gap) AS gap_count
    FROM {terms.JUDGED_RECORDS} WHERE created_unit_no IS NOT NULL GROUP BY ALL
)
SELECT created_unit_no,
       row_number() OVER (
           PARTITION BY created_unit_no ORDER BY gap_count DESC, created_employee_no
       )::INT AS rank_no,
       created_employee_no, record_count, gap_count, gap_count / unit_gaps AS unit_gap_share
FROM (SELECT *, sum(gap_count) OVER (PARTITION BY created_unit_no) AS unit_gaps FROM counts)
WHERE created_employee_no IS NOT NULL AND gap_count > 0
QUALIFY rank_no <= 3
"""

SPIKES_SQL = f"""
WITH daily AS (
    SELECT created_unit_no, created_date, count(*) AS gap_count
    FROM {terms.JUDGED_RECORDS} WHERE is_gap AND created_unit_no IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT d.*, avg(coalesce(b.gap_count, 0)) AS baseline_mean,
           stddev_pop(coalesce(b.gap_count, 0)) AS baseline_sd
    FROM daily d CROSS JOIN range(1, 29) t(back)
    LEFT JOIN daily b
      ON b.created_unit_no = d.created_unit_no AND b.created_date = d.created_date - back::INT
    GROUP BY ALL
)
SELECT * FROM baselines
WHERE created_date >= DATE '2023-12-29' AND gap_count >= 5
  AND gap_count > baseline_mean + 3 * baseline_sd + 1e-9
"""
