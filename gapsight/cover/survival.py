"""Survival analysis of continuous coverage spans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_coverage_spans
from gapsight.sources.tables import load_table


def compute_survival_curve(product_contracts: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve for spans starting before ``as_of``, censoring active spans.

    Returns one row per duration at which a span lapsed. The unpartitioned windows process only one
    row per distinct duration, so their size is bounded by the date range of the data.
    """
    observation_end = F.least(F.date_add(LAST_DAY, 1), F.lit(as_of))
    duration_counts = (
        get_coverage_spans(product_contracts)
        .filter(F.col(FIRST_DAY) < as_of)
        .groupBy(F.datediff(observation_end, FIRST_DAY).alias("duration_days"))
        .agg(
            F.count("*").alias("spans"),
            F.count_if(F.col(LAST_DAY) < as_of).alias("lapsed_count"),
        )
    )
    at_risk = F.sum("spans").over(Window.orderBy(F.desc("duration_days")))
    conditional_survival = 1 - F.col("lapsed_count") / F.col("at_risk")
    return (
        duration_counts.select(
            "duration_days", at_risk.alias("at_risk"), "lapsed_count"
        )
        .filter(F.col("lapsed_count") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(Window.orderBy("duration_days")),
        )
    )


def cover_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the fraction of coverage spans still active after each duration in days."""
    return compute_survival_curve(
        load_table(spark, data_dir, "product_contracts"), as_of
    )


SURVIVAL_SQL = f"""
WITH spans AS (
    SELECT (least(last_day, DATE '2024-02-29') - first_day + 1)::INT AS days,
           last_day < DATE '2024-03-01' AS lapsed
    FROM {terms.SPANS} WHERE first_day < DATE '2024-03-01'
),
steps AS (
    SELECT duration_days, (SELECT count(*) FROM spans WHERE days >= duration_days) AS at_risk,
           lapsed_count
    FROM (SELECT days AS duration_days, count(*) AS lapsed_count FROM spans WHERE lapsed GROUP BY 1)
)
SELECT *, product(1 - lapsed_count / at_risk) OVER (ORDER BY duration_days) AS survival FROM steps
"""
