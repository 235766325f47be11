"""Detect daily distribution drift in order columns against a trailing four-week baseline.

An upstream change, such as a renamed call type, silently drops orders from the report. It appears
here as a day with a large distance from its baseline, or with values not seen in the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.operators.lookup import join_lookup
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import deduplicate_records
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import materialize

BASELINE_DAYS = 28
MONITORED_COLUMNS = (
    "call_type",
    "origin_code",
    "plan_code",
    "merchandise_code",
    "status_code",
    "provider_code",
    "service_unit_no",
    "created_unit_no",
    "brand_name",
    "item_model_no",
)


def measure_drift(
    service_orders: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute drift metrics for each monitored column and day that has records and a baseline.

    ``distance`` is the total variation distance from the baseline distribution, from 0 to 1.
    ``top_value`` is the value whose share changed most, using exact arithmetic; ties go to the
    lowest value, nulls first. ``unseen_records`` counts records whose value is absent from the
    baseline. Null is treated as a separate value.
    """
    records = deduplicate_records(
        service_orders.dropna(subset="created_date"), *MONITORED_COLUMNS
    )
    string_cols = [F.col(name).cast("string").alias(name) for name in MONITORED_COLUMNS]
    unpivoted = records.unpivot("created_date", string_cols, "column_name", "value")
    counts = materialize(
        unpivoted.groupBy("column_name", "value", "created_date").count()
    )

    per_day = counts.filter(F.col("column_name") == MONITORED_COLUMNS[0]).groupBy(
        "created_date"
    )
    totals = _with_baseline(per_day.agg(F.sum("count").alias("count")), baseline_days)
    totals = totals.toDF("created_date", "all_today", "all_before")
    # Partition by column and value so the baseline aggregation needs no further shuffle.
    counts_with_totals = join_lookup(
        _with_baseline(counts.repartition("column_name", "value"), baseline_days),
        totals.filter("all_today > 0 AND all_before > 0"),
        ["created_date"],
        "inner",
    )

    current_count, baseline_count, current_total, baseline_total = (
        F.col(name).cast("decimal(15, 0)")
        for name in ("today", "before", "all_today", "all_before")
    )
    scaled_diff = F.abs(current_count * baseline_total - baseline_count * current_total)
    distance = F.sum(scaled_diff).cast("double") / F.first(
        2 * current_total * baseline_total
    ).cast("double")
    return counts_with_totals.groupBy("created_date", "column_name").agg(
        distance.alias("distance"),
        F.min(F.struct(-scaled_diff, "value"))["value"].alias("top_value"),
        F.sum(F.when(baseline_count == 0, F.col("today")).otherwise(0)).alias(
            "unseen_records"
        ),
    )


def _with_baseline(counts: DataFrame, baseline_days: int) -> DataFrame:
    """Return each day's count (``today``) and the total of the prior ``baseline_days`` (``before``)."""
    count = F.col("count")
    is_current_day = F.col("age") == 0
    keys = counts.drop("created_date", "count").columns
    return (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add("created_date", F.col("age")).alias("created_date"), *keys)
        .agg(
            F.sum(F.when(is_current_day, count).otherwise(0)).alias("today"),
            F.sum(F.when(is_current_day, 0).otherwise(count)).alias("before"),
        )
    )


def order_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift in the order feed against the previous four weeks."""
    return measure_drift(load_table(spark, data_dir, "service_orders"))


DRIFT_SQL = f"""
WITH counts AS (
    SELECT created_date AS day, column_name, value, count(*) AS n
    FROM (
        SELECT created_date, unnest({list(MONITORED_COLUMNS)}) AS column_name,
               unnest([{", ".join(MONITORED_COLUMNS)}]) AS value
        FROM (SELECT DISTINCT {terms.ORDER_COLUMN_LIST} FROM service_orders)
    )
    GROUP BY ALL
),
sides AS (
    SELECT created_date, column_name, value,
           sum(if(day = created_date, n, 0)) AS today, sum(if(day < created_date, n, 0)) AS earlier
    FROM (SELECT DISTINCT created_date FROM service_orders)
    JOIN counts ON created_date - day BETWEEN 0 AND 28
    GROUP BY ALL
),
shifts AS (
    SELECT *, sum(today) OVER whole * sum(earlier) OVER whole AS unit,
           abs(today * sum(earlier) OVER whole - earlier * sum(today) OVER whole) AS shift
    FROM sides WINDOW whole AS (PARTITION BY created_date, column_name)
)
SELECT created_date, column_name, sum(shift) / (2 * max(unit)) AS distance,
       first(value ORDER BY shift DESC, value NULLS FIRST) AS top_value,
       sum(if(earlier = 0, today, 0))::BIGINT AS unseen_records
FROM shifts WHERE unit > 0 GROUP BY ALL
"""
