"""Estimates from bounded-size sketches: distinct customers, load delays and frequent models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gapsight.defaults import KEYWORD
from gapsight.functions.dates import DayRange
from gapsight.functions.predicates import all_not_null
from gapsight.functions.text import clean_code
from gapsight.operators.skew import find_frequent_items
from gapsight.plans.verdicts import classify_orders, classify_records
from gapsight.schemas import BIGINT, DATE, schema_of
from gapsight.sources.tables import load_orders_and_contracts, load_table
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import VersionedTable

DAILY_SKETCHES = schema_of(created_date=DATE, gap_count=BIGINT, customers=BinaryType())
TRAILING_DAYS = 28

# A HyperLogLog sketch with 2^15 buckets takes at most 32 KB and has a standard error of 0.6%.
_SKETCH_BITS = 15

PERCENTILES = (50, 90, 99)

# The relative rank error is at most 1 / accuracy. Higher accuracy uses more memory per task.
_QUANTILE_ACCURACY = 2_000

# Tracking 6,000 models overestimates a count by less than 0.05% of all gaps. A 0.45% threshold
# therefore includes every model above 0.5% and none below 0.4%.
_TRACKED_MODELS = 6_000
_MIN_FREQUENT_SHARE = 0.0045
_MAX_FREQUENT_MODELS = 250


def store_daily_sketches(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    table_dir: str,
) -> DataFrame:
    """Store and return daily gap counts and customer HLL sketches, ignoring null customer IDs."""
    classified = classify_orders(
        service_orders.dropna(subset="customer_id"), product_contracts, keyword
    )
    daily_sketches = (
        classified.filter("is_gap")
        .groupBy("created_date")
        .agg(
            F.count("*").alias("gap_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS).alias(
                "customers"
            ),
        )
    )
    table = VersionedTable(service_orders.sparkSession, table_dir, DAILY_SKETCHES)
    table.replace(daily_sketches)
    return table.read()


def estimate_customers_in_range(sketches: DataFrame, days: DayRange) -> int:
    """Estimate the distinct customers with a gap on any of ``days`` from the stored sketches."""
    in_range = sketches.filter(days.contains("created_date"))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0]


def estimate_trailing_customers(
    sketches: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct customers for each stored day and its trailing ``window_days`` days."""
    is_current_day = F.col("age") == 0
    estimate = F.hll_sketch_estimate
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("created_date", F.col("age")).alias("created_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("gap_count"))).alias("gap_count"),
            F.max(F.when(is_current_day, estimate("customers"))).alias("customers_day"),
            estimate(F.hll_union_agg("customers")).alias(f"customers_{window_days}d"),
        )
        .filter(F.col("gap_count").isNotNull())
    )


def compute_load_delay_quantiles(service_orders: DataFrame) -> DataFrame:
    """Estimate per-channel percentiles of hours from the start of the creation date to first load."""
    load_delay = F.min("loaded_at") - F.col("created_date").cast("timestamp_ntz")
    delay_hours = load_delay.cast("decimal(20, 6)").cast("double") / 3600
    quantiles = F.percentile_approx(
        "hours", [p / 100 for p in PERCENTILES], _QUANTILE_ACCURACY
    )
    delay_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    return (
        service_orders.filter(all_not_null("order_no", "created_date"))
        .groupBy("order_no", "created_date", "origin_code")
        .agg(delay_hours.alias("hours"))
        .groupBy("origin_code")
        .agg(F.count("*").alias("delay_count"), quantiles.alias("quantiles"))
        .select(
            "*", F.explode(delay_by_percentile).alias("percentile_no", "delay_hours")
        )
        .select("origin_code", "percentile_no", "delay_count", "delay_hours")
    )


def find_frequent_models(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Find models in about 0.5% or more of gaps with a model number, using a frequent-items sketch."""
    models = (
        classify_records(service_orders, product_contracts, keyword, "item_model_no")
        .filter("is_gap")
        .select(clean_code("item_model_no").alias("model_no"))
        .dropna()
    )
    return (
        find_frequent_items(
            models, [F.col("model_no")], _MAX_FREQUENT_MODELS, _TRACKED_MODELS
        )
        .toDF("frequent", "total_gaps")
        .select(F.inline("frequent").alias("model_no", "estimated_gaps"), "total_gaps")
        .filter(F.col("estimated_gaps") >= F.col("total_gaps") * _MIN_FREQUENT_SHARE)
    )


def approx_gap_customers(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Estimate distinct customers with uncovered orders, per day and over the trailing 28 days."""
    orders, contracts = load_orders_and_contracts(spark, data_dir)
    table_dir = new_scratch_path(spark, "daily-sketches")
    return estimate_trailing_customers(
        store_daily_sketches(orders, contracts, keyword, table_dir)
    )


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order load delays per channel, to help choose a lookback window for report reruns."""
    return compute_load_delay_quantiles(load_table(spark, data_dir, "service_orders"))


def approx_frequent_gap_models(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return the appliance models that appear frequently in uncovered orders."""
    return find_frequent_models(*load_orders_and_contracts(spark, data_dir), keyword)
