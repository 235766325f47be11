"""Predict which expiring contracts will leave their item uncovered, to prioritize renewals.

An *expiry* is a day on which one of an item's coverage periods ends. It has *lapsed* if no period
of that item covers the 30th day after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsight.functions.dates import DayRange, day_count
from gapsight.models.classifier import (
    log_bucket,
    train_classifier,
    encode_features,
    with_risk,
)
from gapsight.operators.interval_joins import FIRST_DAY, LAST_DAY
from gapsight.plans.contracts import COVERED_ITEM_KEY, get_coverage_periods
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import materialize, new_scratch_path

RENEWAL_DAYS = 30
SCORED_EXPIRIES = DayRange(date(2023, 11, 1), date(2024, 1, 30))


def build_expiry_examples(product_contracts: DataFrame) -> DataFrame:
    """Return one row per expiry with ``has_lapsed`` and features from periods started by then."""
    item_window = Window.partitionBy(*COVERED_ITEM_KEY).orderBy(F.unix_date("day"))

    def running_agg(days_ahead: int, aggregate: Column) -> Column:
        return aggregate.over(
            item_window.rangeBetween(Window.unboundedPreceding, days_ahead)
        )

    def days_covered(days_ahead: int) -> Column:
        """Return the days to the latest end of periods starting at most ``days_ahead`` later."""
        return F.datediff(running_agg(days_ahead, F.max("starts_until")), "day")

    coverage_resumes = F.isnotnull("starts_until") & (days_covered(-1) < -1)
    history = (
        _build_timeline(get_coverage_periods(product_contracts))
        .withColumn("resumes", coverage_resumes)
        .select(
            *COVERED_ITEM_KEY,
            F.col("day").alias("product_end_date"),
            (days_covered(RENEWAL_DAYS) < RENEWAL_DAYS).alias("has_lapsed"),
            "ending_term",
            days_covered(0).alias("days_secured"),
            running_agg(-1, F.count("ending_term")).alias("earlier_expiries"),
            running_agg(0, F.count_if("resumes")).alias("earlier_breaks"),
            F.datediff("day", running_agg(0, F.min("day"))).alias("days_as_customer"),
        )
    )
    term = log_bucket(F.col("ending_term"))
    renewals = log_bucket(F.col("earlier_expiries"))
    features = encode_features(
        {
            "already_renewed": F.col("days_secured") >= RENEWAL_DAYS,
            "days_secured": log_bucket(
                F.least("days_secured", F.lit(RENEWAL_DAYS + 1))
            ),
            "term": term,
            "earlier_expiries": renewals,
            "earlier_breaks": log_bucket(F.col("earlier_breaks")),
            "days_as_customer": log_bucket(F.col("days_as_customer")),
            "item": log_bucket(F.col("item_suffix")),
        }
    )
    expiries = history.dropna(subset="ending_term")
    return expiries.select(
        *COVERED_ITEM_KEY, "product_end_date", "has_lapsed", features
    )


def _build_timeline(periods: DataFrame) -> DataFrame:
    """Aggregate period starts and ends to one row per item and day, limiting rows per hot item.

    ``starts_until`` is the latest end date of the periods starting that day. ``ending_term`` is the
    length in days of the longest period ending that day.
    """
    is_end = F.col("is_end") == 1
    return (
        periods.select(
            "*", F.posexplode(F.array(FIRST_DAY, LAST_DAY)).alias("is_end", "day")
        )
        .groupBy(*COVERED_ITEM_KEY, "day")
        .agg(
            F.max(F.when(~is_end, F.col(LAST_DAY))).alias("starts_until"),
            F.max(F.when(is_end, day_count(FIRST_DAY, LAST_DAY))).alias("ending_term"),
        )
    )


def backtest_lapse_risk(
    product_contracts: DataFrame, scored: DayRange, model_dir: str
) -> DataFrame:
    """Train on outcomes known before ``scored``, save the model, and score that date range."""
    examples = materialize(build_expiry_examples(product_contracts))
    is_label_known = F.col("product_end_date") < scored.first - timedelta(
        days=RENEWAL_DAYS + 1
    )
    train_classifier(examples.filter(is_label_known), "has_lapsed", model_dir)
    return with_risk(examples.filter(scored.contains("product_end_date")), model_dir)


def lapse_risk_model(
    spark: SparkSession, data_dir: str, scored: DayRange = SCORED_EXPIRIES
) -> DataFrame:
    """Return the predicted lapse probability and actual outcome for each recent expiry."""
    contracts = load_table(spark, data_dir, "product_contracts")
    return backtest_lapse_risk(
        contracts, scored, new_scratch_path(spark, "lapse-risk-model")
    )
