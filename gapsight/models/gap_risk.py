"""Predict at booking time whether an order will lack product coverage, using only order fields."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.predicates import all_not_null
from gapsight.functions.text import clean_serial
from gapsight.models.classifier import (
    FEATURE_TOKENS_COLUMN,
    log_bucket,
    train_classifier,
    encode_features,
    with_risk,
)
from gapsight.plans.orders import (
    ITEM_KEY,
    ORDER_KEY,
    compute_item_stats,
    filter_partner_rows,
    plan_state,
)
from gapsight.plans.verdicts import with_verdict
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import materialize, new_scratch_path, staged

SCORED_FROM = date(2024, 2, 1)

_BOOKING_COLUMNS = (
    "order_agreement_suffix",
    "plan_code",
    "plan_purchase_date",
    "plan_start_date",
    "plan_expire_date",
    "origin_code",
    "merchandise_code",
    "provider_code",
    "service_unit_no",
    "created_unit_no",
    "item_serial_no",
)


def get_bookings(orders: DataFrame) -> DataFrame:
    """Return each order's booking-time fields, taken from its earliest loaded version."""
    first_version = F.min(F.struct("loaded_at", *_BOOKING_COLUMNS)).alias("first")
    return orders.groupBy(*ORDER_KEY).agg(first_version).select(*ORDER_KEY, "first.*")


def build_booking_features() -> Column:
    """Build the encoded feature column for a booking."""
    return encode_features(
        {
            "has_keys": all_not_null(*ITEM_KEY),
            "item": log_bucket(F.col("order_item_suffix")),
            "agreement": log_bucket(F.col("order_agreement_suffix")),
            "plan": F.col("plan_code"),
            "plan_state": plan_state(),
            "plan_and_state": F.concat_ws("/", "plan_code", plan_state()),
            "plan_days_left": log_bucket(
                F.datediff("plan_expire_date", "created_date")
            ),
            "plan_days_run": log_bucket(F.datediff("created_date", "plan_start_date")),
            "days_since_purchase": log_bucket(
                F.datediff("created_date", "plan_purchase_date")
            ),
            "origin": F.col("origin_code"),
            "origin_and_state": F.concat_ws("/", "origin_code", plan_state()),
            "merchandise": F.col("merchandise_code"),
            "provider": F.col("provider_code"),
            "booking_unit": F.col("created_unit_no"),
            "booked_locally": F.col("created_unit_no") == F.col("service_unit_no"),
            "has_serial": clean_serial("item_serial_no").isNotNull(),
        }
    )


def build_gap_examples(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per partner order with its ``is_gap`` label and features."""
    partner_orders = filter_partner_rows(service_orders, keyword)
    labeled = with_verdict(
        get_bookings(partner_orders),
        product_contracts,
        compute_item_stats(partner_orders),
    )
    return labeled.select(*ORDER_KEY, "is_gap", build_booking_features())


def train_gap_risk(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    keyword: str,
    model_dir: str,
) -> None:
    """Train on all partner orders and save the model to the new directory ``model_dir``."""
    with staged(
        build_gap_examples(service_orders, product_contracts, keyword)
    ) as examples:
        train_classifier(examples, "is_gap", model_dir)


def score_bookings(
    service_orders: DataFrame, keyword: str, model_dir: str
) -> DataFrame:
    """Score each partner order's ``risk`` with the saved model. No contract table is needed."""
    bookings = get_bookings(filter_partner_rows(service_orders, keyword))
    return with_risk(bookings.select(*ORDER_KEY, build_booking_features()), model_dir)


def backtest_gap_risk(
    examples: DataFrame, scored_from: date, model_dir: str
) -> DataFrame:
    """Train on the orders before ``scored_from``, save the model, and score the later ones."""
    examples = materialize(examples.select(*ORDER_KEY, "is_gap", FEATURE_TOKENS_COLUMN))
    is_holdout = F.col("created_date") >= scored_from
    train_classifier(examples.filter(~is_holdout), "is_gap", model_dir)
    return with_risk(examples.filter(is_holdout), model_dir)


def gap_risk_model(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    scored_from: date = SCORED_FROM,
) -> DataFrame:
    """Return the predicted gap probability and actual label for each recent order."""
    examples = build_gap_examples(*load_orders_and_contracts(spark, data_dir), keyword)
    return backtest_gap_risk(
        examples, scored_from, new_scratch_path(spark, "gap-risk-model")
    )
