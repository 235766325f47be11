"""Join order rows to the contract rows that determine their coverage, without deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF, KEYWORD
from gapsight.functions.dates import DayRange, get_report_day
from gapsight.operators.interval_joins import (
    FIRST_DAY,
    LAST_DAY,
    interval_join,
    prune_intervals,
    uncovered_join,
)
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_agreement_intervals, get_product_intervals
from gapsight.plans.orders import (
    CUSTOMER_KEY,
    ITEM_KEY,
    ORDER_KEY,
    compute_item_and_customer_stats,
    compute_item_stats,
    filter_partner_rows,
)
from gapsight.sources.tables import ReportInputs, load_orders_and_contracts
from gapsight.storage.scratch import materialize


def _select_coverage_intervals(product_contracts: DataFrame) -> DataFrame:
    return get_product_intervals(product_contracts).select(
        *ITEM_KEY, "contract_id", FIRST_DAY, LAST_DAY
    )


def _select_evidence_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        *ORDER_KEY,
        F.col("contract_id").alias("product_contract_id"),
        F.col(FIRST_DAY).alias("product_start_date"),
        F.col(LAST_DAY).alias("product_end_date"),
    )


def build_product_evidence(
    order_rows: DataFrame, product_contracts: DataFrame
) -> DataFrame:
    """Left join each order row to all matching product contract rows."""
    intervals = _select_coverage_intervals(product_contracts)
    stats = compute_item_stats(order_rows)
    return _select_evidence_columns(
        interval_join(order_rows.select(*ORDER_KEY), intervals, ITEM_KEY, stats)
    )


def build_uncovered_evidence(
    order_rows: DataFrame, product_contracts: DataFrame
) -> DataFrame:
    """Return the rows of :func:`build_product_evidence` with a null contract id."""
    intervals = _select_coverage_intervals(product_contracts)
    stats = compute_item_stats(order_rows)
    joined = uncovered_join(
        order_rows.select(*ORDER_KEY), intervals, ITEM_KEY, stats, "contract_id"
    )
    return _select_evidence_columns(joined)


def build_report_evidence(
    inputs: ReportInputs, keyword: str, report_day: date
) -> DataFrame:
    """Build one day's product evidence, joining active agreements where the contract id is null."""
    order_rows = filter_partner_rows(
        inputs.service_orders, keyword, DayRange(report_day, report_day)
    )
    order_rows = inputs.repeatable(order_rows.select(*ORDER_KEY))
    stats = compute_item_and_customer_stats(order_rows)

    def prune_and_materialize(intervals: DataFrame) -> DataFrame:
        """Prune irrelevant intervals and materialize the rest, which the joins read repeatedly."""
        return materialize(prune_intervals(intervals, order_rows, CUSTOMER_KEY, stats))

    product_intervals = prune_and_materialize(
        _select_coverage_intervals(inputs.product_contracts)
    )
    agreements = get_agreement_intervals(inputs.customer_contracts).selectExpr(
        "customer_id",
        "customer_id AS customer_key",
        "agreement_suffix",
        FIRST_DAY,
        LAST_DAY,
    )
    return interval_join(
        _select_evidence_columns(
            interval_join(order_rows, product_intervals, ITEM_KEY, stats)
        ),
        prune_and_materialize(agreements),
        CUSTOMER_KEY,
        stats,
        guard=F.col("product_contract_id").isNull(),
    ).withColumnsRenamed({FIRST_DAY: "start_date", LAST_DAY: "expire_date"})


def join_interval_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order row to its item's product contracts active on the creation date."""
    return build_product_evidence(*load_orders_and_contracts(spark, data_dir))


def join_interval_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows that match no product contract or match one with a null id."""
    return build_uncovered_evidence(*load_orders_and_contracts(spark, data_dir))


def join_interval_fallback(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, as_of: date = AS_OF
) -> DataFrame:
    """Return a daily report's evidence from product contracts, falling back to agreements."""
    inputs = ReportInputs.from_folder(spark, data_dir)
    return build_report_evidence(inputs, keyword, get_report_day(spark, as_of))


PRODUCT_EVIDENCE_SQL = f"""
SELECT {terms.ORDER_KEY_LIST}, contract_id AS product_contract_id,
       product_start_date, product_end_date
FROM service_orders o LEFT JOIN product_contracts p ON {terms.MATCHES}
"""

UNCOVERED_EVIDENCE_SQL = f"{PRODUCT_EVIDENCE_SQL} WHERE contract_id IS NULL"

REPORT_EVIDENCE_SQL = f"""
SELECT o.*, customer_key, agreement_suffix, start_date, expire_date
FROM ({PRODUCT_EVIDENCE_SQL} WHERE {terms.IS_PARTNER} AND {terms.ON_REPORT_DAY}) o
LEFT JOIN customer_contracts c ON {terms.IS_ACTIVE} AND product_contract_id IS NULL
"""
