"""Orders that reference an inactive or unknown agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.functions.predicates import all_not_null
from gapsight.operators.interval_joins import (
    compute_fact_stats,
    with_match_flags,
    with_min_value,
)
from gapsight.operators.skew import salted_join
from gapsight.operators.spans import merge_intervals
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import (
    get_agreement_intervals,
    get_agreement_periods,
    rename_to_order_keys,
)
from gapsight.plans.orders import CUSTOMER_KEY, filter_partner_rows
from gapsight.sources.tables import load_table

_AGREEMENT_KEY = ("customer_id", "order_agreement_suffix")
_ORDER_AGREEMENT_KEY = ("order_no", *_AGREEMENT_KEY, "created_date")


def find_invalid_agreements(
    service_orders: DataFrame, customer_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per order and referenced agreement that was not active on the creation date.

    ``finding`` is ``not_active`` if the agreement exists for the customer, otherwise ``not_found``.
    Each row also includes the number of active agreements and their minimum suffix.
    """
    order_rows = filter_partner_rows(service_orders, keyword).filter(
        all_not_null(*_AGREEMENT_KEY)
    )
    stats = compute_fact_stats(order_rows, "created_date", _AGREEMENT_KEY, CUSTOMER_KEY)
    intervals = get_agreement_intervals(customer_contracts).withColumnRenamed(
        "agreement_suffix", "order_agreement_suffix"
    )

    agreement_refs = order_rows.select(*_ORDER_AGREEMENT_KEY).distinct()
    invalid_refs = with_match_flags(
        agreement_refs, intervals, _AGREEMENT_KEY, stats, {"valid": F.lit(True)}
    ).filter("NOT valid")
    known_agreements = (
        intervals.select(*_AGREEMENT_KEY)
        .distinct()
        .withColumn("finding", F.lit("not_active"))
    )
    findings = salted_join(
        invalid_refs,
        known_agreements,
        _AGREEMENT_KEY,
        "left",
        left_hot=stats.hot(_AGREEMENT_KEY),
    )

    # Merging leaves at most one interval per suffix on any day, so interval and suffix counts match.
    periods = get_agreement_periods(customer_contracts).dropna(
        subset="agreement_suffix"
    )
    spans = merge_intervals(
        rename_to_order_keys(periods), [*CUSTOMER_KEY, "agreement_suffix"]
    )
    return with_min_value(
        findings, spans, CUSTOMER_KEY, stats, "agreement_suffix", "active"
    ).select(
        *_ORDER_AGREEMENT_KEY,
        F.coalesce("finding", F.lit("not_found")).alias("finding"),
        F.col("active").alias("active_agreements"),
        F.col("agreement_suffix").alias("min_agreement_suffix"),
    )


def agreement_suffix_mismatches(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return partner orders that reference an invalid agreement, with the minimum active suffix."""
    orders = load_table(spark, data_dir, "service_orders")
    return find_invalid_agreements(
        orders, load_table(spark, data_dir, "customer_contracts"), keyword
    )


_FROM_ACTIVE_AGREEMENTS = f"FROM customer_contracts c WHERE {terms.IS_ACTIVE}"

INVALID_AGREEMENTS_SQL = f"""
SELECT o.*,
       CASE WHEN EXISTS (
           SELECT 1 FROM customer_contracts
           WHERE customer_key = customer_id AND agreement_suffix = order_agreement_suffix
       ) THEN 'not_active' ELSE 'not_found' END AS finding,
       (SELECT count(DISTINCT agreement_suffix) {_FROM_ACTIVE_AGREEMENTS}) AS active_agreements,
       (SELECT min(agreement_suffix) {_FROM_ACTIVE_AGREEMENTS}) AS min_agreement_suffix
FROM (
    SELECT DISTINCT order_no, customer_id, order_agreement_suffix, created_date
    FROM {terms.PARTNER_ROWS} WHERE customer_id IS NOT NULL AND order_agreement_suffix IS NOT NULL
) o
WHERE NOT EXISTS (SELECT 1 {_FROM_ACTIVE_AGREEMENTS} AND agreement_suffix = order_agreement_suffix)
"""
