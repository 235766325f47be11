"""Impact of pending contract changes on the gap reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.loads.contract_merge import MERGED_CONTRACTS_SQL
from gapsight.operators.interval_joins import with_match_flags
from gapsight.plans import sql_terms as terms
from gapsight.plans.changes import apply_changes, get_latest_changes
from gapsight.plans.contracts import get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    ORDER_KEY,
    compute_item_stats,
    filter_partner_rows,
)
from gapsight.plans.verdicts import is_gap
from gapsight.sources.tables import load_orders_and_contracts, load_table


def find_gap_status_changes(
    service_orders: DataFrame,
    product_contracts: DataFrame,
    changes: DataFrame,
    keyword: str,
) -> DataFrame:
    """Return one row per order whose gap status differs before and after applying ``changes``."""
    merged_contracts = apply_changes(product_contracts, get_latest_changes(changes))
    contract_versions = product_contracts.withColumn(
        "is_merged", F.lit(False)
    ).unionByName(
        merged_contracts.withColumn("is_merged", F.lit(True)), allowMissingColumns=True
    )
    is_merged = F.col("is_merged")
    has_id = F.col("contract_id").isNotNull()
    flag_conditions = {
        "with_id_before": ~is_merged & has_id,
        "without_id_before": ~is_merged & ~has_id,
        "with_id_after": is_merged & has_id,
        "without_id_after": is_merged & ~has_id,
    }
    partner_rows = filter_partner_rows(service_orders, keyword)
    orders = partner_rows.select(*ORDER_KEY).distinct()
    flagged = with_match_flags(
        orders,
        get_product_intervals(contract_versions),
        ITEM_KEY,
        compute_item_stats(partner_rows),
        flag_conditions,
    )

    gap_before = is_gap(F.col("with_id_before"), F.col("without_id_before"))
    gap_after = is_gap(F.col("with_id_after"), F.col("without_id_after"))
    effect = F.when(gap_after, "gap_opened").otherwise("gap_closed")
    return flagged.filter(gap_before != gap_after).select(
        *ORDER_KEY, effect.alias("effect")
    )


def contract_change_impact(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Find orders that pending contract changes would add to or remove from the gap reports."""
    changes = load_table(spark, data_dir, "product_contract_changes")
    return find_gap_status_changes(
        *load_orders_and_contracts(spark, data_dir), changes, keyword
    )


GAP_STATUS_CHANGES_SQL = f"""
WITH merged AS ({MERGED_CONTRACTS_SQL})
SELECT {terms.ORDER_KEY_LIST}, CASE WHEN is_gap THEN 'gap_closed' ELSE 'gap_opened' END AS effect
FROM {terms.JUDGED_ORDERS} o
WHERE is_gap <> {terms.is_gap_sql("merged")}
"""
