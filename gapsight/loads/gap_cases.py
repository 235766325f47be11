"""Maintain the gap case table: a case opens when an order arrives uncovered and closes when a
matching contract is loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import BATCH_BOUNDARIES, KEYWORD
from gapsight.loads.arrivals import ArrivalStore
from gapsight.loads.batches import split_by_load_day
from gapsight.operators.interval_joins import prune_intervals, with_min_value
from gapsight.plans import sql_terms as terms
from gapsight.plans.contracts import get_product_intervals
from gapsight.plans.orders import (
    ITEM_KEY,
    ORDER_KEY,
    ORDER_KEY_FIELDS,
    compute_item_stats,
    filter_partner_rows,
)
from gapsight.schemas import BIGINT, TEXT, TIMESTAMP, conform_to_schema, schema_of
from gapsight.sources.tables import load_orders_and_contracts
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import VersionedTable

CASES = schema_of(
    *ORDER_KEY_FIELDS,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    closing_contract_id=BIGINT,
    case_status=TEXT,
)


def gap_cases_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the gap case table stored under ``job_dir``."""
    return VersionedTable(spark, f"{job_dir}/cases", CASES, ORDER_KEY)


def build_gap_cases(orders: DataFrame, product_contracts: DataFrame) -> DataFrame:
    """Build a case for each order loaded before any matching contract with a non-null ID."""
    item_stats = compute_item_stats(orders)
    intervals_with_id = get_product_intervals(product_contracts).dropna(
        subset="contract_id"
    )
    intervals = prune_intervals(intervals_with_id, orders, ITEM_KEY, item_stats)
    intervals = intervals.withColumn(
        "first_cover", F.struct("loaded_at", "contract_id")
    )

    opened_at = F.col("loaded_at")
    closed_at = F.col("first_cover.loaded_at")
    return (
        with_min_value(orders, intervals, ITEM_KEY, item_stats, "first_cover")
        .filter(closed_at.isNull() | (closed_at > opened_at))
        .select(
            *ORDER_KEY,
            opened_at.alias("opened_at"),
            closed_at.alias("closed_at"),
            F.col("first_cover.contract_id").alias("closing_contract_id"),
            F.when(closed_at.isNull(), "open").otherwise("closed").alias("case_status"),
        )
    )


def merge_gap_cases(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str, job_dir: str
) -> None:
    """Merge a batch of orders and contracts, opening new cases and closing existing ones.

    Only cases affected by the batch are written. The merge is idempotent, and the result is
    independent of batch boundaries and batch order.
    """
    spark = service_orders.sparkSession
    partner_rows = filter_partner_rows(
        conform_to_schema(service_orders, "service_orders"), keyword
    )
    arrival_store = ArrivalStore(spark, job_dir)
    with arrival_store.receive(
        partner_rows, conform_to_schema(product_contracts, "product_contracts")
    ) as orders:
        cases = build_gap_cases(orders, arrival_store.contracts_for(orders))
        gap_cases_table(spark, job_dir).replace_matching(
            orders.filter("seen_before"), cases
        )


def gap_case_merge(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    borders: Sequence[date] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Merge all orders and contracts batch by batch and return the open and closed cases."""
    job_dir = new_scratch_path(spark, "gap-cases")
    batches = (
        split_by_load_day(df, borders)
        for df in load_orders_and_contracts(spark, data_dir)
    )
    for orders, contracts in zip(*batches):
        merge_gap_cases(orders, contracts, keyword, job_dir)
    return gap_cases_table(spark, job_dir).read()


CASES_SQL = f"""
SELECT {terms.ORDER_KEY_LIST}, o.loaded_at AS opened_at, p.loaded_at AS closed_at,
       contract_id AS closing_contract_id,
       CASE WHEN contract_id IS NULL THEN 'open' ELSE 'closed' END AS case_status
FROM {terms.ARRIVALS} o
LEFT JOIN product_contracts p ON {terms.MATCHES} AND contract_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {terms.ORDER_KEY_LIST} ORDER BY closed_at, contract_id) = 1
    AND (closed_at IS NULL OR closed_at > opened_at)
"""
