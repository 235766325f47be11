"""Resolve third-party accounts that were merged into other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import KEYWORD
from gapsight.operators.graph import find_chain_ends
from gapsight.plans import sql_terms as terms
from gapsight.plans.verdicts import gap_count_aggregates, classify_records
from gapsight.sources.tables import load_orders_and_contracts, load_table


def get_account_successors(service_orders: DataFrame) -> DataFrame:
    """Return each account id with the other id it was most recently merged into, or null."""
    original_id = F.col("original_third_party_id")
    combined_id = F.col("combined_third_party_id")
    merge_record = F.when(
        original_id != combined_id,
        F.struct("loaded_at", combined_id.alias("successor")),
    )
    account_entries = F.array(
        F.struct(original_id.alias("third_party_id"), merge_record.alias("claim")),
        F.struct(combined_id.alias("third_party_id"), F.lit(None).alias("claim")),
    )
    return (
        service_orders.select(F.inline(account_entries))
        .dropna(subset="third_party_id")
        .groupBy("third_party_id")
        .agg(F.max("claim")["successor"].alias("successor"))
    )


def resolve_accounts(service_orders: DataFrame) -> DataFrame:
    """Resolve each account id to the final id in its successor chain, or null if it hits a cycle."""
    chains = find_chain_ends(
        get_account_successors(service_orders), "third_party_id", "successor"
    )
    return chains.select(
        F.col("node").alias("third_party_id"),
        F.col("end").alias("final_id"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("is_circular"),
    )


def count_gaps_per_account(
    service_orders: DataFrame, product_contracts: DataFrame, keyword: str
) -> DataFrame:
    """Count the partner's records and gaps by the final id of their original account.

    An id that leads into a cycle maps to itself. ``named_ids`` counts the ids rolled up per account.
    """
    id_col = "original_third_party_id"
    counts_by_id = (
        classify_records(
            service_orders.dropna(subset=id_col), product_contracts, keyword, id_col
        )
        .groupBy(F.col(id_col).alias("third_party_id"))
        .agg(*gap_count_aggregates("record_count"))
    )
    return (
        counts_by_id.join(resolve_accounts(service_orders), "third_party_id")
        .groupBy(
            F.coalesce("final_id", "third_party_id").alias("account_id"), "is_circular"
        )
        .agg(
            F.count("*").alias("named_ids"),
            F.sum("record_count").alias("record_count"),
            F.sum("gap_count").alias("gap_count"),
        )
    )


def third_party_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each third-party account to its final id so gaps can be attributed to one account."""
    return resolve_accounts(load_table(spark, data_dir, "service_orders"))


def gaps_by_final_account(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Count uncovered orders per third-party account, rolling up merged accounts."""
    return count_gaps_per_account(*load_orders_and_contracts(spark, data_dir), keyword)


RESOLVED_ACCOUNTS_SQL = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT unnest([original_third_party_id, combined_third_party_id]) AS id
    FROM service_orders
),
successors AS (
    SELECT original_third_party_id AS id, combined_third_party_id AS successor
    FROM service_orders WHERE id <> successor
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, successor DESC) = 1
),
resolved AS (
    SELECT id, id AS final_id, 0 AS hops FROM ids ANTI JOIN successors USING (id)
    UNION ALL
    SELECT s.id, final_id, hops + 1 FROM resolved JOIN successors s ON s.successor = resolved.id
)
SELECT id AS third_party_id, final_id, hops, final_id IS NULL AS is_circular
FROM ids LEFT JOIN resolved USING (id) WHERE id IS NOT NULL
"""

GAPS_PER_ACCOUNT_SQL = f"""
SELECT coalesce(final_id, third_party_id) AS account_id, is_circular,
       count(DISTINCT third_party_id) AS named_ids,
       count(*) AS record_count, count(*) FILTER (is_gap) AS gap_count
FROM {terms.JUDGED_RECORDS}
JOIN ({RESOLVED_ACCOUNTS_SQL}) ON third_party_id = original_third_party_id
GROUP BY ALL
"""
