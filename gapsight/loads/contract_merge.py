"""Apply the change feed to the product contract table that the report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsight.plans import sql_terms as terms
from gapsight.plans.changes import (
    CONTRACT_DATES,
    apply_changes,
    is_valid_change,
    get_latest_changes,
)
from gapsight.plans.contracts import CONTRACT_LINE_KEY
from gapsight.schemas import (
    BIGINT,
    PRODUCT_CONTRACT_CHANGES,
    PRODUCT_CONTRACTS,
    conform_to_schema,
    schema_of,
)
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import new_scratch_path
from gapsight.storage.versioned import MergePolicy, VersionedTable

MERGED_CONTRACTS = schema_of(*PRODUCT_CONTRACTS, change_id=BIGINT)


def line_states_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the table holding the latest valid change for each contract line.

    Deletes are kept as tombstones so that an older upsert cannot restore a deleted line.
    """
    path = f"{job_dir}/lines"
    merge_policy = MergePolicy(greatest=["changed_at", "change_id"])
    return VersionedTable(
        spark,
        path,
        PRODUCT_CONTRACT_CHANGES,
        CONTRACT_LINE_KEY,
        settlement=merge_policy,
    )


def rejected_changes_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the quarantine table for invalid changes."""
    return VersionedTable(
        spark, f"{job_dir}/quarantine", PRODUCT_CONTRACT_CHANGES, ["change_id"]
    )


def merged_contracts_table(spark: SparkSession, job_dir: str) -> VersionedTable:
    """Return the product contract table with all changes to date applied."""
    return VersionedTable(spark, f"{job_dir}/contracts", MERGED_CONTRACTS)


def merge_contract_changes(
    product_contracts: DataFrame, changes: DataFrame, job_dir: str
) -> str:
    """Apply ``changes`` and all previously merged changes to a copy of ``product_contracts``.

    Returns the Parquet directory of the merged table. Changes may be duplicated or arrive out of
    order, including across merges.
    """
    spark = changes.sparkSession
    changes = conform_to_schema(changes, "product_contract_changes")
    rejected_changes_table(spark, job_dir).commit(
        changes.filter(~is_valid_change()).distinct()
    )

    line_states = line_states_table(spark, job_dir)
    line_states.commit(get_latest_changes(changes))
    merged = apply_changes(
        conform_to_schema(product_contracts, "product_contracts"), line_states.read()
    )
    return merged_contracts_table(spark, job_dir).replace(merged)


def product_contract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product contracts after applying the pending upserts and deletes."""
    merged_dir = merge_contract_changes(
        load_table(spark, data_dir, "product_contracts"),
        load_table(spark, data_dir, "product_contract_changes"),
        new_scratch_path(spark, "contract-merge"),
    )
    merged = spark.read.schema(MERGED_CONTRACTS).parquet(merged_dir)
    return merged.select(*CONTRACT_LINE_KEY, *CONTRACT_DATES, "change_id")


MERGED_CONTRACTS_SQL = f"""
SELECT contract_id, customer_key, item_suffix, product_start_date, product_end_date,
       NULL::BIGINT AS change_id
FROM product_contracts ANTI JOIN {terms.LAST_CHANGES} USING (contract_id, customer_key, item_suffix)
UNION ALL
SELECT contract_id, customer_key, item_suffix, product_start_date, product_end_date, change_id
FROM {terms.LAST_CHANGES} WHERE change_type = 'upsert'
"""
