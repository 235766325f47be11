"""Build an SCD Type 2 history of contract line dates for point-in-time coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.operators.ordered import OrderedGroups
from gapsight.plans import sql_terms as terms
from gapsight.plans.changes import CONTRACT_DATES, UPSERT, is_valid_change
from gapsight.plans.contracts import CONTRACT_LINE_KEY
from gapsight.sources.tables import load_table
from gapsight.storage.scratch import materialize, new_scratch_path
from gapsight.storage.versioned import VersionedTable

_CONTRACT_LINE_GROUPS = OrderedGroups(CONTRACT_LINE_KEY, ("changed_at", "change_id"))


def build_line_versions(changes: DataFrame) -> DataFrame:
    """Return one row per upsert that sets new dates on a line or reinserts it after a delete.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). ``valid_to`` and
    ``ended_by`` are the time and type of the change that closed it; both are null while it is open.
    """
    is_upsert = F.col("change_type") == UPSERT
    tracked_values = F.struct("change_type", *CONTRACT_DATES)
    ordered = _CONTRACT_LINE_GROUPS.sliced(changes.filter(is_valid_change()).distinct())
    is_noop = is_upsert & tracked_values.eqNullSafe(F.col("previous"))
    effective = materialize(
        _CONTRACT_LINE_GROUPS.with_previous(ordered, "previous", tracked_values)
        .filter(~is_noop)
        .drop("previous")
    )

    with_next_change = _CONTRACT_LINE_GROUPS.with_next(
        effective, "next", F.struct("changed_at", "change_type")
    )
    return (
        _CONTRACT_LINE_GROUPS.with_running_count(
            with_next_change, "version_no", is_upsert
        )
        .filter(is_upsert)
        .select(
            "change_id",
            *CONTRACT_LINE_KEY,
            *CONTRACT_DATES,
            F.col("version_no").cast("int"),
            F.col("changed_at").alias("valid_from"),
            F.col("next.changed_at").alias("valid_to"),
            F.col("next.change_type").alias("ended_by"),
        )
    )


def write_version_history(changes: DataFrame, table_dir: str) -> DataFrame:
    """Build the history of all ``changes``, write it to ``table_dir`` and return the table."""
    versions = build_line_versions(changes)
    table = VersionedTable(changes.sparkSession, table_dir, versions.schema)
    table.replace(versions)
    return table.read()


def contract_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each contract line's dates, with its validity period."""
    changes = load_table(spark, data_dir, "product_contract_changes")
    return write_version_history(changes, new_scratch_path(spark, "contract-history"))


_LINE_WINDOW_SQL = (
    "PARTITION BY contract_id, customer_key, item_suffix ORDER BY changed_at, change_id"
)

VERSIONS_SQL = f"""
WITH effective AS (
    SELECT * FROM {terms.VALID_CHANGES}
    WINDOW line AS ({_LINE_WINDOW_SQL})
    QUALIFY change_type = 'delete'
        OR lag(change_type) OVER line IS DISTINCT FROM 'upsert'
        OR lag(product_start_date) OVER line IS DISTINCT FROM product_start_date
        OR lag(product_end_date) OVER line IS DISTINCT FROM product_end_date
)
SELECT change_id, contract_id, customer_key, item_suffix, product_start_date, product_end_date,
       (count(*) FILTER (change_type = 'upsert') OVER line)::INT AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER line AS valid_to,
       lead(change_type) OVER line AS ended_by
FROM effective
WINDOW line AS ({_LINE_WINDOW_SQL})
QUALIFY change_type = 'upsert'
"""
