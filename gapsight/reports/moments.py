"""Rebuild a daily report from point-in-time snapshots of its inputs, to resolve disputes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.defaults import AS_OF, KEYWORD
from gapsight.functions.dates import DayRange, get_report_day
from gapsight.plans import sql_terms as terms
from gapsight.plans.changes import apply_changes, get_latest_changes
from gapsight.plans.gap_report import gap_report
from gapsight.schemas import TIMESTAMP, conform_to_schema
from gapsight.sources.tables import ReportInputs, load_table

# Noon on the run date, and three weeks later.
AS_OF_TIMESTAMPS = (datetime(2024, 3, 1, 12), datetime(2024, 3, 22, 12))


def build_point_in_time_reports(
    inputs: ReportInputs,
    changes: DataFrame,
    keyword: str,
    day: date,
    moments: Sequence[datetime],
) -> DataFrame:
    """Build the report for ``day`` as of each timestamp in ``moments``.

    The timestamp is prepended as ``known_at``. Only rows loaded and contract changes made at or
    before it are included. Nothing is written, so published reports are unchanged.
    """
    if not moments:
        raise ValueError("at least one moment is needed")
    changes = conform_to_schema(changes, "product_contract_changes")

    def build_report_as_of(timestamp: datetime) -> DataFrame:
        known_at = F.lit(timestamp.isoformat()).cast(TIMESTAMP)
        is_loaded = F.col("loaded_at") <= known_at
        latest_changes = get_latest_changes(
            changes.filter(F.col("changed_at") <= known_at)
        )
        snapshot = type(inputs)(
            inputs.service_orders.filter(is_loaded),
            apply_changes(inputs.product_contracts.filter(is_loaded), latest_changes),
            inputs.customer_contracts.filter(is_loaded),
        )
        return gap_report(snapshot, keyword, DayRange(day, day)).select(
            known_at.alias("known_at"), "*"
        )

    return reduce(DataFrame.union, map(build_report_as_of, sorted(set(moments))))


def gap_report_as_of_moment(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    as_of: date = AS_OF,
    moments: Sequence[datetime] = AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Return the previous day's gap report as of each timestamp, with contract changes applied."""
    inputs = ReportInputs.from_folder(spark, data_dir)
    changes = load_table(spark, data_dir, "product_contract_changes")
    return build_point_in_time_reports(
        inputs, changes, keyword, get_report_day(spark, as_of), moments
    )


POINT_IN_TIME_REPORTS_SQL = " UNION ALL ".join(f"""(
    WITH service_orders AS (FROM main.service_orders WHERE loaded_at <= '{timestamp}'),
    customer_contracts AS (FROM main.customer_contracts WHERE loaded_at <= '{timestamp}'),
    product_contract_changes AS (FROM main.product_contract_changes WHERE changed_at <= '{timestamp}'),
    product_contracts AS (
        FROM (FROM main.product_contracts WHERE loaded_at <= '{timestamp}')
        ANTI JOIN {terms.LAST_CHANGES} USING (contract_id, customer_key, item_suffix)
        UNION ALL BY NAME
        FROM {terms.LAST_CHANGES} WHERE change_type = 'upsert'
    )
    SELECT TIMESTAMP '{timestamp}' AS known_at, * FROM {terms.DAILY_REPORT}
    )""" for timestamp in AS_OF_TIMESTAMPS)
