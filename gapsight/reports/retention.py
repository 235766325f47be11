"""Purge customers whose orders and contracts all predate a retention cutoff."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from gapsight.functions.dates import collect_distinct_days, is_in_days
from gapsight.functions.literals import empty_table
from gapsight.functions.predicates import is_true
from gapsight.operators.lookup import Lookup
from gapsight.schemas import DATE, REPORT, schema_of
from gapsight.sinks.archive import REPORT_DATE, ReportArchive
from gapsight.sources.tables import ReportInputs
from gapsight.storage.scratch import materialize
from gapsight.storage.versioned import VersionedTable

# Input table -> (customer column, retention date column, output row count column).
_INPUTS = {
    "service_orders": ("customer_id", "created_date", "order_rows"),
    "product_contracts": ("customer_key", "product_end_date", "product_contract_rows"),
    "customer_contracts": ("customer_key", "expire_date", "customer_contract_rows"),
}
_PURGE_KEY = "_erased"


def purged_table(inputs: ReportInputs, job_dir: str, table_name: str) -> VersionedTable:
    """Return the copy of an input table written by the latest purge in ``job_dir``."""
    schema = schema_of(*getattr(inputs, table_name).schema)
    return VersionedTable(inputs.spark, f"{job_dir}/{table_name}", schema)


def purge_customers(
    inputs: ReportInputs,
    archive: ReportArchive,
    cutoff: date,
    job_dir: str,
    report_schema: StructType = REPORT,
) -> DataFrame:
    """Purge expired customers from ``archive`` and write purged input tables to ``job_dir``.

    A customer is retained if any of their rows has a null date or a date on or after ``cutoff``.
    Rows with a null customer are also retained. The input files are not modified; their owner must
    replace them with the purged tables. Returns each purged ``customer_id`` with the number of
    rows removed from each table and from the reports.

    Only days containing a purged customer are rewritten. Their retained rows are staged first, so
    a rerun after an interruption can recover a partially overwritten day.
    """
    expired_customers = Lookup(_find_expired_customers(inputs, cutoff))

    def join_expired(df: DataFrame, customer_column: str, how: str) -> DataFrame:
        return expired_customers.join(
            df.withColumn(_PURGE_KEY, F.col(customer_column)), [_PURGE_KEY], how
        ).drop(_PURGE_KEY)

    for table_name, (customer_column, _, _) in _INPUTS.items():
        retained_rows = join_expired(
            getattr(inputs, table_name), customer_column, "left_anti"
        )
        purged_table(inputs, job_dir, table_name).replace(retained_rows)

    spark = inputs.spark
    pending_schema = schema_of(
        *report_schema, report_date=DATE, is_record=BooleanType()
    )
    pending_table = VersionedTable(spark, f"{job_dir}/pending_days", pending_schema)
    _write_pending(pending_table, archive, skipped=archive.finished_days(spark))

    records = archive.read(spark, report_schema)
    expired_rows = join_expired(records, "customer_id", "left_semi")
    removed_counts = materialize(
        expired_rows.groupBy("customer_id", REPORT_DATE).count()
    )
    if days := collect_distinct_days(removed_counts, REPORT_DATE):
        retained_rows = join_expired(
            records.filter(is_in_days(REPORT_DATE, days)), "customer_id", "left_anti"
        )
        day_markers = removed_counts.select(REPORT_DATE).distinct()
        retained_rows = retained_rows.withColumn("is_record", F.lit(True))
        pending_table.replace(
            retained_rows.unionByName(day_markers, allowMissingColumns=True)
        )
        _write_pending(pending_table, archive)

    report_counts = removed_counts.groupBy("customer_id").agg(
        F.sum("count").alias("report_rows")
    )
    input_counts = expired_customers.facts.withColumnRenamed(_PURGE_KEY, "customer_id")
    return input_counts.join(report_counts, "customer_id", "left").fillna(
        {"report_rows": 0}
    )


def _find_expired_customers(inputs: ReportInputs, cutoff: date) -> DataFrame:
    flagged_inputs = (
        getattr(inputs, table_name).select(
            F.col(customer_column).alias(_PURGE_KEY),
            is_true(F.col(date_column) < cutoff).alias("is_past"),
            F.lit(count_column).alias("counted_as"),
        )
        for table_name, (customer_column, date_column, count_column) in _INPUTS.items()
    )
    count_exprs = (
        F.count_if(F.col("counted_as") == name).alias(name)
        for *_, name in _INPUTS.values()
    )
    return (
        reduce(DataFrame.union, flagged_inputs)
        .dropna(subset=_PURGE_KEY)
        .groupBy(_PURGE_KEY)
        .agg(F.every("is_past").alias("is_past"), *count_exprs)
        .filter("is_past")
        .drop("is_past")
    )


def _write_pending(
    pending_table: VersionedTable,
    archive: ReportArchive,
    skipped: Collection[date] = (),
) -> None:
    """Overwrite the pending days in ``archive``, except ``skipped``, then truncate the table."""
    if pending_table.last_version() < 0:
        return
    pending_rows = pending_table.read()
    if days := [
        day
        for day in collect_distinct_days(pending_rows, REPORT_DATE)
        if day not in skipped
    ]:
        records = pending_rows.filter(
            F.col("is_record") & is_in_days(REPORT_DATE, days)
        ).drop("is_record")
        archive.write_days(records, REPORT_DATE, days)
    pending_table.replace(empty_table(pending_table.spark, pending_table.schema))
