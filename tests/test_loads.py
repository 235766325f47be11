"""Tests that loads are idempotent and independent of batch order."""

from pathlib import Path

import pytest

from gapsight.loads import current_orders, gap_cases, orders_by_day
from gapsight.loads.batches import split_by_load_day
from gapsight.loads.contract_merge import (
    merge_contract_changes,
    merged_contracts_table,
    rejected_changes_table,
)
from gapsight.quality.validation import failures_table, validate_inputs
from gapsight.schemas import SchemaError
from gapsight.sources.catalog import create_scratch_database
from gapsight.sources.tables import load_orders_and_contracts, load_table
from gapsight.storage.versioned import VersionedTable
from tests.support import (
    make_agreement,
    assert_matches_sql,
    make_change,
    make_contract,
    day,
    make_df,
    parse_timestamp,
    order,
    get_query_plan,
    report_inputs,
    collect_sorted,
)

BATCH_BOUNDARIES = [day("2024-01-10"), day("2024-02-20")]


def reorder_with_replay(batches):
    return [batches[n] for n in (2, 0, 1, 0)]


@pytest.fixture
def order_table(spark):
    return f"{create_scratch_database(spark)}.orders"


def test_partitioned_load_deduplicates_rows_keeping_earliest_loaded_at(
    spark, order_table
):
    def load_batch(*rows):
        orders_by_day.load_orders(make_df(spark, "service_orders", rows), order_table)

    def make_order(order_no, created, loaded_day):
        return order(order_no, created=created, loaded_at=f"2024-03-0{loaded_day}")

    load_batch(
        make_order(1, "2024-02-01", 5), make_order(2, None, 5), make_order(3, None, 5)
    )
    initial_partition_files = {
        f for f in spark.table(order_table).inputFiles() if "2024-02-01" in f
    }
    late_batch = [
        make_order(1, "2024-02-01", 9),
        make_order(4, "2024-02-01", 9),
        make_order(2, None, 1),
    ]
    for _ in range(2):
        load_batch(*late_batch)

    stored_df = spark.table(order_table)
    expected = [
        (n, parse_timestamp(f"2024-03-0{d}"))
        for n, d in [(1, 5), (2, 1), (3, 5), (4, 9)]
    ]
    assert collect_sorted(stored_df, "order_no", "loaded_at") == expected
    assert initial_partition_files <= set(stored_df.inputFiles())
    plan = get_query_plan(stored_df.filter("created_date = '2024-02-01'"), "formatted")
    assert "PartitionFilters: [isnotnull(created_date" in plan


def test_table_not_partitioned_by_created_date_is_rejected(spark, order_table):
    orders_df = make_df(spark, "service_orders", [order(1)])
    orders_df.write.saveAsTable(order_table)
    with pytest.raises(SchemaError, match="partitioned by created_date"):
        orders_by_day.load_orders(orders_df, order_table)


def test_partitioned_load_handles_out_of_order_batches(spark, small_dir, order_table):
    orders_df = load_table(spark, small_dir, "service_orders")
    for batch_df in reorder_with_replay(split_by_load_day(orders_df, BATCH_BOUNDARIES)):
        orders_by_day.load_orders(batch_df, order_table)
    summary_df = orders_by_day.summarize_loads(orders_df, spark.table(order_table))
    assert_matches_sql(summary_df, orders_by_day.LOAD_SUMMARY_SQL, small_dir)


def test_order_upsert_handles_out_of_order_batches(spark, awkward_dir, tmp_path):
    orders_df = load_table(spark, awkward_dir, "service_orders")
    for batch_df in reorder_with_replay(split_by_load_day(orders_df, BATCH_BOUNDARIES)):
        current_orders.upsert_orders(batch_df, str(tmp_path))

    stored_df = current_orders.current_orders_table(spark, str(tmp_path)).read()
    state_df = stored_df.select(
        "order_no", *current_orders.PRECEDENCE, "first_loaded_at"
    )
    assert_matches_sql(state_df, current_orders.CURRENT_ORDERS_SQL, awkward_dir)
    assert set(collect_sorted(stored_df, *orders_df.columns)) <= set(
        collect_sorted(orders_df)
    )
    quarantined_df = current_orders.unnumbered_orders_table(spark, str(tmp_path)).read()
    assert collect_sorted(quarantined_df) == collect_sorted(
        orders_df.filter("order_no IS NULL").distinct()
    )


def test_upsert_does_not_scan_target_table(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patched:
        patched.delattr(VersionedTable, "_scan")
        for status, status_date in [("DONE", "2024-03-02"), ("OPEN", "2024-03-01")]:
            version = order(
                1, status_code=status, status_date=status_date, loaded_at=status_date
            )
            current_orders.upsert_orders(
                make_df(spark, "service_orders", [version]), str(tmp_path)
            )
    stored_df = current_orders.current_orders_table(spark, str(tmp_path)).read()
    assert collect_sorted(stored_df, "status_code", "first_loaded_at") == [
        ("DONE", parse_timestamp("2024-03-01"))
    ]


def test_gap_case_merge_handles_out_of_order_batches(spark, awkward_dir, tmp_path):
    tables = load_orders_and_contracts(spark, awkward_dir)
    for batch in zip(
        *(reorder_with_replay(split_by_load_day(df, BATCH_BOUNDARIES)) for df in tables)
    ):
        gap_cases.merge_gap_cases(*batch, "partner", str(tmp_path))
    cases_df = gap_cases.gap_cases_table(spark, str(tmp_path)).read()
    assert_matches_sql(cases_df, gap_cases.CASES_SQL, awkward_dir)


def test_stale_change_does_not_overwrite_newer_or_restore_deleted_rows(spark, tmp_path):
    contracts_df = make_df(
        spark, "product_contracts", [make_contract(n) for n in (1, 1, 2, 3, 3, None)]
    )
    newer_changes = [
        make_change(11, "upsert", "2024-03-20", contract_id=1, end="2025-01-01"),
        make_change(12, "delete", "2024-03-20", contract_id=2),
        make_change(13, "DELETE", "2024-03-20", contract_id=3),
    ]
    older_changes = [
        make_change(20 + n, "upsert", "2024-03-19", contract_id=n) for n in (1, 2, 4)
    ]
    for changes in (newer_changes, older_changes + newer_changes[2:]):
        changes_df = make_df(spark, "product_contract_changes", changes)
        output_dir = merge_contract_changes(contracts_df, changes_df, str(tmp_path))

    year_end = day("2024-12-31")
    merged_df = merged_contracts_table(spark, str(tmp_path)).read()
    assert collect_sorted(
        merged_df, "contract_id", "product_end_date", "change_id"
    ) == [
        (1, day("2025-01-01"), 11),
        (3, year_end, None),
        (3, year_end, None),
        (4, None, 24),
        (None, year_end, None),
    ]
    assert Path(output_dir).is_dir() and collect_sorted(
        spark.read.parquet(output_dir)
    ) == collect_sorted(merged_df)
    assert collect_sorted(
        rejected_changes_table(spark, str(tmp_path)).read(), "change_id"
    ) == [(13,)]


def test_validation_writes_failing_rows_with_check_names(spark, tmp_path):
    invalid_contract = make_contract(None, start="2024-02-01", end="2024-01-31")
    inputs = report_inputs(
        spark,
        [
            order(1, call_type=""),
            order(2, item=None),
            order(2, item=None, loaded_at="2024-03-09"),
        ],
        [make_contract(1), invalid_contract],
        [make_agreement(1, 1, end=None)],
    )
    summary_df = validate_inputs(inputs, str(tmp_path))

    assert summary_df.count() == 18
    assert collect_sorted(summary_df.filter("failed_rows > 0")) == [
        ("customer_contracts", "null_end", 1, 1),
        ("product_contracts", "end_before_start", 1, 2),
        ("product_contracts", "null_contract_id", 1, 2),
        ("service_orders", "null_item", 2, 3),
        ("service_orders", "repeated_row", 1, 3),
    ]
    failures_df = failures_table(inputs, str(tmp_path), "service_orders").read()
    assert collect_sorted(failures_df, "order_no", "check_name") == [
        (2, "null_item"),
        (2, "repeated_row"),
    ]
