"""Test streaming jobs against late data, duplicates, restarts and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from gapsight.loads.contract_merge import line_states_table, rejected_changes_table
from gapsight.sources.tables import ReportInputs
from gapsight.storage import files
from gapsight.streaming.contract_state import to_line_states, start_contract_state
from gapsight.streaming.episodes import filter_repeat_episodes, start_gap_episodes
from gapsight.streaming.gap_report import start_gap_report
from gapsight.streaming.job import read_stream
from gapsight.streaming.open_gaps import start_open_gaps
from gapsight.streaming.unit_counts import start_unit_counts
from tests.support import (
    make_agreement,
    make_change,
    make_contract,
    day,
    make_df,
    write_landing_file,
    order,
    collect_sorted,
)


class StreamJobHarness:
    """Manage a job's landing and output directories. Each run restarts from the checkpoint."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = base_dir
        self.monkeypatch = monkeypatch
        self.job_dir = f"{base_dir}/job"

    def deliver(self, table_name, *rows):
        write_landing_file(self.folder / table_name, table_name, rows)

    def stream(self, table_name):
        return read_stream(self.spark, str(self.folder / table_name), table_name)

    def stop_twice(self, start_job, table_name):
        """Fail a batch just before it commits to ``table_name``, then fail its retry just after."""
        original_touch = files.touch

        def fail_before_commit(spark, path):
            if path.startswith(f"{self.job_dir}/{table_name}/"):
                raise OSError("stopped")
            original_touch(spark, path)

        def fail_after_commit(spark, path):
            original_touch(spark, path)
            if path.startswith(f"{self.job_dir}/{table_name}/"):
                raise OSError("stopped")

        for failing_touch in (fail_before_commit, fail_after_commit):
            with self.monkeypatch.context() as patched:
                patched.setattr(files, "touch", failing_touch)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_job().result()


@pytest.fixture
def stage(spark, tmp_path, monkeypatch):
    return StreamJobHarness(spark, tmp_path, monkeypatch)


@pytest.fixture
def cover(spark):
    return make_df(spark, "product_contracts", [make_contract(10, customer=2)])


def test_gap_report_deduplicates_and_includes_late_rows(spark, stage, cover):
    def start_job():
        agreements_df = make_df(spark, "customer_contracts", [make_agreement(1, 4)])
        inputs = ReportInputs(stage.stream("service_orders"), cover, agreements_df)
        return start_gap_report(inputs, "partner", stage.job_dir)

    stage.deliver(
        "service_orders",
        order(1),
        order(1),
        order(2, customer=2),
        order(9, created=None),
    )
    assert collect_sorted(start_job().result(), "order_no") == [(1,)]

    duplicate_order = order(1, loaded_at="2024-03-09")
    late_order = order(3, created="2019-01-01")
    stage.deliver(
        "service_orders", duplicate_order, late_order, order(1, status_code="DONE")
    )
    stage.stop_twice(start_job, "report")
    report = collect_sorted(
        start_job().result(), "order_no", "status_code", "min_agreement_suffix"
    )
    assert report == [(1, "DONE", 4), (1, None, 4), (3, None, None)]


def test_unit_counts_include_each_record_exactly_once(stage, cover):
    def start_job():
        return start_unit_counts(
            stage.stream("service_orders"), cover, "partner", stage.job_dir
        )

    stage.deliver("service_orders", order(1), order(2, customer=2))
    assert collect_sorted(start_job().result()) == [(day("2024-02-29"), None, 2, 1)]

    late_order = order(3, created="2019-01-01", service_unit_no="7")
    stage.deliver(
        "service_orders",
        order(1, loaded_at="2024-03-09"),
        order(1, brand_name=""),
        late_order,
    )
    stage.stop_twice(start_job, "counts")
    counts = collect_sorted(start_job().result())
    assert counts == [(day("2019-01-01"), "7", 1, 1), (day("2024-02-29"), None, 3, 2)]


def test_late_contracts_close_open_and_reclassify_gaps(stage):
    def start_job():
        streams = stage.stream("service_orders"), stage.stream("product_contracts")
        return start_open_gaps(*streams, "partner", stage.job_dir)

    stage.deliver("service_orders", *(order(n, customer=n) for n in (1, 2, 3)))
    stage.deliver(
        "product_contracts",
        make_contract(20, customer=2),
        make_contract(40, customer=4),
    )
    assert collect_sorted(start_job().result(), "order_no", "gap_kind") == [
        (1, "no_match"),
        (3, "no_match"),
    ]

    stage.deliver("service_orders", order(4, customer=4), order(5, customer=None))
    stage.deliver(
        "product_contracts",
        make_contract(10),
        make_contract(None, 2),
        make_contract(None, 3),
    )
    stage.stop_twice(start_job, "contracts")
    stage.stop_twice(start_job, "gaps")
    assert collect_sorted(start_job().result(), "order_no", "gap_kind") == [
        (2, "unidentified_contract"),
        (3, "unidentified_contract"),
        (5, "no_match"),
    ]


def test_stale_changes_do_not_overwrite_state_or_restore_deleted_lines(spark, stage):
    def start_job():
        return start_contract_state(
            stage.stream("product_contract_changes"), stage.job_dir
        )

    invalid_change = make_change(3, "", "2024-03-25")
    stage.deliver(
        "product_contract_changes",
        make_change(1, "delete", "2024-03-20", contract_id=1, end="2030-01-01"),
        make_change(7, "upsert", "2024-03-20", contract_id=2, end="2025-01-01"),
        invalid_change,
    )
    start_job().result()

    stage.deliver(
        "product_contract_changes",
        make_change(4, "upsert", "2024-03-19", contract_id=1),
        make_change(5, "delete", "2024-03-20", contract_id=2),
        make_change(6, "upsert", "2024-03-01", contract_id=3),
        invalid_change,
    )
    stage.stop_twice(start_job, "quarantine")
    line_states_df = to_line_states(start_job().result())
    assert collect_sorted(
        line_states_df, "contract_id", "change_id", "is_deleted", "product_end_date"
    ) == [
        (1, 1, True, None),
        (2, 7, False, day("2025-01-01")),
        (3, 6, False, None),
    ]
    assert collect_sorted(
        rejected_changes_table(spark, stage.job_dir).read(), "change_id"
    ) == [(3,)]


def test_late_gap_merges_two_episodes(stage, cover):
    def start_job():
        return start_gap_episodes(
            stage.stream("service_orders"), cover, "partner", stage.job_dir
        )

    def run_and_collect_episodes():
        rows = collect_sorted(
            filter_repeat_episodes(start_job().result()),
            "first_date",
            "last_date",
            "gap_count",
        )
        return [
            (f"{first:%m-%d}", f"{last:%m-%d}", count) for first, last, count in rows
        ]

    def make_gap_orders(*days):
        return [order(None, created=f"2024-{month_day}") for month_day in days]

    stage.deliver(
        "service_orders", *make_gap_orders("01-01", "01-02", "01-30", "01-31", "02-15")
    )
    assert run_and_collect_episodes() == [("01-01", "01-02", 2), ("01-30", "01-31", 2)]

    stage.deliver("service_orders", *make_gap_orders("01-16", "01-01"))
    stage.stop_twice(start_job, "episodes")
    assert run_and_collect_episodes() == [("01-01", "01-31", 5)]


def test_start_fails_when_tables_exist_without_checkpoint(spark, stage):
    changes = [make_change(1, "upsert", "2024-03-20")]
    line_states_table(spark, stage.job_dir).commit(
        make_df(spark, "product_contract_changes", changes)
    )
    stage.deliver("product_contract_changes", *changes)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        start_contract_state(stage.stream("product_contract_changes"), stage.job_dir)


def test_job_with_trigger_interval_keeps_running(spark, stage):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    stage.deliver("product_contract_changes", make_change(1, "upsert", "2024-03-20"))
    job = start_contract_state(
        stage.stream("product_contract_changes"), stage.job_dir, "1 second"
    )
    try:
        job.query.processAllAvailable()
        stage.deliver(
            "product_contract_changes", make_change(2, "upsert", "2024-03-21")
        )
        job.query.processAllAvailable()
        assert collect_sorted(job.table.read(), "change_id") == [(2,)]
    finally:
        job.query.stop()
    assert spark.conf.get(provider_key) == original_provider
