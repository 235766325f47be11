"""Test each named query against its reference SQL and check for non-scalable plan operators."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from gapsight.cover import (
    agreements,
    expiring,
    exposure,
    in_force,
    overlaps,
    spans,
    survival,
)
from gapsight.diagnosis import (
    change_impact,
    evidence,
    grace,
    late,
    nearest,
    plan_dates,
    reasons,
    status_paths,
    suffixes,
    unidentified,
    visits,
)
from gapsight.identity import customers, item_master, serials, third_parties
from gapsight.loads import (
    contract_history,
    contract_merge,
    current_orders,
    gap_cases,
    orders_by_day,
)
from gapsight.metrics import audit, backlog, booking, patterns, rates
from gapsight.quality import (
    customer_keys,
    drift,
    profile,
    validation,
    version_conflicts,
)
from gapsight.reports import digest, history, moments, partners, restatement, steps
from gapsight.sources import catalog
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    partners.gap_report_all_partners: partners.PARTNER_REPORTS_SQL,
    history.gap_report_csv_export: history.CSV_RECORDS_SQL,
    history.gap_report_archive_load: history.REPORT_HISTORY_SQL,
    restatement.gap_report_restatement: restatement.RESTATEMENT_SQL,
    digest.gap_report_digest: digest.DIGEST_SQL,
    moments.gap_report_as_of_moment: moments.POINT_IN_TIME_REPORTS_SQL,
    catalog.scan_table: catalog.ALL_SERVICE_ORDERS_SQL,
    steps.sink_csv: steps.ORDERS_FROM_CSV_SQL,
    steps.sink_dated_csv: steps.DATED_ORDERS_FROM_CSV_SQL,
    steps.project_columns: steps.ORDER_COLUMNS_SQL,
    steps.project_rename: steps.RENAMED_COLUMNS_SQL,
    steps.project_derived_table: steps.PARTNER_APPLIANCES_SQL,
    steps.filter_contains_ci: steps.KEYWORD_ROWS_SQL,
    steps.filter_previous_day: steps.PREVIOUS_DAY_ROWS_SQL,
    steps.filter_before_date: steps.EARLIER_ROWS_SQL,
    steps.filter_conjunction: steps.DAILY_SLICE_SQL,
    steps.filter_between: steps.CONTRACTS_IN_FORCE_SQL,
    steps.filter_is_null: steps.UNIDENTIFIED_CONTRACTS_SQL,
    evidence.join_interval_left: evidence.PRODUCT_EVIDENCE_SQL,
    evidence.join_interval_fallback: evidence.REPORT_EVIDENCE_SQL,
    evidence.join_interval_uncovered: evidence.UNCOVERED_EVIDENCE_SQL,
    steps.agg_min: steps.LOWEST_SUFFIX_SQL,
    steps.agg_group_all_columns: steps.DISTINCT_ROWS_SQL,
    steps.fn_upper: steps.UPPER_CALL_TYPES_SQL,
    steps.fn_current_date: steps.DUE_ORDERS_SQL,
    steps.fn_date_add: steps.RUN_DATES_SQL,
    steps.fn_date_label: steps.FILE_LABELS_SQL,
    spans.coverage_spans: spans.SPANS_SQL,
    spans.coverage_lapses: spans.LAPSES_SQL,
    overlaps.overlapping_contracts: overlaps.OVERLAPS_SQL,
    agreements.agreement_suffix_timeline: agreements.SUFFIX_TIMELINE_SQL,
    agreements.cover_outside_agreements: agreements.COVERAGE_WITHOUT_AGREEMENT_SQL,
    in_force.cover_in_force_daily: in_force.IN_FORCE_SQL,
    expiring.expiring_cover_worklist: expiring.EXPIRING_ITEMS_SQL,
    exposure.orders_per_covered_year: exposure.ORDER_RATE_BY_COVERAGE_AGE_SQL,
    survival.cover_survival_curve: survival.SURVIVAL_SQL,
    reasons.order_coverage_reasons: reasons.REASONS_SQL,
    nearest.gap_nearest_contracts: nearest.NEAREST_CONTRACTS_SQL,
    late.late_gap_orders: late.LATE_ARRIVING_GAPS_SQL,
    visits.cover_lost_before_visit: visits.UNCOVERED_VISITS_SQL,
    plan_dates.plan_dates_reconciliation: plan_dates.PLAN_DATES_SQL,
    suffixes.agreement_suffix_mismatches: suffixes.INVALID_AGREEMENTS_SQL,
    grace.grace_period_sensitivity: grace.GAPS_BY_RULE_SQL,
    change_impact.contract_change_impact: change_impact.GAP_STATUS_CHANGES_SQL,
    unidentified.unidentified_contract_worklist: unidentified.MISSING_IDS_SQL,
    status_paths.order_status_paths: status_paths.STATUS_PATHS_SQL,
    rates.daily_gap_rate: rates.DAILY_RATE_SQL,
    rates.gap_rate_cube: rates.RATE_CUBE_SQL,
    booking.top_gap_employees: booking.TOP_EMPLOYEES_SQL,
    booking.gap_spike_days: booking.SPIKES_SQL,
    backlog.gap_backlog_aging: backlog.BACKLOG_SQL,
    patterns.gap_attribute_patterns: patterns.PATTERNS_SQL,
    audit.gap_audit_sample: audit.AUDIT_SAMPLE_SQL,
    serials.serial_typo_pairs: serials.TYPO_PAIRS_SQL,
    serials.serial_cover_candidates: serials.COVERAGE_UNDER_OTHER_KEYS_SQL,
    customers.linked_customer_groups: customers.CUSTOMER_GROUPS_SQL,
    third_parties.third_party_id_resolution: third_parties.RESOLVED_ACCOUNTS_SQL,
    third_parties.gaps_by_final_account: third_parties.GAPS_PER_ACCOUNT_SQL,
    item_master.item_master_build: item_master.ITEM_MASTERS_SQL,
    orders_by_day.orders_by_day_load: orders_by_day.LOAD_SUMMARY_SQL,
    current_orders.current_orders_upsert: current_orders.CURRENT_ORDERS_SQL,
    contract_merge.product_contract_merge: contract_merge.MERGED_CONTRACTS_SQL,
    contract_history.contract_version_history: contract_history.VERSIONS_SQL,
    gap_cases.gap_case_merge: gap_cases.CASES_SQL,
    validation.input_validation: validation.VALIDATION_SQL,
    profile.input_column_profile: profile.PROFILE_SQL,
    customer_keys.customer_key_reconciliation: customer_keys.CUSTOMER_KEYS_SQL,
    version_conflicts.order_version_conflicts: version_conflicts.CONFLICTS_SQL,
    drift.order_feed_drift: drift.DRIFT_SQL,
}

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_plan_scales(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [name for name in NON_SCALABLE_OPERATORS if name in plan]


def run_and_check(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_plan_scales(result_df)
    if query in REFERENCE_SQL_BY_QUERY:
        assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], data_dir)
    else:
        assert result_df.isEmpty()
    return result_df


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every DataFrame a query writes, not just the result it reads back."""

    def wrap_with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_plan_scales(writer._df)
            return write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "saveAsTable", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                name,
                wrap_with_plan_check(getattr(DataFrameWriter, name)),
            )
        yield


@pytest.fixture(scope="module")
def checks(request, spark, checked_writes):
    """Run the selected test cases concurrently, since one small query uses only a few cores."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in selected_tests:
            query, tables = (
                test.callspec.params["query"],
                test.callspec.params["tables"],
            )
            data_dir = request.getfixturevalue(f"{tables}_dir")
            futures[query, tables] = pool.submit(
                run_and_check, spark.newSession(), query, data_dir
            )
        yield futures


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(checks, query, tables):
    checks.pop((query, tables)).result()
