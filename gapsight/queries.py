"""Named query registry. Each query takes a session and a directory of ``<table>.parquet`` files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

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
from gapsight.identity import customers, item_master, linkage, serials, third_parties
from gapsight.loads import (
    contract_history,
    contract_merge,
    current_orders,
    extracts,
    gap_cases,
    orders_by_day,
)
from gapsight.metrics import (
    audit,
    backlog,
    booking,
    patterns,
    rate_change,
    rates,
    sketches,
)
from gapsight.models import gap_risk, gap_volume, lapse_risk
from gapsight.quality import (
    customer_keys,
    drift,
    profile,
    validation,
    version_conflicts,
)
from gapsight.reports import digest, history, moments, partners, restatement, steps
from gapsight.sources import catalog

_QUERIES = (
    partners.gap_report_all_partners,
    history.gap_report_csv_export,
    history.gap_report_archive_load,
    restatement.gap_report_restatement,
    digest.gap_report_digest,
    moments.gap_report_as_of_moment,
    catalog.scan_table,
    steps.sink_csv,
    steps.sink_dated_csv,
    steps.project_columns,
    steps.project_rename,
    steps.project_derived_table,
    steps.filter_contains_ci,
    steps.filter_previous_day,
    steps.filter_before_date,
    steps.filter_conjunction,
    steps.filter_between,
    steps.filter_is_null,
    evidence.join_interval_left,
    evidence.join_interval_fallback,
    evidence.join_interval_uncovered,
    steps.agg_min,
    steps.agg_group_all_columns,
    steps.fn_upper,
    steps.fn_current_date,
    steps.fn_date_add,
    steps.fn_date_label,
    spans.coverage_spans,
    spans.coverage_lapses,
    overlaps.overlapping_contracts,
    agreements.agreement_suffix_timeline,
    agreements.cover_outside_agreements,
    in_force.cover_in_force_daily,
    expiring.expiring_cover_worklist,
    exposure.orders_per_covered_year,
    survival.cover_survival_curve,
    reasons.order_coverage_reasons,
    nearest.gap_nearest_contracts,
    late.late_gap_orders,
    visits.cover_lost_before_visit,
    plan_dates.plan_dates_reconciliation,
    suffixes.agreement_suffix_mismatches,
    grace.grace_period_sensitivity,
    change_impact.contract_change_impact,
    unidentified.unidentified_contract_worklist,
    status_paths.order_status_paths,
    rates.daily_gap_rate,
    rates.gap_rate_cube,
    booking.top_gap_employees,
    booking.gap_spike_days,
    backlog.gap_backlog_aging,
    patterns.gap_attribute_patterns,
    audit.gap_audit_sample,
    rate_change.gap_rate_change_drivers,
    sketches.approx_gap_customers,
    sketches.approx_load_delay_quantiles,
    sketches.approx_frequent_gap_models,
    serials.serial_typo_pairs,
    serials.serial_cover_candidates,
    customers.linked_customer_groups,
    third_parties.third_party_id_resolution,
    third_parties.gaps_by_final_account,
    linkage.order_customer_linkage,
    item_master.item_master_build,
    extracts.order_extract_ingest,
    orders_by_day.orders_by_day_load,
    current_orders.current_orders_upsert,
    contract_merge.product_contract_merge,
    contract_history.contract_version_history,
    gap_cases.gap_case_merge,
    validation.input_validation,
    profile.input_column_profile,
    customer_keys.customer_key_reconciliation,
    version_conflicts.order_version_conflicts,
    drift.order_feed_drift,
    gap_risk.gap_risk_model,
    lapse_risk.lapse_risk_model,
    gap_volume.gap_volume_forecast,
)

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERIES
}
