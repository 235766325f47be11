"""Test the output of the report jobs."""

from pathlib import Path

import pytest
from gapsight.reports.moments import build_point_in_time_reports
from gapsight.schemas import REPORT_COLUMNS
from gapsight.storage import files
from tests.support import (
    make_agreement,
    make_change,
    make_contract,
    day,
    make_df,
    parse_timestamp,
    order,
    report_inputs,
    collect_sorted,
)

HEADER = ",".join(REPORT_COLUMNS) + "\n"
FIRST = day("2024-02-27")
SECOND = day("2024-02-28")
THIRD = day("2024-02-29")
NEXT_MORNING = day("2024-03-01")
ORDERS = [
    order(n, customer=n, created=d)
    for n, d in enumerate((FIRST, SECOND, THIRD), start=1)
]


def test_point_in_time_report_uses_data_as_of_each_timestamp(spark):
    orders = [order(1), order(2, customer=2, loaded_at="2024-03-20")]
    inputs = report_inputs(
        spark, orders, [make_contract(1)], [make_agreement(1, 4, loaded="2024-03-22")]
    )
    changes_df = make_df(
        spark, "product_contract_changes", [make_change(1, "delete", "2024-03-21")]
    )
    as_of_timestamps = [parse_timestamp(f"2024-03-{n}") for n in (19, 20, 21, 22)]
    reports_df = build_point_in_time_reports(
        inputs, changes_df, "partner", THIRD, as_of_timestamps
    )
    actual = collect_sorted(reports_df, "known_at", "order_no", "min_agreement_suffix")
    assert [(known_at.day, *row) for known_at, *row in actual] == [
        (20, 2, None),
        (21, 1, None),
        (21, 2, None),
        (22, 1, 4),
        (22, 2, None),
    ]
