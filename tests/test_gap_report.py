"""Tests for the gap report on handwritten edge cases and generated tables."""

from datetime import timedelta

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapsight.functions.dates import DayRange
from gapsight.schemas import SchemaError
from gapsight.sources.tables import ReportInputs
from tests.support import (
    make_agreement,
    make_contract,
    day,
    sort_rows,
    order,
    report_inputs,
)

LEAP_DAY = DayRange(day("2024-02-29"), day("2024-02-29"))
OUTCOME_COLUMNS = (
    "product_start_date",
    "product_end_date",
    "customer_key",
    "min_agreement_suffix",
)

# Each test case uses a separate customer whose ID matches the order number.
ORDERS = [
    *(order(n, customer=n) for n in (1, 2, 3, 4, 5, 6, 7, 10, 10, 11, 17, 18)),
    order(8, customer=None),
    order(9, customer=9, item=None),
    order(12, customer=12, call_type="x/Partner y"),
    order(13, customer=13, call_type="WARRANTY"),
    order(14, customer=14, call_type=None),
    order(15, customer=15, created="2024-03-01"),
    order(16, customer=16, created="2024-02-28"),
    order(18, customer=18, call_type="partner-plan"),
]
CONTRACTS = [
    make_contract(102, customer=2),
    make_contract(103, customer=3, start="2024-02-29"),
    make_contract(104, customer=4, end="2024-02-29"),
    make_contract(105, customer=5, end="2024-02-28"),
    make_contract(205, customer=5, start="2024-03-01"),
    make_contract(106, customer=6, item=2),
    make_contract(107, customer=7, end=None),
    make_contract(108, customer=None),
    make_contract(109, customer=9, item=None),
    make_contract(111, customer=11),
    make_contract(None, customer=11, end="2024-06-30"),
    make_contract(None, customer=11, start="2024-02-01", end="2024-06-30"),
    make_contract(117, customer=17),
    make_contract(217, customer=17, start="2024-02-01"),
]
AGREEMENTS = [
    make_agreement(6, 10),
    make_agreement(6, 9, start="2024-02-01"),
    make_agreement(6, 1, start="2023-01-01", end="2024-02-28"),
    make_agreement(7, 2, end=None),
    make_agreement(None, 3),
    make_agreement(9, 4, start="2024-02-29", end="2024-02-29"),
    make_agreement(12, None),
    make_agreement(17, 5),
]


@pytest.fixture
def inputs(spark):
    return report_inputs(spark, ORDERS, CONTRACTS, AGREEMENTS)


@pytest.mark.parametrize(
    "table, column, new_type, message",
    [
        ("service_orders", "brand_name", None, "lacks the columns brand_name"),
        ("service_orders", "created_date", "timestamp", "created_date must be a date"),
        ("customer_contracts", "expire_date", "string", "expire_date must be a date"),
        ("product_contracts", "loaded_at", "string", "loaded_at must be a timestamp"),
        ("product_contracts", "item_suffix", "string", "join keys differ"),
        ("customer_contracts", "customer_key", "string", "join keys differ"),
    ],
)
def test_invalid_schemas_are_rejected(inputs, table, column, new_type, message):
    tables = vars(inputs).copy()
    if new_type is None:
        tables[table] = tables[table].drop(column)
    else:
        tables[table] = tables[table].withColumn(column, F.col(column).cast(new_type))
    with pytest.raises(SchemaError, match=message):
        ReportInputs(**tables)


def build_reference_report(orders, contracts, agreements):
    def matches(left_key, right_key, created, start, end):
        all_non_null = None not in (*left_key, start, end)
        return all_non_null and left_key == right_key and start <= created <= end

    report_rows = set()
    for order_no, customer, item, created in orders:
        matched_contracts = [
            (contract_id, start, end)
            for contract_id, *join_key, start, end in contracts
            if matches([customer, item], join_key, created, start, end)
        ]
        active_suffixes = [
            s
            for c, s, *dates in agreements
            if matches([customer], [c], created, *dates)
        ]
        fallback = customer if active_suffixes else None, min(
            set(active_suffixes) - {None}, default=None
        )
        for contract_id, *dates in matched_contracts or [(None, None, None)]:
            if contract_id is None:
                report_rows.add((order_no, customer, item, created, *dates, *fallback))
    return sort_rows(report_rows)


YEAR = DayRange(day("2024-01-01"), day("2024-12-31"))
numbers = st.sampled_from([1, 1, 2, None])
days = st.sampled_from([0, 1, 63, 64, 127, 128, 300]).map(
    lambda n: YEAR.last - timedelta(days=n)
)
bounds = days | st.none()
