"""Test named queries on small inputs against hand-calculated results.

Dates without a year are MM-DD in 2024. By default, an order is created on 02-29 for item 1 of
customer 1.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from gapsight.queries import NAMED_QUERIES
from tests import support
from tests.support import make_change, sort_rows, collect_sorted, write_tables

EXAMPLES = {}


@dataclass
class Example:
    """Input rows and the ``expected`` output, filtered by ``where`` and projected to ``columns``."""

    columns: str
    expected: list
    orders: list = field(default_factory=list)
    contracts: list = field(default_factory=list)
    agreements: list = field(default_factory=list)
    changes: list = field(default_factory=list)
    where: str = "true"


def example(build):
    EXAMPLES[build.__name__] = build
    return build


def with_default_year(date_str):
    return f"2024-{date_str}" if date_str and date_str[2] == "-" else date_str


def order(order_no, customer=1, item=1, created="02-29", **others):
    overrides = {
        name: with_default_year(v) if name.endswith(("_date", "_at")) else v
        for name, v in others.items()
    }
    return support.order(
        order_no, customer, item, with_default_year(created), **overrides
    )


def cover(contract_id, start="01-01", end="12-31", customer=1, item=1, loaded="01-01"):
    return support.make_contract(
        contract_id,
        customer,
        item,
        with_default_year(start),
        with_default_year(end),
        with_default_year(loaded),
    )


def agreement(suffix, start="01-01", end="12-31", customer=1):
    return support.make_agreement(
        customer, suffix, with_default_year(start), with_default_year(end)
    )


def make_item_fields(serial, model="M"):
    return {"item_model_no": model, "item_serial_no": serial}


def make_account_fields(original_id, combined_id):
    return {
        "original_third_party_id": original_id,
        "combined_third_party_id": combined_id,
    }


@example
def coverage_spans():
    contiguous = [cover(1, end="01-10")] * 2 + [
        cover(2, "01-11", "01-20"),
        cover(3, "01-05", "01-06"),
    ]
    invalid = [
        cover(None, "01-21", "01-21"),
        cover(5, "01-21", None),
        cover(6, "01-22", "01-21"),
    ]
    return Example(
        "span_start span_end covered_days contract_count",
        [("01-01", "01-20", 20, 3), ("01-22", "01-22", 1, 1)],
        contracts=[*contiguous, *invalid, cover(1, "01-22", "01-22")],
    )


@example
def coverage_lapses():
    included_orders = [order(1, created="01-11")] * 2 + [order(2, created="01-14")]
    excluded_orders = [
        order(3, created="01-10"),
        order(4, created="01-12", call_type="OWN"),
    ]
    return Example(
        "lapse_start lapse_end lapse_days order_count",
        [("01-11", "01-14", 4, 2), ("01-21", "01-21", 1, 0)],
        [*included_orders, *excluded_orders],
        [
            cover(1, "01-01", "01-10"),
            cover(2, "01-15", "01-20"),
            cover(3, "01-22", "01-30"),
        ],
    )


@example
def overlapping_contracts():
    contract_lines = [
        cover(7, "01-01", "01-10"),
        cover(7, "01-09", "01-10"),
        cover(7, "01-20", "01-25"),
    ]
    return Example(
        "first_contract_id second_contract_id overlap_days first_day last_day",
        [(2, 7, 3, "01-09", "01-20")],
        contracts=[
            *contract_lines,
            cover(2, "01-09", "01-20"),
            cover(3, "01-26"),
            cover(4, item=2),
        ],
    )


@example
def agreement_suffix_timeline():
    return Example(
        "first_day last_day min_agreement_suffix",
        [
            ("01-01", "01-04", 10),
            ("01-05", "01-08", 9),
            ("01-09", "01-10", 10),
            ("01-11", "01-12", None),
            ("01-14", "01-14", None),
        ],
        agreements=[
            agreement(10, "01-01", "01-10"),
            agreement(9, "01-05", "01-06"),
            agreement(9, "01-07", "01-08"),
            agreement(None, "01-01", "01-12"),
            agreement(None, "01-14", "01-14"),
        ],
    )


@example
def cover_outside_agreements():
    return Example(
        "first_day last_day unbacked_days",
        [("01-06", "01-14", 9), ("01-20", "01-20", 1)],
        contracts=[cover(1, "01-01", "01-10"), cover(2, "01-11", "01-20")],
        agreements=[
            agreement(None, end="01-05"),
            agreement(1, "01-15", "01-19"),
            agreement(2, end=None),
        ],
    )


@example
def cover_in_force_daily():
    contract_lines = [
        cover(1, "2023-02-01", "2023-03-01"),
        cover(1, "2023-03-01", "2023-03-02", item=2),
    ]
    return Example(
        "*",
        [
            ("2023-03-01", 1, 2, 1, 1, 0),
            ("2023-03-02", 2, 2, 1, 0, 0),
            ("2023-03-03", 0, 0, 0, 0, 2),
        ],
        contracts=[*contract_lines, cover(2, "2023-03-02", "2023-03-02")],
        where="cover_date <= '2023-03-03'",
    )


@example
def expiring_cover_worklist():
    expiring = [cover(5, end="03-31"), cover(4, "03-01", "03-31"), cover(6, "04-02")]
    renewed = [cover(7, end="03-10", item=2), cover(8, "03-11", item=2)]
    boundary_cases = [
        cover(9, end=end, item=n)
        for n, end in [(3, "03-01"), (4, "04-01"), (5, "02-29")]
    ]
    order_dates = ("2023-12-01", "2023-12-02", "02-29", "03-01")
    return Example(
        "item_suffix cover_end days_left contract_id next_cover_start recent_orders",
        [(1, "03-31", 30, 4, "04-02", 2), (3, "03-01", 0, 9, None, 0)],
        [
            order(n, created=created, call_type="OWN")
            for n, created in enumerate(order_dates)
        ]
        + [order(None)],
        [*expiring, *renewed, *boundary_cases],
    )


@example
def orders_per_covered_year():
    return Example(
        "*",
        [(0, 30, 1, 365 / 30), (1, 5, 2, 146.0), (24, 2, 0, 0.0)],
        [
            order(n, created=created)
            for n, created in enumerate(["01-30", "01-31", "02-04", "02-05"])
        ],
        [cover(1, "01-01", "02-04"), cover(2, "2019-01-01", "2023-12-02", item=2)],
    )


@example
def cover_survival_curve():
    lapsed = [cover(1, "01-01", "01-05"), cover(2, "02-20", "02-29", item=2)]
    censored = [cover(3, "02-25", "03-01", item=3), cover(4, "02-01", item=4)]
    return Example(
        "*",
        [(5, 4, 1, 0.75), (10, 2, 1, 0.375)],
        contracts=[*lapsed, *censored, cover(5, "03-01", item=5)],
    )


@example
def order_coverage_reasons():
    reasons = (
        "covered unidentified_contract bad_dates between_contracts expired not_started"
    )
    return Example(
        "order_no reason has_customer_contract",
        [
            *((n, reason, True) for n, reason in enumerate(reasons.split(), start=1)),
            (7, "unknown_item", True),
            (8, "missing_key", True),
            (9, "unknown_customer", False),
        ],
        [
            *(order(n, item=n) for n in range(1, 8)),
            order(8, item=None),
            order(9, customer=2),
        ],
        [
            *(cover(1, item=item) for item in (1, 2)),
            cover(None, item=2),
            *(
                cover(1, start, end, item=3)
                for start, end in [("01-01", None), ("03-01", "02-01")]
            ),
            *(cover(None, end="02-28", item=item) for item in (4, 5)),
            *(cover(1, "03-01", item=item) for item in (4, 6)),
        ],
        [agreement(None, "02-29", "02-29")],
    )


@example
def gap_nearest_contracts():
    expired_contracts = [
        cover(8, end="02-27"),
        cover(7, end="02-27"),
        cover(1, end="02-01"),
    ]
    return Example(
        "order_no previous_contract_id days_since_end next_contract_id days_until_start",
        [(1, 7, 2, 3, 1), (2, None, None, None, None)],
        [order(1), order(2, item=2)],
        [*expired_contracts, cover(None, end="02-28")]
        + [cover(4, "03-01"), cover(3, "03-01"), cover(2, "03-02")],
    )


@example
def late_gap_orders():
    on_time = [order(1, loaded_at="02-29 23:59:59"), order(1, loaded_at="03-09")]
    return Example(
        "order_no first_loaded_at days_late",
        [(2, "03-01 00:00", 1)],
        [*on_time, order(2, loaded_at="03-01"), order(3, item=2, loaded_at="03-05")],
        [cover(1, item=2, loaded="03-14")],
    )


@example
def cover_lost_before_visit():
    visit_dates = ("03-02", "03-03", "03-05", "03-08", None)
    return Example(
        "order_no last_covered_date uncovered_days",
        [(1, "03-02", 1), (3, "03-05", 5)],
        [
            order(n, scheduled_date=visit_date)
            for n, visit_date in enumerate(visit_dates)
        ],
        [cover(1, end="03-02"), cover(2, "03-05", "03-05"), cover(None)],
    )


@example
def plan_dates_reconciliation():
    def make_plan_order(order_no, expire_date, item=1):
        return order(
            order_no, item=item, plan_start_date="01-01", plan_expire_date=expire_date
        )

    return Example(
        "plan_state is_gap record_count same_dates_count",
        [("in_plan", False, 2, 1), ("in_plan", True, 1, 0)]
        + [("out_of_plan", False, 1, 0), ("unknown", False, 1, 0)],
        [
            make_plan_order(n, end)
            for n, end in enumerate(["12-31", "02-29", "02-28", None])
        ]
        + [make_plan_order(9, "12-31", item=2)],
        [cover(1), cover(2)],
    )


@example
def agreement_suffix_mismatches():
    return Example(
        "order_no finding active_agreements min_agreement_suffix",
        [(1, "not_active", 2, 5), (2, "not_found", 2, 5), (9, "not_found", 0, None)],
        [order(n, order_agreement_suffix=n) for n in (1, 2, 6, None)]
        + [order(9, customer=2, order_agreement_suffix=5)],
        agreements=[agreement(1, end=None), *map(agreement, (5, 6, 6, None))],
    )


@example
def grace_period_sensitivity():
    return Example(
        "grace_days open_ended gap_count cleared_count",
        [(0, False, 3, 0), (0, True, 2, 1), (7, False, 2, 1), (7, True, 1, 2)]
        + [(30, False, 1, 2), (30, True, 0, 3), (90, False, 2, 2), (90, True, 1, 3)],
        [order(n, item=n) for n in (1, 2, 3, 4)],
        [
            cover(1, end=end, item=n)
            for n, end in enumerate(["02-22", "02-21", None, "12-31"], 1)
        ]
        + [cover(None, end="01-02", item=4)],
    )


@example
def contract_change_impact():
    return Example(
        "order_no effect",
        [(1, "gap_opened"), (3, "gap_closed")],
        [
            order(1, created="01-05"),
            order(2, created="01-20"),
            order(3, created="02-10"),
            order(4),
        ],
        [cover(1, end="01-31")],
        changes=[
            make_change(1, "delete", "2024-03-20"),
            make_change(
                2, "upsert", "2024-03-20", start="2024-01-15", end="2024-02-15"
            ),
            make_change(3, "DELETE", "2024-03-21"),
        ],
    )


@example
def unidentified_contract_worklist():
    return Example(
        "product_start_date product_end_date twin_contract_id order_count covered_anyway",
        [("01-01", "01-31", 4, 1, 1), ("01-01", "12-31", None, 2, 1)],
        [order(1), order(1), order(2, created="01-10")],
        [
            cover(None),
            cover(None, item=2),
            *(cover(n, end="01-31") for n in (None, 5, 4)),
        ],
    )


@example
def order_status_paths():
    def make_status_history(order_no, *entries):
        return [
            order(order_no, status_code=code, status_date=status_date)
            for code, status_date in entries
        ]

    return Example(
        "*",
        [
            (True, "OPEN>DONE", 2, 2.5),
            (True, "OPEN>DONE>OPEN", 1, -1.0),
            (True, None, 1, None),
        ],
        make_status_history(
            1,
            ("open", "02-29"),
            ("OPEN", "03-01"),
            ("DONE", "03-02"),
            ("DONE", "03-09"),
        )
        + make_status_history(2, ("DONE", "03-03"), ("OPEN", "02-29"))
        + make_status_history(
            3, ("OPEN", "02-26"), ("DONE", "02-27"), ("OPEN", "02-28")
        )
        + make_status_history(4, (None, "03-01"), ("OPEN", None)),
    )


@example
def daily_gap_rate():
    return Example(
        "*",
        [
            ("02-01", 2, 1, 1, 0.5, 0.5),
            ("02-07", 1, 1, 0, 1.0, 2 / 3),
            ("02-08", 1, 0, 0, 0.0, 0.5),
        ],
        [
            order(1, created="02-01"),
            order(3, created="02-07"),
            order(4, item=2, created="02-08"),
        ]
        + [order(2, item=2, created="02-01", status_code=code) for code in "AB"],
        [cover(1, item=2)],
        [agreement(1, end="02-01"), agreement(2, end="02-01")],
    )


@example
def gap_rate_cube():
    return Example(
        "*",
        [
            (3, "01-01", None, None, 1, 1, 0, 1.0),
            (3, "02-01", None, None, 3, 2, 1, 2 / 3),
        ]
        + [(5, None, "P", None, 2, 2, 1, 1.0), (5, None, None, None, 2, 1, 0, 0.5)]
        + [(7, None, None, None, 4, 3, 1, 0.75)],
        [order(n, provider_code="P") for n in (1, 2, 2)]
        + [order(3, item=2), order(4, customer=None, created="01-31")],
        [cover(1, item=2)],
        where="total_mask IN (3, 5, 7)",
    )


@example
def top_gap_employees():
    def make_employee_order(order_no, employee, item=1):
        return order(
            order_no, item=item, created_unit_no="U", created_employee_no=employee
        )

    return Example(
        "rank_no created_employee_no record_count gap_count unit_gap_share",
        [(1, "z", 2, 2, 0.25), (2, "10", 2, 1, 0.125), (3, "9", 1, 1, 0.125)],
        [
            make_employee_order(n, employee)
            for n, employee in enumerate(["z", "z", "9", "10", "a", None, None, None])
        ]
        + [make_employee_order(20, "10", item=2)],
        [cover(1, item=2)],
    )


@example
def gap_spike_days():
    def make_gap_orders(unit, created, count):
        return [order(n, created=created, created_unit_no=unit) for n in range(count)]

    # Two gaps every other day give a mean and standard deviation of 1; with four gaps, both are 2.
    baseline = [
        row
        for n in range(1, 29, 2)
        for row in make_gap_orders("over", f"02-{n:02}", 2)
        + make_gap_orders("on the limit", f"02-{n:02}", 4)
    ]
    latest = (
        make_gap_orders("over", "02-29", 5)
        + make_gap_orders("on the limit", "02-29", 8)
        + make_gap_orders("few", "02-29", 4)
    )
    return Example(
        "*",
        [("new", "2023-12-29", 5, 0.0, 0.0), ("over", "02-29", 5, 1.0, 1.0)],
        baseline
        + latest
        + make_gap_orders("early", "2023-12-28", 9)
        + make_gap_orders("new", "2023-12-29", 5),
    )


@example
def gap_backlog_aging():
    backlog_dates = ("01-01", "01-02", "01-08", "01-09", "01-31", "02-01", "02-02")
    age_bucket_counts = [
        (0, 0, 0),
        (1, 0, 0),
        (1, 0, 0),
        (0, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, 0, 0),
    ]
    return Example(
        "*",
        [
            (day, sum(counts), *counts)
            for day, counts in zip(backlog_dates, age_bucket_counts)
        ],
        [order(1, created="01-01", loaded_at="01-02 23:00")],
        [cover(None), cover(1, loaded="02-02 23:00")],
        where=f"date_format(backlog_date, 'MM-dd') IN {backlog_dates}",
    )


@example
def gap_attribute_patterns():
    return Example(
        "origin_code plan_code gap_count record_count lift",
        [
            ("WEB", "Y", 2, 2, 2.0),
            ("WEB", None, 2, 2, 2.0),
            (None, "Y", 2, 202, 2 / 101),
        ],
        [order(n, origin_code="WEB", plan_code="Y") for n in (0, 1)]
        + [order(2, origin_code="RARE"), *map(order, range(3, 200))]
        + [order(n, item=2, plan_code="Y") for n in range(200)],
        [cover(1, item=2)],
    )


@example
def gap_audit_sample():
    sampled = sorted(
        range(25), key=lambda n: hashlib.sha256(str(n).encode()).hexdigest()
    )[:20]
    return Example(
        "*",
        [("P", n, rank, 25, 1.25) for rank, n in enumerate(sampled, 1)]
        + [(None, 7, 1, 1, 1.0)],
        [order(n, provider_code="P") for n in (*range(25), None)]
        + [order(7), order(7, item=2)],
    )


@example
def serial_typo_pairs():
    rows = [
        (1, "A12"),
        (1, " a12 "),
        (1, "A13"),
        (2, "A123"),
        (1, "A21"),
        (1, "000"),
        (1, "001"),
    ]
    return Example(
        "serial_a serial_b rows_a rows_b same_item",
        [
            ("A12", "A123", 2, 1, False),
            ("A12", "A13", 2, 1, True),
            ("A123", "A13", 1, 1, False),
        ],
        [order(1, item=item, **make_item_fields(serial)) for item, serial in rows]
        + [order(2, **make_item_fields("A14", model="N"))],
    )


@example
def serial_cover_candidates():
    same_serial_orders = [
        order(9, customer=n, call_type="OWN", **make_item_fields(" s1"))
        for n in (2, 3, 4)
    ]
    return Example(
        "*",
        [(1, "02-29", 2, 1, 5)],
        [order(1, **make_item_fields("S1")), *same_serial_orders],
        [cover(None), cover(1), cover(6, customer=2), cover(5, customer=2)]
        + [cover(None, customer=3), cover(7, end="02-28", customer=4)],
    )


@example
def linked_customer_groups():
    customer_serials = [
        (5, "S1"),
        (3, "s1"),
        (3, "S2"),
        (8, "S2"),
        (6, "n/a"),
        (7, "n/a"),
        (None, "S1"),
    ]
    return Example(
        "*",
        [(3, 3, 3, 1), (5, 3, 3, 1), (8, 3, 3, 1)],
        [
            order(1, customer=customer, **make_item_fields(serial))
            for customer, serial in customer_serials
        ],
        agreements=[agreement(n, customer=8) for n in (1, 2)]
        + [agreement(1, None, customer=5)],
    )


@example
def third_party_id_resolution():
    pairs = ("ab", "aa", "bc", "xy", "yx", "wx")
    return Example(
        "*",
        [
            ("a", "c", 2, False),
            ("b", "c", 1, False),
            ("c", "c", 0, False),
            ("z", "z", 0, False),
        ]
        + [(account_id, None, None, True) for account_id in "wxy"],
        [order(1, **make_account_fields(*pair)) for pair in pairs]
        + [order(2, loaded_at="01-01", **make_account_fields("a", "z"))],
    )


@example
def gaps_by_final_account():
    return Example(
        "*",
        [("b", False, 2, 3, 2), ("x", True, 1, 1, 1), ("y", True, 1, 1, 1)],
        [order(1, **make_account_fields(*pair)) for pair in ("ab", "bb", "xy", "yx")]
        + [order(2, item=2, **make_account_fields("a", None)), order(3)],
        [cover(1, item=2)],
    )


@example
def item_master_build():
    def make_item_order(order_no, model, serial, brand, loaded="02-29"):
        return order(
            order_no,
            brand_name=brand,
            loaded_at=loaded,
            **make_item_fields(serial, model),
        )

    return Example(
        "*",
        [(1, 1, 3, "M1", "S2", "A", None, 2)],
        [
            make_item_order(1, " m1", "S1", "B"),
            make_item_order(2, "M1", "S2", "", "03-01"),
            order(4, item=None),
        ]
        + [make_item_order(None, "M2", "000", "A")] * 3,
    )


@example
def input_column_profile():
    return Example(
        "column_name null_count distinct_count min_value max_value top_value top_count",
        [("brand_name", 1, 3, "", "a", "", 1), ("order_no", 0, 2, "9", "10", "9", 2)]
        + [("plan_code", 4, 0, None, None, None, 0)],
        [
            order(n, brand_name=brand)
            for n, brand in [(9, "a"), (9, "B"), (10, ""), (10, None)]
        ],
        where="column_name IN ('brand_name', 'order_no', 'plan_code')",
    )


@example
def customer_key_reconciliation():
    return Example(
        "*",
        [(False, False, True, 1, 0, 0, 2), (True, False, False, 2, 2, 0, 0)]
        + [(True, True, False, 1, 2, 1, 0)],
        [order(1, customer=n, call_type=None) for n in (1, 1, 2, 3, None)],
        [cover(None, end=None)],
        [agreement(1, customer=4)] * 2,
    )


@example
def order_version_conflicts():
    return Example(
        "*",
        [
            (1, 2, 3, "brand_name", False),
            (2, 2, 2, "order_item_suffix,call_type", True),
        ],
        [
            order(1),
            order(1),
            order(1, brand_name=""),
            order(2),
            order(2, item=2, call_type="x"),
        ]
        + [order(3), order(3, loaded_at="03-09"), order(None), order(None, item=2)],
    )


@example
def contract_version_history():
    change_feed = [
        make_change(1, "upsert", "2024-03-15"),
        make_change(2, "upsert", "2024-03-16"),
        make_change(3, "delete", "2024-03-17"),
        make_change(4, "upsert", "2024-03-18"),
        make_change(5, "upsert", "2024-03-18", end="2025-01-01"),
        make_change(6, "Delete", "2024-03-19"),
    ]
    return Example(
        "change_id version_no valid_from valid_to ended_by",
        [(1, 1, "03-15 00:00", "03-17 00:00", "delete")]
        + [
            (4, 2, "03-18 00:00", "03-18 00:00", "upsert"),
            (5, 3, "03-18 00:00", None, None),
        ],
        changes=change_feed + change_feed[:1],
    )


@example
def gap_report_digest():
    return Example(
        "*",
        [("02-28", "coverage_gaps_2024-02-28.csv", 0, 0, 0, 0)]
        + [("02-29", "coverage_gaps_2024-02-29.csv", 3, 2, 2, 1)],
        [
            order(1),
            order(1, status_code="DONE"),
            order(2, customer=2),
            order(3, customer=3),
        ],
        [cover(None, customer=2), cover(1, customer=3)],
        [agreement(None)],
        where="report_date >= '2024-02-28'",
    )


def as_written(value):
    if isinstance(value, datetime):
        return f"{value:%m-%d %H:%M}"
    return str(value).removeprefix("2024-") if isinstance(value, date) else value


def run_example(spark, name, folder):
    case = EXAMPLES[name]()
    data_dir = write_tables(
        folder,
        service_orders=case.orders,
        product_contracts=case.contracts,
        customer_contracts=case.agreements,
        product_contract_changes=case.changes,
    )
    actual = collect_sorted(
        NAMED_QUERIES[name](spark, data_dir).filter(case.where), *case.columns.split()
    )
    return sort_rows(map(as_written, row) for row in actual), sort_rows(case.expected)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single small query uses only a few cores."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_example, spark.newSession(), name, tmp_path_factory.mktemp(name)
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual == [pytest.approx(row) for row in expected]
