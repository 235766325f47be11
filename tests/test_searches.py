"""Test that rate change analysis detects injected changes and linkage recovers masked keys."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gapsight.identity.linkage import (
    HOT_BLOCK_THRESHOLD,
    MIN_SCORE,
    TYPO_PENALTY,
    FIELD_WEIGHTS,
    suggest_keys,
)
from gapsight.metrics import rate_change
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import ITEM_KEY
from gapsight.sources.tables import load_orders_and_contracts
from tests.support import (
    make_contract,
    make_df,
    order,
    get_query_plan,
    collect_sorted,
    run_sql,
)

SUGGESTION_COLUMNS = ("order_no", "suggested_customer_id", "suggested_item_suffix")


def test_injected_changes_rank_as_top_rate_change_drivers(spark):
    rng, orders = random.Random(1), []
    for n in range(12_000):
        is_later = n >= 6_000
        origin = rng.choice(["APP", "WEB", "PHONE"])
        plan = rng.choice(["Y01", "Y02", None])
        provider = "risky" if rng.random() < (0.02 if is_later else 0.10) else "usual"
        rate = (
            0.9
            if provider == "risky" or (is_later and (origin, plan) == ("WEB", None))
            else 0.2
        )
        created = f"2024-0{1 + is_later}-{rng.randint(10, 23)}"
        attributes = {
            "origin_code": origin,
            "plan_code": plan,
            "provider_code": provider,
        }
        orders.append(
            order(
                n, customer=n, created=created, is_gap=rng.random() < rate, **attributes
            )
        )
    contracts = [
        make_contract(1, customer=row["customer_id"])
        for row in orders
        if not row["is_gap"]
    ]

    tables = make_df(spark, "service_orders", orders), make_df(
        spark, "product_contracts", contracts
    )
    months = rate_change.EARLIER_MONTH, rate_change.LATER_MONTH
    rate_driver, mix_driver, remainder = sorted(
        rate_change.explain_rate_change(
            *tables, "partner", *months, segments=3
        ).collect()
    )

    assert rate_driver.segment == "plan_code missing and origin_code=WEB"
    assert rate_driver.rate_effect > 10 * abs(rate_driver.mix_effect)
    assert mix_driver.segment == "provider_code=risky"
    assert -mix_driver.mix_effect > 10 * abs(mix_driver.rate_effect)
    assert 4 < mix_driver.strength < rate_driver.strength
    assert remainder.segment == rate_change.REMAINDER_LABEL


def explain_steady_months(spark, *injected_gaps):
    """Return ranked segments for 60,000 stable-rate records plus extra gaps in the later month."""
    rng, orders = random.Random(5), []
    for n in range(60_000):
        unit = rng.randrange(100)
        attributes = {
            "created_unit_no": str(unit),
            "created_employee_no": str(rng.randrange(3_000)),
        }
        is_gap = rng.random() < (0.3 if unit == 0 else 0.02)
        created = ("2024-01-08", "2024-02-05")[n % 2]
        orders.append(
            order(n, customer=n, created=created, is_gap=is_gap, **attributes)
        )
    contracts = [
        make_contract(1, row["customer_id"]) for row in orders if not row["is_gap"]
    ]
    later_orders = orders[1::2]
    for count, overrides in injected_gaps:
        for row in rng.sample(later_orders, count):
            orders.append(row | {"customer_id": len(orders)} | overrides)
    tables = make_df(spark, "service_orders", orders), make_df(
        spark, "product_contracts", contracts
    )
    months = rate_change.EARLIER_MONTH, rate_change.LATER_MONTH
    drivers_df = rate_change.explain_rate_change(*tables, "partner", *months)
    return [segment for _, segment in collect_sorted(drivers_df, "rank_no", "segment")]


def test_detects_low_volume_unit_and_employee_segments(spark):
    injected_gaps = (270, {"created_unit_no": "new"}), (
        60,
        {"created_employee_no": "new"},
    )
    assert explain_steady_months(spark, *injected_gaps) == [
        "created_unit_no=new",
        "created_employee_no=new",
        rate_change.REMAINDER_LABEL,
    ]


def test_stable_rates_return_only_remainder_segment(spark):
    assert explain_steady_months(spark) == [rate_change.REMAINDER_LABEL]


def test_contributions_sum_to_total_rate_change(spark, data_dir):
    _, [(_, *before), (_, *after)] = run_sql(
        "SELECT month(created_date), count(*), count(*) FILTER (is_gap) "
        f"FROM {terms.JUDGED_RECORDS} "
        "WHERE created_date BETWEEN '2024-01-01' AND '2024-02-29' GROUP BY ALL",
        data_dir,
    )
    columns = (
        "records_before",
        "gaps_before",
        "records_after",
        "gaps_after",
        "contribution",
    )
    totals = (
        rate_change.gap_rate_change_drivers(spark, data_dir)
        .agg(*map(F.sum, columns))
        .first()
    )
    expected_change = after[1] / after[0] - before[1] / before[0]
    assert tuple(totals) == (*before, *after, pytest.approx(expected_change))


def test_linkage_recovers_masked_keys(spark, sample_dir):
    _, known_keys = run_sql(
        "SELECT DISTINCT order_no, customer_id, order_item_suffix FROM service_orders o "
        f"WHERE order_no IS NOT NULL AND EXISTS (FROM product_contracts p WHERE {terms.SAME_ITEM})",
        sample_dir,
    )
    masked_keys = set(random.Random(2).sample(known_keys, 400))
    is_masked = F.col("order_no").isin([order_no for order_no, *_ in masked_keys])
    orders_df, contracts_df = load_orders_and_contracts(spark, sample_dir)
    masked_df = orders_df.withColumns(
        {key: F.when(~is_masked, F.col(key)) for key in ITEM_KEY}
    )

    suggestions_df = (
        suggest_keys(masked_df, contracts_df).filter(is_masked).dropna(subset="score")
    )
    suggested_keys = set(collect_sorted(suggestions_df, *SUGGESTION_COLUMNS))
    assert len(suggested_keys & masked_keys) > 0.95 * len(suggested_keys)
    assert len(suggested_keys & masked_keys) > 0.75 * len(masked_keys)


def test_linkage_suggests_keys_for_miskeyed_orders_but_not_true_gaps(spark):
    def make_serial_order(order_no, customer, item, serial):
        return order(order_no, customer, item, item_serial_no=serial, item_model_no="M")

    orders = [
        make_serial_order(1, 1, 1, "A100"),
        make_serial_order(2, 1, 2, "A100"),
        make_serial_order(3, 2, 1, "A101"),
        make_serial_order(4, 1, 7, "A100"),
        # A true gap: order 6 supports its current key as strongly as order 7 supports customer 1's.
        make_serial_order(5, 3, 1, "B200"),
        make_serial_order(6, 3, 1, "B200") | {"created_date": "2019-06-01"},
        make_serial_order(7, 1, 1, "B200"),
        # Both items' contracts have expired, so neither key would cover these orders.
        make_serial_order(8, 1, 2, "C300"),
        make_serial_order(9, 2, 1, "C300"),
        make_serial_order(10, None, None, "D400"),
    ]
    expired = [
        make_contract(2, *key, "2019-01-01", "2019-12-31")
        for key in [(1, 2), (2, 1), (3, 1)]
    ]
    suggestions_df = suggest_keys(
        make_df(spark, "service_orders", orders),
        make_df(spark, "product_contracts", [make_contract(1), *expired]),
    )
    assert collect_sorted(
        suggestions_df, *SUGGESTION_COLUMNS, "problem", "own_score", "score"
    ) == [
        (2, 1, 1, "not_covered", None, 14),
        (3, 1, 1, "not_covered", None, 10),
        (4, 1, 1, "unknown_item", None, 14),
        (5, None, None, "not_covered", 14, None),
        (8, None, None, "not_covered", None, None),
        (9, None, None, "not_covered", None, None),
        (10, None, None, "missing_customer", None, None),
    ]


def test_suggestion_scores_match_brute_force_maximum(spark):
    rng = random.Random(4)
    field_values = {
        "serial": ["A111", "A112", "B777", "C999", None],
        "model": ["M1", "M2", None],
        "plan_dates": ["2024-01-01", "2024-01-02", "2024-01-03", None],
        "customer": [1, 2, 3],
        "unit": ["1", "2", None],
        "brand": ["X", "Y", None],
    }
    rows = [
        {field: rng.choice(values) for field, values in field_values.items()}
        for _ in range(160)
    ]
    candidates = rows[:25]
    unmatched = dict(enumerate(rows[25:], start=25))

    def score_pair(record, item):
        exact_score = sum(
            w for f, w in FIELD_WEIGHTS.items() if record[f] and record[f] == item[f]
        )
        if record["serial"] in (None, item["serial"]):
            return exact_score
        same_model = record["model"] is not None and record["model"] == item["model"]
        is_typo = same_model and {record["serial"], item["serial"]} == {"A111", "A112"}
        return exact_score + FIELD_WEIGHTS["serial"] - TYPO_PENALTY if is_typo else 0

    orders = [
        order(
            n,
            customer=row["customer"],
            item=n,
            item_serial_no=row["serial"] or "n/a",
            item_model_no=row["model"],
            plan_start_date=row["plan_dates"],
            plan_expire_date="2025-01-01",
            service_unit_no=row["unit"],
            brand_name=row["brand"],
        )
        for n, row in enumerate(rows)
    ]
    contracts = [
        make_contract(1, row["customer"], n) for n, row in enumerate(candidates)
    ]
    suggestions_df = suggest_keys(
        make_df(spark, "service_orders", orders),
        make_df(spark, "product_contracts", contracts),
    )

    best_scores = {
        n: max(score_pair(record, item) for item in candidates)
        for n, record in unmatched.items()
    }
    actual = collect_sorted(
        suggestions_df, "order_no", "score", "suggested_item_suffix", "closes_gap"
    )
    assert [row[0] for row in actual] == list(unmatched)
    suggestions = [row for row in actual if row[1] is not None]
    assert [row[:2] for row in suggestions] == [
        (n, s) for n, s in best_scores.items() if s >= MIN_SCORE
    ]
    assert all(
        score_pair(unmatched[n], candidates[item]) == s and closes_gap
        for n, s, item, closes_gap in suggestions
    )


@pytest.fixture(scope="module")
def crowded_linkage(spark):
    """Return suggestions and all query plans for a hot block sharing a model and plan dates."""
    plan_dates = {"plan_start_date": "2024-01-01", "plan_expire_date": "2025-01-01"}
    shared_fields = {"item_model_no": "M", **plan_dates}
    customers = range(HOT_BLOCK_THRESHOLD + 1)
    orders = [
        order(n, customer=n, item_serial_no=f"S1-{n}-{n}", **shared_fields)
        for n in customers
    ]
    orders += [
        order(1_001, customer=7, item=None, **shared_fields),
        order(
            1_002, customer=None, item=None, item_serial_no="S1-8-8", **shared_fields
        ),
        order(1_003, customer=None, item=None, **shared_fields),
    ]
    contracts = [make_contract(1, customer) for customer in customers]
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        suggestions_df = suggest_keys(
            make_df(spark, "service_orders", orders),
            make_df(spark, "product_contracts", contracts),
        )
    return suggestions_df, [*plans, get_query_plan(suggestions_df)]


def test_linkage_handles_hot_block_with_bounded_joins_per_plan(crowded_linkage):
    suggestions_df, plans = crowded_linkage
    assert collect_sorted(
        suggestions_df,
        *SUGGESTION_COLUMNS,
        "score",
        "evidence",
        "tied_items",
        "closes_gap",
    ) == [
        (1_001, 7, 1, 10, "model,plan_dates,customer", 1, True),
        (1_002, 8, 1, 16, "serial,model,plan_dates", 1, True),
        (1_003, None, None, None, None, None, None),
    ]
    assert max(plan.count("Join ") for plan in plans) <= 3


def test_linkage_uses_broadcast_joins_only_on_blocking_key(crowded_linkage):
    _, plans = crowded_linkage
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"anchor"}
