"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from gapsight.defaults import PERIOD
from gapsight.metrics import sketches
from gapsight.plans import sql_terms as terms
from gapsight.sources.tables import load_orders_and_contracts
from tests.support import make_df, order, collect_sorted, run_sql

CUSTOMER_GAPS_SQL = (
    f"SELECT created_date, customer_id FROM {terms.JUDGED_ORDERS} "
    "WHERE is_gap AND customer_id IS NOT NULL"
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def generate_orders(spark, count, **column_exprs):
    order_numbers = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(count)))
    orders_df = make_df(spark, "service_orders", [order(0)]).withColumn(
        "order_no", order_numbers
    )
    return orders_df.repartition(8).withColumns(
        {k: F.expr(v) for k, v in column_exprs.items()}
    )


def test_customers_per_day_and_trailing_window(spark, data_dir):
    _, gaps = run_sql(CUSTOMER_GAPS_SQL, data_dir)

    def get_customers(end_date, window_days):
        return [
            customer
            for created, customer in gaps
            if 0 <= (end_date - created).days < window_days
        ]

    assert collect_sorted(sketches.approx_gap_customers(spark, data_dir)) == [
        (
            d,
            len(get_customers(d, 1)),
            approx_count(len({*get_customers(d, 1)})),
            approx_count(len({*get_customers(d, 28)})),
        )
        for d in sorted({created for created, _ in gaps})
    ]


def test_stored_sketches_estimate_distinct_customers_in_date_range(
    spark, sample_dir, tmp_path
):
    tables = load_orders_and_contracts(spark, sample_dir)
    sketches_df = sketches.store_daily_sketches(*tables, "partner", str(tmp_path))
    _, gaps = run_sql(f"{CUSTOMER_GAPS_SQL} AND {terms.IN_REPORT_PERIOD}", sample_dir)
    assert sketches.estimate_customers_in_range(sketches_df, PERIOD) == approx_count(
        len({c for _, c in gaps})
    )


def test_daily_sketch_stays_small_at_high_cardinality(spark, tmp_path):
    orders_df = generate_orders(spark, 200_000, customer_id="order_no")
    empty_contracts_df = make_df(spark, "product_contracts", [])
    sketches_df = sketches.store_daily_sketches(
        orders_df, empty_contracts_df, "partner", str(tmp_path)
    )
    assert len(sketches_df.first().customers) < 40_000
    assert sketches.estimate_customers_in_range(sketches_df, PERIOD) == approx_count(
        200_000
    )


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    _, groups = run_sql(
        """
        SELECT origin_code, list(hours ORDER BY hours) FROM (
            SELECT origin_code, (epoch(min(loaded_at)) - epoch(created_date)) / 3600 AS hours
            FROM service_orders WHERE order_no IS NOT NULL AND created_date IS NOT NULL
            GROUP BY order_no, created_date, origin_code
        ) GROUP BY origin_code
        """,
        data_dir,
    )
    expected = [(origin, p, delays) for origin, delays in groups for p in (50, 90, 99)]
    actual = collect_sorted(sketches.approx_load_delay_quantiles(spark, data_dir))

    assert [row[:3] for row in actual] == [
        (*key, len(delays)) for *key, delays in expected
    ]
    for (*_, hours), (_, percentile, delays) in zip(actual, expected):
        min_rank = max(math.floor((percentile / 100 - 0.002) * len(delays)), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.002) * len(delays)), len(delays))
        assert delays[min_rank - 1] - 1e-6 <= hours <= delays[max_rank - 1] + 1e-6


def assert_frequent_models(actual, true_counts):
    total = sum(true_counts.values())
    reported_models = {model for model, *_ in actual}
    assert reported_models >= {
        model for model, count in true_counts.items() if count > total * 0.005
    }
    for model, estimate, total_gaps in actual:
        assert total_gaps == total
        assert true_counts[model] >= total * 0.004
        assert abs(estimate - true_counts[model]) <= total * 0.001


def test_frequent_models(spark, data_dir):
    _, counts = run_sql(
        f"SELECT upper(trim(item_model_no, ' ')) AS model, count(*) FROM {terms.JUDGED_RECORDS} "
        "WHERE is_gap AND model <> '' GROUP BY model",
        data_dir,
    )
    result_df = sketches.approx_frequent_gap_models(spark, data_dir)
    assert_frequent_models(collect_sorted(result_df), dict(counts))


def test_frequent_models_when_cardinality_exceeds_sketch_capacity(spark):
    model_expr = (
        "IF(order_no < 20000, concat('M', int(pow(order_no, 0.33))), string(order_no))"
    )
    orders_df = generate_orders(spark, 150_000, item_model_no=model_expr)
    result_df = sketches.find_frequent_models(
        orders_df, make_df(spark, "product_contracts", []), "partner"
    )
    assert_frequent_models(
        collect_sorted(result_df),
        dict(collect_sorted(orders_df.groupBy("item_model_no").count())),
    )
