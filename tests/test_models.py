"""Test that models outperform naive baselines on holdout dates without data leakage."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gapsight.defaults import PERIOD
from gapsight.functions.dates import DayRange
from gapsight.models import gap_risk, gap_volume, lapse_risk
from gapsight.models.classifier import train_classifier, with_risk
from gapsight.plans import sql_terms as terms
from gapsight.plans.orders import ORDER_KEY
from gapsight.sources.tables import load_orders_and_contracts
from tests.support import make_contract, day, make_df, order, collect_sorted, run_sql

NEXT_WEEK = DayRange.after(PERIOD.last, 7)

EXPIRIES_SQL = f"""
SELECT DISTINCT customer_key, item_suffix, last_day, NOT EXISTS (
    SELECT 1 FROM {terms.PERIODS} q
    WHERE q.customer_key = p.customer_key AND q.item_suffix = p.item_suffix
      AND p.last_day + 30 BETWEEN q.first_day AND q.last_day
) FROM {terms.PERIODS} p
"""


def area_under_curve(labels, scores):
    negatives = sorted(score for label, score in zip(labels, scores) if not label)
    positives = [score for label, score in zip(labels, scores) if label]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return mean(doubled_ranks) / 2 / len(negatives)


def mean_squared_error(actuals, predictions):
    return mean(
        (actual - predicted) ** 2 for actual, predicted in zip(actuals, predictions)
    )


def test_gap_risk_auc_exceeds_plan_dates_baseline(spark, sample_dir):
    _, expected = run_sql(
        f"""
        SELECT {terms.ORDER_KEY_LIST}, is_gap,
               bool_or(created_date BETWEEN plan_start_date AND plan_expire_date) IS NOT TRUE
        FROM {terms.JUDGED_RECORDS} WHERE created_date >= DATE '2024-02-01' GROUP BY ALL
        """,
        sample_dir,
    )
    scored = collect_sorted(gap_risk.gap_risk_model(spark, sample_dir))

    assert [row[:-1] for row in scored] == [row[:-1] for row in expected]
    *_, is_gap, risks = zip(*scored)
    assert all(0 <= risk <= 1 for risk in risks)
    assert area_under_curve(is_gap, risks) > area_under_curve(
        is_gap, [r[-1] for r in expected]
    )


def test_gap_risk_ignores_holdout_labels_and_scores_without_contracts(
    spark, awkward_dir, tmp_path
):
    orders_df, contracts_df = load_orders_and_contracts(spark, awkward_dir)
    examples_df = gap_risk.build_gap_examples(orders_df, contracts_df, "partner")
    is_holdout = F.col("created_date") >= gap_risk.SCORED_FROM
    model_dir = f"{tmp_path}/earlier"
    train_classifier(examples_df.filter(~is_holdout), "is_gap", model_dir)
    scored = collect_sorted(
        gap_risk.score_bookings(orders_df.filter(is_holdout), "partner", model_dir)
    )

    flipped_df = examples_df.withColumn("is_gap", F.col("is_gap") != is_holdout)
    backtest_df = gap_risk.backtest_gap_risk(
        flipped_df, gap_risk.SCORED_FROM, f"{tmp_path}/flipped"
    )
    assert collect_sorted(backtest_df, *ORDER_KEY, "risk") == [
        (*key, pytest.approx(risk, abs=1e-4)) for *key, risk in scored
    ]


def test_classifier_handles_single_class_and_unseen_features(spark, tmp_path):
    train_df = make_df(spark, "traits array<string>, yes boolean", [(["a"], True)] * 50)
    train_classifier(train_df, "yes", f"{tmp_path}/model")
    test_df = make_df(
        spark, "n int, traits array<string>", [(1, ["a"]), (2, ["unseen"]), (3, [])]
    )
    seen_risk, *other_risks = [
        risk for _, risk in collect_sorted(with_risk(test_df, f"{tmp_path}/model"))
    ]
    assert all(0 < risk < seen_risk < 1 for risk in other_risks)


def test_lapse_risk_outperforms_mean_rate_baseline(spark, sample_dir):
    holdout_filter = "last_day BETWEEN '2023-11-01' AND '2024-01-30'"
    _, expected = run_sql(f"{EXPIRIES_SQL} WHERE {holdout_filter}", sample_dir)
    _, train_rows = run_sql(f"{EXPIRIES_SQL} WHERE last_day < '2023-10-01'", sample_dir)
    scored = collect_sorted(lapse_risk.lapse_risk_model(spark, sample_dir))

    assert [row[:-1] for row in scored] == expected
    *_, lapsed, risks = zip(*scored)
    baseline = [mean(row[-1] for row in train_rows)] * len(scored)
    assert mean_squared_error(lapsed, risks) < 0.95 * mean_squared_error(
        lapsed, baseline
    )


def test_lapse_labels_match_sql_for_edge_case_contracts(spark, awkward_dir):
    examples_df = lapse_risk.build_expiry_examples(
        load_orders_and_contracts(spark, awkward_dir)[1]
    )
    assert (
        collect_sorted(examples_df.drop("traits"))
        == run_sql(EXPIRIES_SQL, awkward_dir)[1]
    )


def test_later_renewal_changes_label_but_not_features(spark):
    expiring = [make_contract(1, customer=n, end="2024-03-31") for n in (1, 2)]
    renewal = make_contract(2, customer=2, start="2024-04-01")
    examples_df = lapse_risk.build_expiry_examples(
        make_df(spark, "product_contracts", [*expiring, renewal])
    )
    march_df = examples_df.filter("product_end_date = '2024-03-31'")
    renewed, lapsed = collect_sorted(march_df, "has_lapsed", "traits")
    assert (renewed[0], lapsed[0]) == (False, True)
    assert renewed[1] == lapsed[1]


def test_forecast_outperforms_last_week_and_zero_baselines(spark, sample_dir):
    _, rows = run_sql(
        f"SELECT service_unit_no, created_date, count(*) FROM {terms.JUDGED_RECORDS} "
        "WHERE is_gap AND service_unit_no IS NOT NULL GROUP BY ALL",
        sample_dir,
    )
    counts = {(unit, created): count for unit, created, count in rows}
    units = sorted(
        {unit for unit, created in counts if PERIOD.first <= created <= PERIOD.last}
    )
    unit_dates = [(unit, date) for unit in units for date in NEXT_WEEK]
    forecast = collect_sorted(gap_volume.gap_volume_forecast(spark, sample_dir))

    assert [row[:3] for row in forecast] == [
        (*key, counts.get(key, 0)) for key in unit_dates
    ]
    *_, actuals, predictions = zip(*forecast)
    last_week = [
        counts.get((unit, date - timedelta(days=7)), 0) for unit, date in unit_dates
    ]
    assert mean_squared_error(actuals, predictions) < mean_squared_error(
        actuals, last_week
    )
    assert mean_squared_error(actuals, predictions) < mean_squared_error(
        actuals, [0] * len(actuals)
    )


def forecast_from_volumes(spark, volumes):
    """Return the forecast for a single service unit with the given daily gap counts."""
    orders = [
        order(n, created=date, service_unit_no="1")
        for date, v in volumes.items()
        for n in range(v)
    ]
    tables = make_df(spark, "service_orders", orders), make_df(
        spark, "product_contracts", []
    )
    forecast_df = gap_volume.forecast_gaps(*tables, "partner", PERIOD)
    return collect_sorted(forecast_df, "forecast_date", "forecast_gaps")


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    volumes = {date: 2 if date.weekday() == 6 else 10 for date in PERIOD}
    volumes |= {day("2024-02-27"): 900, day("2024-03-02"): 500}
    assert forecast_from_volumes(spark, volumes) == [
        (date, pytest.approx(2 if date.weekday() == 6 else 10, abs=0.1))
        for date in NEXT_WEEK
    ]


def test_forecast_extrapolates_linear_trend(spark):
    def get_volume(date):
        return 50 + (date - PERIOD.first).days

    forecast = forecast_from_volumes(spark, {date: get_volume(date) for date in PERIOD})
    assert forecast == [
        (date, pytest.approx(get_volume(date), abs=3)) for date in NEXT_WEEK
    ]


def test_forecast_predicts_mean_for_sparse_gaps(spark):
    forecast = forecast_from_volumes(spark, dict.fromkeys(list(PERIOD)[::4], 1))
    assert sum(predicted for _, predicted in forecast) == pytest.approx(7 / 4, rel=0.1)


def test_forecast_scales_linearly_with_volume(spark):
    def get_normalized_total(factor):
        volumes = {
            date: factor * (1 + max(n - 60, 0) // 8) for n, date in enumerate(PERIOD)
        }
        return (
            sum(predicted for _, predicted in forecast_from_volumes(spark, volumes))
            / factor
        )

    base_total = get_normalized_total(1)
    assert base_total > 7 * 4
    assert [get_normalized_total(2), get_normalized_total(10)] == pytest.approx(
        [base_total] * 2, rel=0.01
    )
