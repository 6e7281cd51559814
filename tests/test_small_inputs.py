"""Exact values on small inputs built in the test."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_columns
from shelfcast.operators import baselines, evaluation, panel

D0 = dt.date(2021, 1, 1)


def series(spark, values, store=1, family="A", start=D0, promo=None):
    rows = [(store, family, start + dt.timedelta(days=i), float(v) if v is not None else None,
             bool(promo[i]) if promo else False) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_nbr long, family string, date date, sales double, any_promotion boolean")


def by_step(frame):
    return {r["horizon_step"]: r["prediction"] for r in frame.collect()}


TWO_WEEKS = [5, 9, 2, 7, 1, 8, 6, 6, 8, 3, 7, 2, 9, 4]


def test_seasonal_naive_repeats_the_last_week(spark):
    preds = by_step(baselines.seasonal_naive(series(spark, TWO_WEEKS), D0 + dt.timedelta(days=13), horizon=9))
    assert [preds[h] for h in range(1, 10)] == [6, 8, 3, 7, 2, 9, 4, 6, 8]


def test_four_week_and_weekday_means(spark):
    grid, last = series(spark, TWO_WEEKS), D0 + dt.timedelta(days=13)
    assert by_step(baselines.four_week_mean(grid, last, horizon=2)) == {1: 5.5, 2: 8.5}
    assert by_step(baselines.dow_mean(grid, last, horizon=2)) == {1: 5.5, 2: 8.5}


def test_four_week_mean_feeds_forecasts_forward(spark):
    values = list(range(1, 36))
    grid = series(spark, values)
    t = D0 + dt.timedelta(days=len(values) - 1)
    preds = by_step(baselines.four_week_mean(grid, t, horizon=16))

    # brute force of the recurrence: each day averages 7, 14, 21 and 28 days back
    path = {D0 + dt.timedelta(days=i): float(v) for i, v in enumerate(values)}
    for h in range(1, 17):
        d = t + dt.timedelta(days=h)
        back = [path.get(d - dt.timedelta(days=7 * k)) for k in range(1, 5)]
        back = [b for b in back if b is not None]
        path[d] = max(sum(back) / len(back), 0.0)
        assert preds[h] == pytest.approx(path[d])


def test_croston_and_tsb_worked_example(spark):
    grid = series(spark, [0, 0, 4, 0, 0, 5, 0, 0, 0, 3])
    t = D0 + dt.timedelta(days=9)
    crost = by_step(baselines.croston(grid, t, horizon=6))
    tsb = by_step(baselines.tsb(grid, t, horizon=6))
    assert len(crost) == len(tsb) == 6
    assert all(v == pytest.approx(3.99 / 3.1) for v in crost.values())
    assert all(v == pytest.approx(3.99 * 0.21343969) for v in tsb.values())


def test_no_sales_forecasts_zero(spark):
    grid = series(spark, [0, 0, 0])
    t = D0 + dt.timedelta(days=2)
    assert set(by_step(baselines.croston(grid, t, horizon=3)).values()) == {0.0}
    assert set(by_step(baselines.tsb(grid, t, horizon=3)).values()) == {0.0}


def test_fold_dates(spark):
    # 90 days, 1 March to 29 May
    dates = spark.createDataFrame([(dt.date(2021, 3, 1) + dt.timedelta(days=i),) for i in range(90)], "date date")
    folds = {r["window"]: r for r in baselines.temporal_folds(dates, 10, 2, 10).collect()}
    assert (folds["fold_1"]["forecast_start"], folds["fold_1"]["forecast_end"]) == (dt.date(2021, 4, 30), dt.date(2021, 5, 9))
    assert folds["fold_2"]["forecast_start"] == dt.date(2021, 5, 10)
    assert folds["holdout"]["train_end"] == dt.date(2021, 5, 19)
    assert (folds["holdout"]["forecast_start"], folds["holdout"]["forecast_end"]) == (dt.date(2021, 5, 20), dt.date(2021, 5, 29))


def test_weighted_rmsle_by_hand(spark):
    scored = spark.createDataFrame([("m", D0, D0, "A", 0.0, math.e - 1), ("m", D0, D0, "B", 3.0, 3.0), ("m", D0, D0, "C", 1.0, None)],
                                   "model string, cutoff date, date date, family string, actual double, prediction double")
    weights = spark.createDataFrame([("A", 1.0), ("B", 3.0), ("C", 9.0)], "family string, family_weight double")
    found = evaluation.weighted_rmsle(scored, weights)
    assert found.columns == ["model", "cutoff", "weighted_rmsle"]
    assert found.first()["weighted_rmsle"] == pytest.approx(0.5)  # the root of (1 * 1 + 3 * 0) / 4


def test_oil_interpolation_by_position(spark):
    rows = [(dt.date(2021, 1, 4), None), (dt.date(2021, 1, 5), 10.0), (dt.date(2021, 1, 6), None),
            (dt.date(2021, 1, 8), None), (dt.date(2021, 1, 11), 16.0), (dt.date(2021, 1, 12), None)]
    oil = spark.createDataFrame(rows, "date date, dcoilwtico double")
    filled = [r["dcoilwtico"] for r in panel.oil_interpolated(oil).orderBy("date").collect()]
    assert filled == pytest.approx([10.0, 10.0, 12.0, 14.0, 16.0, 16.0])


def test_oil_lag_by_date(spark):
    prices = [60.0, 61.5, 59.0, 62.0, 64.0, 63.0, 65.0, 70.0, 66.0]
    oil = spark.createDataFrame([(D0 + dt.timedelta(days=i), p) for i, p in enumerate(prices)], "date date, dcoilwtico double")
    rows = panel.oil_lag_features(oil).orderBy("date").collect()
    assert rows[3]["oil_lag_1"] == 59.0
    assert [r["oil_change_7"] for r in rows] == [None] * 7 + [10.0, 4.5]


def test_holiday_reach_and_flags(spark):
    stores = spark.createDataFrame([(1, "X", "A"), (2, "Y", "B"), (3, None, None)], "store_nbr long, city string, state string")
    day = dt.date(2021, 1, 1)
    events = spark.createDataFrame([
        (day, "Holiday", "National", "Country", "New year", False),
        (day, "Holiday", "Regional", "A", "Region day", True),
        (day, "Transfer", "Local", "Y", "City day", False),
        (day, "Work Day", "National", "Country", "Make-up day", False),
        (day, "Event", "Other", "Z", "Nowhere", False),
    ], "date date, type string, locale string, locale_name string, description string, transferred boolean")
    flags = {r["store_nbr"]: r for r in panel.holiday_flags(events, stores).collect()}
    assert set(flags) == {1, 2, 3}
    assert flags[1]["is_regional_event"] is False  # transferred Holiday is not effective
    assert flags[1]["holiday_types"] == "Holiday|Work Day"
    assert flags[1]["holiday_descriptions"] == "Make-up day|New year|Region day"
    assert flags[2]["is_local_event"] is True and flags[2]["is_work_day_adjustment"] is True
    assert flags[3]["is_national_event"] is True and flags[3]["is_local_event"] is False


def metric_row(spark, actual, prediction):
    frame = spark.createDataFrame(list(zip(map(float, actual), map(float, prediction))), "actual double, prediction double")
    return frame.agg(*metric_columns()).first()


def test_metric_identities(spark):
    exact = metric_row(spark, [3, 0, 7], [3, 0, 7])
    assert [exact[m] for m in ("wape", "bias", "rmsle", "mae", "accuracy", "n")] == [0, 0, 0, 0, 1, 3]
    assert metric_row(spark, [20, 30], [21, 24])["bias"] == pytest.approx(-0.1)
    assert metric_row(spark, [20, 30], [29, 36])["bias"] == pytest.approx(0.3)
    nothing_sold = metric_row(spark, [0, 0, 0], [3, 0, 6])
    assert nothing_sold["wape"] is None and nothing_sold["mae"] == pytest.approx(3)


def test_metrics_ignore_nan_and_empty_groups(spark):
    frame = spark.createDataFrame([("a", 1.0, float("nan")), ("b", None, 3.0)], "g string, actual double, prediction double")
    rows = {r["g"]: r for r in frame.groupBy("g").agg(*metric_columns()).collect()}
    assert rows["a"]["n"] == 0 and rows["a"]["wape"] is None and rows["b"]["mae"] is None


def test_hierarchy_levels(spark):
    pairs = {(7, "BREAD"): (40, 44), (7, "TOYS"): (60, 58), (9, "BREAD"): (10, 9), (9, "TOYS"): (90, 95)}
    scored = spark.createDataFrame([("m", D0, D0, store, family, float(a), float(p)) for (store, family), (a, p) in pairs.items()],
                                   "model string, cutoff date, date date, store_nbr long, family string, actual double, prediction double")
    stores = spark.createDataFrame([(7, "Lund", "North"), (9, "Brig", "South")], "store_nbr long, city string, state string")
    levels = {r["level"]: r for r in evaluation.hierarchy_metrics(scored, stores).collect()}
    # 200 sold, 206 forecast; single series are off by 4 + 2 + 1 + 5
    expected = dict.fromkeys(("total", "state", "city", "store", "family"), 0.03) | dict.fromkeys(
        ("state_family", "city_family", "store_family"), 0.06)
    assert {name: round(r["wape"], 9) for name, r in levels.items()} == expected
    assert all(r["bias"] == pytest.approx(0.03) for r in levels.values())
    assert levels["store_family"]["n_groups"] == 4 and levels["total"]["n_groups"] == 1


def test_coherence_against_a_separate_parent_table(spark):
    day = dt.date(2021, 1, 1)
    runs = spark.createDataFrame([("m", day, day, 1, "F1", 1.0), ("m", day, day, 1, "F2", 2.0)],
                                 "model string, cutoff date, date date, store_nbr long, family string, prediction double")
    good = evaluation.rollup_levels(runs)
    assert evaluation.bottom_up_coherence(runs, good).first()["coherent"] is True
    bad = good.withColumn("prediction", F.when(F.col("level") == "store", F.col("prediction") + 1).otherwise(F.col("prediction")))
    row = evaluation.bottom_up_coherence(runs, bad).first()
    assert row["coherent"] is False and row["max_abs_gap"] == pytest.approx(1.0)


def test_champion_guardrail(spark):
    summary = spark.createDataFrame([
        ("a", 0.10, 0.01, 0.30, 0.2), ("b", 0.20, 0.01, 0.05, 0.2), ("c", 0.30, 0.02, 0.02, 0.3),
    ], "model string, mean_wape double, std_wape double, mean_bias double, mean_promo_wape double")
    row = evaluation.select_champion(summary).first()
    assert row["model"] == "b" and row["guardrail_passed"] is True
    none_pass = summary.withColumn("mean_bias", F.lit(0.5))
    row = evaluation.select_champion(none_pass).first()
    assert row["model"] == "a" and row["guardrail_passed"] is False
