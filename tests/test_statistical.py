"""Per-series statistical forecasters recover planted trends and seasons."""

import datetime as dt

import numpy as np
import pytest

from shelfcast.operators.statistical import (ets_fit_forecast, forecast_ets, forecast_sarima,
                                              sarima_fit_forecast)

PATTERN = np.array([10.0, -5.0, 0.0, 5.0, -10.0, 3.0, -3.0])


def planted(n, level=100.0, slope=0.5, noise=0.0, seed=0):
    t = np.arange(n)
    rng = np.random.default_rng(seed)
    return level + slope * t + PATTERN[t % 7] + rng.normal(0, noise, n) if noise else level + slope * t + PATTERN[t % 7]


def truth(n, horizon, level=100.0, slope=0.5):
    t = np.arange(n, n + horizon)
    return level + slope * t + PATTERN[t % 7]


def test_ets_recovers_trend_and_season():
    path, status = ets_fit_forecast(planted(200), 16)
    assert status == "ok"
    assert np.max(np.abs(path - truth(200, 16)) / truth(200, 16)) < 0.03


def test_sarima_recovers_weekly_pattern_with_drift():
    path, status = sarima_fit_forecast(planted(300, noise=0.5, seed=3), 16)
    assert status == "ok"
    assert np.mean(np.abs(path - truth(300, 16)) / truth(300, 16)) < 0.05


def test_short_and_empty_histories_fall_back():
    assert ets_fit_forecast(np.array([]), 4)[1] == "empty"
    path, status = ets_fit_forecast(np.array([3.0, 4.0]), 4)
    assert status == "last_value" and list(path) == [4.0] * 4
    assert ets_fit_forecast(np.arange(10.0), 4)[1] == "no_season"
    assert sarima_fit_forecast(np.arange(10.0), 4)[1] == "last_value"


@pytest.mark.parametrize("forecaster", [forecast_ets, forecast_sarima])
def test_spark_forecasters_cover_every_series_and_day(spark, forecaster):
    start = dt.date(2021, 1, 1)
    rows = [(1, "A", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(planted(60))]
    # a second, very short series whose sales are all zero, with one NULL (made up for the test)
    rows += [(2, "B", start + dt.timedelta(days=i), v) for i, v in enumerate([0.0, None, 0.0, 0.0])]
    grid = spark.createDataFrame(rows, "store_nbr bigint, family string, date date, sales double")
    train_end = start + dt.timedelta(days=59)
    out = forecaster(grid, train_end, 5).collect()
    assert len(out) == 10
    by_series = {}
    for r in out:
        by_series.setdefault((r["store_nbr"], r["family"]), []).append(r)
    assert all(r["prediction"] >= 0 for r in out)
    assert sorted(r["horizon_step"] for r in by_series[(1, "A")]) == [1, 2, 3, 4, 5]
    assert min(r["date"] for r in by_series[(1, "A")]) == train_end + dt.timedelta(days=1)
    assert all(r["prediction"] == 0.0 for r in by_series[(2, "B")])
