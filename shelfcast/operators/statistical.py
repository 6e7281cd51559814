"""Per-series statistical forecasters: damped-trend exponential smoothing and seasonal ARIMA.

Both are fitted independently on every series. Spark groups the training history by the
series keys (one shuffle) and hands each series, in date order, to a small NumPy fit
inside ``applyInPandas``; a group is one series, so its size is bounded by the number of
calendar days, never by the data volume, and the work spreads over as many tasks as
there are series. Each fit searches its parameters over a grid evaluated for all grid
points at once (vectorised over the parameter axis), so the per-day recursion runs once
per series rather than once per candidate.

Every series gets a forecast and a ``status``: ``ok`` for the full model, or the name of
the simpler fallback used when the history is too short for it, so one odd series never
fails the job.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sizing import spread_work
from shelfcast.operators.panel import SERIES_KEYS

SEASON = 7
OUTPUT_SCHEMA = ("store_nbr bigint, family string, date date, horizon_step int, prediction double, "
                 "status string")

# exponential smoothing search grid: level, trend, season smoothing and damping
ETS_ALPHA = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7)
ETS_BETA = (0.01, 0.05, 0.1, 0.2)
ETS_GAMMA = (0.01, 0.05, 0.1, 0.3)
ETS_PHI = (0.8, 0.9, 0.98)

# seasonal ARIMA coefficient search: a coarse grid, then local refinements with halving steps
SARIMA_COARSE = (-0.8, -0.4, 0.0, 0.4, 0.8)
SARIMA_STEPS = (0.2, 0.1, 0.05)
SARIMA_BOUND = 0.95


def _history(grid: DataFrame, train_end: dt.date, target: str) -> DataFrame:
    return grid.filter(F.col("date") <= F.lit(train_end)).select(
        *SERIES_KEYS, "date", F.col(target).cast("double").alias("y"))


def _frame(key, train_end: dt.date, values: np.ndarray, status: str) -> pd.DataFrame:
    horizon = len(values)
    return pd.DataFrame({
        "store_nbr": [key[0]] * horizon,
        "family": [key[1]] * horizon,
        "date": [train_end + dt.timedelta(days=h) for h in range(1, horizon + 1)],
        "horizon_step": np.arange(1, horizon + 1, dtype="int32"),
        "prediction": np.maximum(np.nan_to_num(values, nan=0.0), 0.0),
        "status": [status] * horizon,
    })


# ---------------------------------------------------------------- exponential smoothing

def _ets_grid(seasonal: bool):
    gammas = ETS_GAMMA if seasonal else (0.0,)
    combos = np.array(list(itertools.product(ETS_ALPHA, ETS_BETA, gammas, ETS_PHI)))
    return combos[:, 0], combos[:, 1], combos[:, 2], combos[:, 3]


def ets_fit_forecast(y: np.ndarray, horizon: int, season: int = SEASON) -> tuple[np.ndarray, str]:
    """Damped additive trend, with an additive season when two full periods exist.

    Parameters minimise the one-step squared error over the grid; states start from the
    first one or two periods. Returns the forecast path and a status.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n == 0:
        return np.zeros(horizon), "empty"
    if n < 3:
        return np.full(horizon, y[-1]), "last_value"
    seasonal = n >= 2 * season
    alpha, beta, gamma, phi = _ets_grid(seasonal)
    k = len(alpha)
    if seasonal:
        first, second = y[:season].mean(), y[season:2 * season].mean()
        level = np.full(k, first)
        trend = np.full(k, (second - first) / season)
        seas = np.tile(y[:season] - first, (k, 1))  # ring buffer of the last `season` indices
        start = season
    else:
        level = np.full(k, y[0])
        trend = np.full(k, y[1] - y[0])
        seas = np.zeros((k, season))
        start = 1
    sse = np.zeros(k)
    for t in range(start, n):
        s_old = seas[:, t % season]
        damped = phi * trend
        fitted = level + damped + s_old
        err = y[t] - fitted
        sse += err * err
        new_level = alpha * (y[t] - s_old) + (1 - alpha) * (level + damped)
        trend = beta * (new_level - level) + (1 - beta) * damped
        if seasonal:
            seas[:, t % season] = gamma * (y[t] - level - damped) + (1 - gamma) * s_old
        level = new_level
    best = int(np.argmin(sse))
    steps = np.arange(1, horizon + 1)
    damp_sum = np.cumsum(phi[best] ** steps)
    season_part = np.array([seas[best, (n + h - 1) % season] for h in steps]) if seasonal else 0.0
    path = level[best] + damp_sum * trend[best] + season_part
    return path, "ok" if seasonal else "no_season"


def forecast_ets(grid: DataFrame, train_end: dt.date, horizon: int = 16, target: str = "sales") -> DataFrame:
    """Damped-trend exponential smoothing with a weekly season, per series, clipped at 0."""
    def fit(key, pdf):
        y = pdf.sort_values("date")["y"].fillna(0.0).to_numpy()
        path, status = ets_fit_forecast(y, horizon)
        return _frame(key, train_end, path, status)

    return spread_work(_history(grid, train_end, target), SERIES_KEYS).groupBy(*SERIES_KEYS).applyInPandas(fit, OUTPUT_SCHEMA)


# ---------------------------------------------------------------- seasonal ARIMA(1,1,1)(1,0,1)_7

def _sarima_sse(d: np.ndarray, params: np.ndarray, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Conditional sum of squares for every row of ``params`` = (phi, theta, Phi, Theta).

    The differenced series follows
    d_t = phi d_{t-1} + Phi d_{t-s} - phi Phi d_{t-s-1} + e_t + theta e_{t-1} + Theta e_{t-s} + theta Theta e_{t-s-1},
    with residuals before the first full lag set taken as 0.
    """
    phi, theta, sphi, stheta = params.T.copy()
    both_ar, both_ma = phi * sphi, theta * stheta
    k, n = len(params), len(d)
    lag = season + 1
    resid = np.zeros((n, k))  # a day's residuals lie side by side
    sse = np.zeros(k)
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(lag, n):
            ar = phi * d[t - 1] + sphi * d[t - season] - both_ar * d[t - lag]
            ma = theta * resid[t - 1] + stheta * resid[t - season] + both_ma * resid[t - lag]
            e = d[t] - ar - ma
            resid[t] = e
            sse += e * e
    # a candidate whose residuals blow up is never chosen
    return np.where(np.isfinite(sse), sse, np.inf), resid.T


def sarima_fit_forecast(y: np.ndarray, horizon: int, season: int = SEASON) -> tuple[np.ndarray, str]:
    """Seasonal ARIMA(1,1,1)(1,0,1) by conditional least squares over a refined grid."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n == 0:
        return np.zeros(horizon), "empty"
    if n < 3 * (season + 1):
        return np.full(horizon, y[-1]), "last_value"
    d = np.diff(y)
    grid = np.array(list(itertools.product(SARIMA_COARSE, repeat=4)))
    sse, _ = _sarima_sse(d, grid, season)
    best = grid[int(np.argmin(sse))]
    best_sse = float(sse.min())
    for step in SARIMA_STEPS:
        offsets = np.array(list(itertools.product((-step, 0.0, step), repeat=4)))
        local = np.clip(best + offsets, -SARIMA_BOUND, SARIMA_BOUND)
        sse, _ = _sarima_sse(d, local, season)
        if sse.min() < best_sse:
            best, best_sse = local[int(np.argmin(sse))], float(sse.min())
    _, resid = _sarima_sse(d, best[None, :], season)
    phi, theta, sphi, stheta = best
    dd = list(d)
    ee = list(resid[0])
    level = y[-1]
    path = np.empty(horizon)
    lag = season + 1
    for h in range(horizon):
        ar = phi * dd[-1] + sphi * dd[-season] - phi * sphi * dd[-lag]
        ma = theta * ee[-1] + stheta * ee[-season] + theta * stheta * ee[-lag]
        step_d = ar + ma
        dd.append(step_d)
        ee.append(0.0)  # future shocks have expectation 0
        level += step_d
        path[h] = level
    return path, "ok"


def forecast_sarima(grid: DataFrame, train_end: dt.date, horizon: int = 16, target: str = "sales") -> DataFrame:
    """Seasonal ARIMA(1,1,1)(1,0,1) with period 7, per series, clipped at 0."""
    def fit(key, pdf):
        y = pdf.sort_values("date")["y"].fillna(0.0).to_numpy()
        path, status = sarima_fit_forecast(y, horizon)
        return _frame(key, train_end, path, status)

    return spread_work(_history(grid, train_end, target), SERIES_KEYS).groupBy(*SERIES_KEYS).applyInPandas(fit, OUTPUT_SCHEMA)


# ---------------------------------------------------------------- benchmark of the per-series models

MIN_TRAIN_DAYS = 30


def statistical_benchmark(grid: DataFrame, train_end: dt.date, horizon: int = 16,
                          min_train_days: int = MIN_TRAIN_DAYS) -> DataFrame:
    """Error of seasonal naive, Croston, TSB, ETS and SARIMA per series on one forecast window.

    Series qualify with at least ``min_train_days`` training rows and a full window of
    ``horizon`` actual rows. Each model forecasts all qualifying series in one plan; the
    forecasts are scored against the grid and reduced per (series, model) in one
    aggregate, then labelled with the series' demand class over its training history.
    """
    from shelfcast.functions.metrics import metric_columns
    from shelfcast.operators import baselines
    from shelfcast.operators.evaluation import attach_actuals
    from shelfcast.operators.profiling import series_profile

    t = F.lit(train_end)
    window_end = F.date_add(t, horizon)
    coverage = grid.groupBy(*SERIES_KEYS).agg(
        F.count_if(F.col("date") <= t).alias("n_train"),
        F.count_if((F.col("date") > t) & (F.col("date") <= window_end)).alias("n_actual"))
    eligible = coverage.filter((F.col("n_train") >= min_train_days) & (F.col("n_actual") == horizon)).select(
        *SERIES_KEYS)
    series = grid.join(eligible, list(SERIES_KEYS), "left_semi")
    models = {
        "seasonal_naive_7": baselines.seasonal_naive(series, train_end, horizon),
        "croston": baselines.croston(series, train_end, horizon),
        "tsb": baselines.tsb(series, train_end, horizon),
        "ets": forecast_ets(series, train_end, horizon).drop("status"),
        "sarima": forecast_sarima(series, train_end, horizon).drop("status"),
    }
    frames = [frame.withColumn("model", F.lit(name)) for name, frame in models.items()]
    forecasts = frames[0]
    for frame in frames[1:]:
        forecasts = forecasts.unionByName(frame)
    scores = attach_actuals(forecasts, series).groupBy(*SERIES_KEYS, "model").agg(*metric_columns())
    classes = series_profile(series.filter(F.col("date") <= t)).select(*SERIES_KEYS, "demand_class")
    return scores.join(classes, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS, "demand_class", "model", "n", "mae", "wape", "bias", "rmse", "rmsle", "accuracy")
