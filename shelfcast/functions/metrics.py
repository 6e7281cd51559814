"""Forecast error metrics as aggregate column expressions.

Pairs where either side is NULL, NaN or infinite are masked inside each aggregate rather
than filtered out, so an empty group still yields a row with NULL metrics and ``n = 0``.
All pieces are plain sums and averages, so they aggregate partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_pair(actual: Column | str, prediction: Column | str) -> Column:
    return is_finite(actual) & is_finite(prediction)


def metric_columns(actual: Column | str = "actual", prediction: Column | str = "prediction",
                   mask: Column | None = None) -> list[Column]:
    """n, mae, wape, bias, rmse, rmsle and accuracy over the valid pairs (and ``mask``)."""
    a, p = _col(actual), _col(prediction)
    ok = valid_pair(a, p)
    if mask is not None:
        ok = ok & F.coalesce(mask, F.lit(False))
    err = F.when(ok, F.abs(a - p))
    abs_actual = F.sum(F.when(ok, F.abs(a)))
    wape = F.when(abs_actual > 0, F.sum(err) / abs_actual)
    bias = F.when(abs_actual > 0, F.sum(F.when(ok, p - a)) / abs_actual)
    log_err = F.log1p(F.greatest(p, F.lit(0.0))) - F.log1p(F.greatest(a, F.lit(0.0)))
    return [
        F.count_if(ok).alias("n"),
        F.avg(err).alias("mae"),
        wape.alias("wape"),
        bias.alias("bias"),
        F.sqrt(F.avg(F.when(ok, (a - p) * (a - p)))).alias("rmse"),
        F.sqrt(F.avg(F.when(ok, log_err * log_err))).alias("rmsle"),
        (F.lit(1.0) - wape).alias("accuracy"),
    ]


METRIC_NAMES = ("n", "mae", "wape", "bias", "rmse", "rmsle", "accuracy")


def wape_column(actual: Column | str = "actual", prediction: Column | str = "prediction",
                mask: Column | None = None) -> Column:
    a, p = _col(actual), _col(prediction)
    ok = valid_pair(a, p)
    if mask is not None:
        ok = ok & F.coalesce(mask, F.lit(False))
    denom = F.sum(F.when(ok, F.abs(a)))
    return F.when(denom > 0, F.sum(F.when(ok, F.abs(a - p))) / denom)


def metric_sql(actual: str = "actual", prediction: str = "prediction", extra: str = "") -> str:
    """The same bundle in DuckDB SQL, for reference queries."""
    ok = (f"({actual} IS NOT NULL AND {prediction} IS NOT NULL AND NOT isnan({actual}) "
          f"AND NOT isnan({prediction}){extra})")
    denom = f"sum(CASE WHEN {ok} THEN abs({actual}) END)"
    wape = f"CASE WHEN {denom} > 0 THEN sum(CASE WHEN {ok} THEN abs({actual} - {prediction}) END) / {denom} END"
    log_err = f"(ln(1 + greatest({prediction}, 0)) - ln(1 + greatest({actual}, 0)))"
    return ",\n  ".join([
        f"count(*) FILTER (WHERE {ok}) AS n",
        f"avg(CASE WHEN {ok} THEN abs({actual} - {prediction}) END) AS mae",
        f"{wape} AS wape",
        f"CASE WHEN {denom} > 0 THEN sum(CASE WHEN {ok} THEN {prediction} - {actual} END) / {denom} END AS bias",
        f"sqrt(avg(CASE WHEN {ok} THEN ({actual} - {prediction}) * ({actual} - {prediction}) END)) AS rmse",
        f"sqrt(avg(CASE WHEN {ok} THEN {log_err} * {log_err} END)) AS rmsle",
        f"1 - ({wape}) AS accuracy",
    ])
