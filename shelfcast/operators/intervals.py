"""Prediction intervals for logged forecasts, from the errors known when each was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import GRID_CTE

COVERAGE = 0.90


def forecast_intervals(forecasts: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Give every forecast an interval that held ``coverage`` of its model's past errors on the same series.

    ``forecasts`` has ``forecast_id, model, cutoff, date, store_nbr, family, prediction, actual``. Known errors are those
    of any forecast of the same model, store and family dated on or before the row's cutoff, so sales after a
    cutoff never change its intervals. Bounds are clipped at 0; they are NULL without known errors or without a prediction.

    Each forecast enters one time line twice: with its error on its date, and asking on its cutoff. One window per
    model and series then answers all cutoffs, without joining forecasts to each other.
    """
    prediction = F.when(~F.isnan("prediction"), F.col("prediction"))
    error = F.col("actual") - prediction
    asks = F.struct(F.col("cutoff").alias("day"), F.lit(None).cast("double").alias("error"), F.lit(True).alias("asks"))
    tells = F.struct(F.col("date").alias("day"), error.alias("error"), F.lit(False).alias("asks"))
    line = (forecasts.select("forecast_id", "model", "store_nbr", "family", "actual", prediction.alias("prediction"),
                             F.explode(F.array(asks, tells)).alias("at"))
            .select("*", "at.*").where("asks or error is not null and day is not null"))
    known = (Window.partitionBy("model", "store_nbr", "family").orderBy(F.unix_date("day"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tails = F.percentile("error", F.array(F.lit((1 - coverage) / 2), F.lit((1 + coverage) / 2)))
    found = line.withColumns({"n_errors": F.count("error").over(known), "tails": tails.over(known)}).where("asks")
    bounds = [F.when(F.col("prediction").isNotNull() & (F.col("n_errors") > 0),
                     F.greatest(F.col("prediction") + F.get("tails", F.lit(k)), F.lit(0.0))) for k in (0, 1)]
    return (found.withColumns({"lower": bounds[0], "upper": bounds[1]})
            .select("forecast_id", "n_errors", "lower", "upper", "actual",
                    F.when(F.col("actual").isNotNull() & F.col("lower").isNotNull(),
                           F.col("actual").between(F.col("lower"), F.col("upper"))).alias("covered")))


FORECAST_INTERVALS_SQL = "WITH " + GRID_CTE + """,
runs AS (
  SELECT r.forecast_id, r.model, r.cutoff, r.date, r.store_nbr, r.family, g.sales AS actual,
    CASE WHEN NOT isnan(r.prediction) THEN r.prediction END AS prediction
  FROM forecast_runs r LEFT JOIN grid g USING (store_nbr, family, date)
),
known AS (
  SELECT a.model, a.store_nbr, a.family, a.cutoff, count(*) AS n_errors,
    quantile_cont(e.actual - e.prediction, 0.05) AS low, quantile_cont(e.actual - e.prediction, 0.95) AS high
  FROM (SELECT DISTINCT model, store_nbr, family, cutoff FROM runs) a
  JOIN runs e ON e.model = a.model AND e.store_nbr = a.store_nbr AND e.family = a.family AND e.date <= a.cutoff
  WHERE e.actual IS NOT NULL AND e.prediction IS NOT NULL
  GROUP BY ALL
),
bounded AS (
  SELECT r.forecast_id, coalesce(k.n_errors, 0) AS n_errors, r.actual,
    CASE WHEN r.prediction + k.low IS NOT NULL THEN greatest(r.prediction + k.low, 0.0) END AS lower,
    CASE WHEN r.prediction + k.high IS NOT NULL THEN greatest(r.prediction + k.high, 0.0) END AS upper
  FROM runs r LEFT JOIN known k USING (model, store_nbr, family, cutoff)
)
SELECT forecast_id, n_errors, lower, upper, actual, actual BETWEEN lower AND upper AS covered FROM bounded
"""
