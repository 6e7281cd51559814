"""Forecasts that agree across levels: reconciling a hierarchy, and dealing family forecasts out to items."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.sizing import broadcast_if_small
from shelfcast.operators.baselines import four_week_mean
from shelfcast.operators.panel import SERIES_KEYS, unique_stores

LOWEST = "store_family"


def _node(level: Column, key: Column) -> Column:
    """One name per node; a missing key (no state known, or the total) is a node of its own."""
    return F.when(key.isNull(), level).otherwise(F.concat(level, F.lit(":"), key))


def upper_nodes(series: DataFrame, stores: DataFrame) -> DataFrame:
    """The nodes above every series: one row per series and ``level``, with the node's ``key`` and unique name ``node``."""
    places = broadcast_if_small(unique_stores(stores).select("store_nbr", "state", "city"))
    text = {"total": F.lit(None).cast("string"), "state": F.col("state"), "city": F.col("city"),
            "store": F.col("store_nbr").cast("string"), "family": F.col("family")}
    above = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), key.alias("key")) for level, key in text.items()]))
    return (series.select(*SERIES_KEYS).join(places, "store_nbr", "left").select(*SERIES_KEYS, above.alias("_n"))
            .select(*SERIES_KEYS, "_n.level", "_n.key", _node(F.col("_n.level"), F.col("_n.key")).alias("node")))


def adjustments(shared: DataFrame, gaps: DataFrame) -> DataFrame:
    """How much every upper node moves each of its series on each day: ``node, date, shift``.

    With series weights of 1 and node weights of 1 / n_series, the least-squares solution moves each
    series by the sum of one number per node above it. Those numbers solve a linear system over the upper nodes
    alone: the number of series that two nodes share (``shared``: a, b, n), plus each node's own on the diagonal, against
    the ``gaps`` (node, date, gap) between a node's forecast and the sum of its series' forecasts. The system has a row
    per store, family and place, however many series and sales there are; it is solved on the driver.
    """
    spark = shared.sparkSession
    counts = shared.collect()
    place = {node: k for k, node in enumerate(sorted({row["a"] for row in counts}))}
    matrix = np.zeros((len(place), len(place)))
    for row in counts:
        matrix[place[row["a"]], place[row["b"]]] += row["n"]
    matrix += np.diag(np.diag(matrix))
    rows = gaps.collect()
    days = {day: k for k, day in enumerate(sorted({row["date"] for row in rows}))}
    sides = np.zeros((len(place), len(days)))
    for row in rows:
        sides[place[row["node"]], days[row["date"]]] = row["gap"]
    solved = np.linalg.solve(matrix, sides) if len(place) else sides
    return spark.createDataFrame([(node, day, float(solved[k, j])) for node, k in place.items() for day, j in days.items()],
                                 "node string, date date, shift double")


def reconcile(series_forecasts: DataFrame, node_forecasts: DataFrame, above: DataFrame) -> DataFrame:
    """Change series and node forecasts as little as possible so that every node is the sum of its series.

    "As little" means the least sum of squared changes over all nodes and series, each divided by the number of
    its series. Reads ``store_nbr, family, date, base``, ``node, date, base`` and the rows of :func:`upper_nodes`.
    Returns ``level, key, date, n_series, base, reconciled``; nothing is clipped.
    """
    members = above.select(*SERIES_KEYS, "node")
    pairs = members.withColumnRenamed("node", "a").join(members.withColumnRenamed("node", "b"), list(SERIES_KEYS))
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("n"))
    sums = series_forecasts.join(members, list(SERIES_KEYS)).groupBy("node", "date").agg(F.sum("base").alias("sum"))
    gaps = sums.join(node_forecasts, ["node", "date"]).select("node", "date", (F.col("base") - F.col("sum")).alias("gap"))
    shifts = broadcast_if_small(adjustments(shared, gaps))
    moved = (series_forecasts.join(above, list(SERIES_KEYS)).join(shifts, ["node", "date"])
             .groupBy(*SERIES_KEYS, "date").agg(F.first("base").alias("base"), (F.first("base") + F.sum("shift")).alias("reconciled")))
    upper = (moved.select(*SERIES_KEYS, "date", "reconciled").join(above, list(SERIES_KEYS)).groupBy("level", "key", "node", "date")
             .agg(F.count("*").alias("n_series"), F.sum("reconciled").alias("reconciled"))
             .join(node_forecasts, ["node", "date"]).select("level", "key", "date", "n_series", "base", "reconciled"))
    return upper.union(moved.select(F.lit(LOWEST), F.concat_ws("|", *SERIES_KEYS), "date", F.lit(1).cast("long"), "base", "reconciled"))


def latest_run(runs: DataFrame, model: str, cutoff: dt.date) -> DataFrame:
    """The logged forecast of one model and cutoff per series and day, the highest forecast_id if there are several; NaN counts as NULL."""
    return (runs.where((F.col("model") == model) & (F.col("cutoff") == F.lit(cutoff))).groupBy(*SERIES_KEYS, "date")
            .agg(F.max(F.struct("forecast_id", F.nanvl("prediction", F.lit(None).cast("double")).alias("prediction"))).alias("run"))
            .select(*SERIES_KEYS, "date", F.col("run.prediction").alias("prediction")))


def reconciled_forecast(grid: DataFrame, runs: DataFrame, stores: DataFrame, train_end: dt.date, horizon: int,
                        model: str = "gbt_medium") -> DataFrame:
    """Reconcile a model's series forecasts with direct forecasts of every level above.

    A series takes its logged forecast, or the four-week mean where there is none; every node above takes the four-week
    mean of its own daily sales.
    """
    means = four_week_mean(grid, train_end, horizon).withColumnRenamed("prediction", "mean")
    base = means.join(latest_run(runs, model, train_end), [*SERIES_KEYS, "date"], "left").select(
        *SERIES_KEYS, "date", F.coalesce("prediction", "mean").alias("base"))
    above = upper_nodes(means.select(*SERIES_KEYS).distinct(), stores)
    daily = grid.join(above, list(SERIES_KEYS)).groupBy("node", "date").agg(F.sum("sales").alias("sales"))
    direct = four_week_mean(daily, train_end, horizon, keys=("node",)).select("node", "date", F.col("prediction").alias("base"))
    return reconcile(base, direct, above)


def item_forecast(plan: DataFrame, valid: DataFrame, items: DataFrame, runs: DataFrame, history_end: dt.date,
                  model: str = "gbt_medium", window_days: int = 365) -> DataFrame:
    """Deal each store-family forecast out to the planned items: ``id, date, store_nbr, item_nbr, prediction``.

    An item's share follows its positive sales in that store over the last ``window_days`` days; items of a family that sold
    nothing share equally. The shares of a store, family and day add up to 1. Items without a family, and
    families without a forecast, get NULL.
    """
    recent = valid.where(F.col("date") > F.date_sub(F.lit(history_end), window_days))
    weights = recent.groupBy("store_nbr", "item_nbr").agg(F.sum(F.greatest("qty", F.lit(0.0))).alias("weight"))
    together = Window.partitionBy("store_nbr", "family", "date")
    total = F.sum("weight").over(together)
    share = F.when(total > 0, F.col("weight") / total).otherwise(1 / F.count("*").over(together))
    return (plan.select("id", "date", "store_nbr", "item_nbr")
            .join(broadcast_if_small(items.select("item_nbr", "family")), "item_nbr", "left")
            .join(weights, ["store_nbr", "item_nbr"], "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
            .withColumn("share", share)
            .join(latest_run(runs, model, history_end), [*SERIES_KEYS, "date"], "left")
            .select("id", "date", "store_nbr", "item_nbr", (F.col("prediction") * F.col("share")).alias("prediction")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ITEM_PLAN_FORECAST_SQL = """
WITH valid AS (
  SELECT DISTINCT ON (id) id, date, store_nbr, item_nbr,
    CASE WHEN regexp_full_match(trim(unit_sales), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(unit_sales) AS DOUBLE) END AS qty
  FROM sales_history
),
weights AS (
  SELECT store_nbr, item_nbr, sum(greatest(coalesce(qty, 0), 0)) AS weight FROM valid
  WHERE date > (SELECT max(date) FROM sales_history) - 365 GROUP BY ALL
),
run AS (
  SELECT DISTINCT ON (store_nbr, family, date) store_nbr, family, date,
    CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS forecast
  FROM forecast_runs WHERE model = 'gbt_medium' AND cutoff = DATE '2017-08-15'
  ORDER BY store_nbr, family, date, forecast_id DESC
),
planned AS (
  SELECT p.id, p.date, p.store_nbr, p.item_nbr, i.family, coalesce(w.weight, 0) AS weight
  FROM sales_plan p LEFT JOIN item_catalog i USING (item_nbr) LEFT JOIN weights w USING (store_nbr, item_nbr)
)
SELECT id, p.date, p.store_nbr, item_nbr, forecast *
  CASE WHEN sum(weight) OVER f > 0 THEN weight / sum(weight) OVER f ELSE 1.0 / count(*) OVER f END AS prediction
FROM planned p LEFT JOIN run r ON p.store_nbr = r.store_nbr AND p.family = r.family AND p.date = r.date
WINDOW f AS (PARTITION BY p.store_nbr, p.family, p.date)
"""
