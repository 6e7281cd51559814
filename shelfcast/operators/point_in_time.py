"""Backtests on the sales that were known when a forecast was due, beside those known in the end."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_columns
from shelfcast.operators.baselines import BASELINE_FORECASTERS
from shelfcast.operators.panel import SERIES_KEYS, fill_daily_gaps, with_family

BASELINES = ("seasonal_naive_7", "four_week_mean", "dow_mean")


def daily_views(facts: DataFrame, items: DataFrame, due: dict[str, dt.date]) -> DataFrame:
    """Daily sales per series as they stood at the end of each ``due`` day, and as they stand now, from one roll-up.

    Copies of an id count once, from their first arrival on. Columns: the series keys, ``date``, ``final``, and per
    name in ``due`` the sales known by then; NULL where no row was known.
    """
    once = facts.groupBy("id").agg(*[F.max(name).alias(name) for name in ("date", "store_nbr", "item_nbr", "qty")],
                                   F.min("loaded_at").alias("arrived"))
    sold = F.coalesce(F.greatest("qty", F.lit(0.0)), F.lit(0.0))
    in_time = {name: F.col("arrived") < F.date_add(F.lit(day), 1).cast("timestamp") for name, day in due.items()}
    return with_family(once, items).groupBy(*SERIES_KEYS, "date").agg(
        F.sum(sold).alias("final"), *[F.sum(F.when(known, sold)).alias(name) for name, known in in_time.items()])


def point_in_time_backtest(facts: DataFrame, items: DataFrame, windows: list[tuple[str, dt.date, dt.date]],
                           horizon: int) -> DataFrame:
    """Error of the baselines per ``window``, ``model`` and ``view`` of the past.

    ``windows`` lists (name, last training day, first forecast day). The ``known`` view trains on rows that had arrived by the end
    of the first forecast day, the ``final`` view on all rows; neither sees sales dated after the last training day. Both
    forecast the series known in time, against all sales there are, 0 on days without any.
    """
    daily = daily_views(facts, items, {name: start for name, _, start in windows}).checkpoint()
    histories = []
    for name, train_end, _ in windows:
        past = daily.where(F.col("date") <= F.lit(train_end))
        known_in_time = F.count(name).over(Window.partitionBy(*SERIES_KEYS)) > 0
        both = F.explode(F.array(*[F.struct(F.lit(view).alias("view"), F.col(column).alias("sales"))
                                   for view, column in (("known", name), ("final", "final"))]))
        histories.append(past.withColumn("_known", known_in_time).where("_known").select(*SERIES_KEYS, "date", both.alias("_v"))
                         .where("_v.sales IS NOT NULL")
                         .select(F.lit(name).alias("window"), F.lit(train_end).alias("train_end"), "_v.view", *SERIES_KEYS, "date", "_v.sales"))
    history = reduce(DataFrame.union, histories)
    grid = fill_daily_gaps(history, F.col("train_end"), {"sales": F.lit(0.0)}, ("window", "view", *SERIES_KEYS)).checkpoint()
    forecasts = [BASELINE_FORECASTERS[model](grid.where((F.col("window") == name) & (F.col("view") == view)), train_end, horizon)
                 .select(F.lit(name).alias("window"), F.lit(model).alias("model"), F.lit(view).alias("view"), *SERIES_KEYS, "date", "prediction")
                 for name, train_end, _ in windows for view in ("known", "final") for model in BASELINES]
    actual = daily.select(*SERIES_KEYS, "date", F.col("final").alias("actual"))
    return (reduce(DataFrame.union, forecasts).join(actual, [*SERIES_KEYS, "date"], "left").fillna(0.0, subset=["actual"])
            .groupBy("window", "model", "view").agg(*metric_columns()).select("window", "model", "view", "n", "wape", "bias"))
