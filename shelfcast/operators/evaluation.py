"""Scoring logged forecasts: error bundles, segments, hierarchy levels, roll-ups and selection.

A forecast table has ``model, cutoff, date, store_nbr, family, horizon_step, prediction``.
Scoring left-joins the history grid on (store_nbr, family, date); every report below is
then one grouped aggregate (or one grouping-sets pass) over the scored table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import metric_columns, metric_sql, valid_pair, wape_column
from shelfcast.functions.sizing import broadcast_if_small
from shelfcast.operators.panel import GRID_CTE

BASELINE_MODELS = ("seasonal_naive_7", "four_week_mean", "dow_mean")
BIAS_GUARDRAIL = 0.10
COHERENCE_TOLERANCE = 1e-8


def attach_actuals(forecasts: DataFrame, grid: DataFrame) -> DataFrame:
    """Add ``actual`` (grid sales, NULL outside the grid) and ``promoted`` to forecasts."""
    actuals = grid.select("store_nbr", "family", "date", F.col("sales").alias("actual"),
                          F.col("any_promotion").alias("_promo"))
    return (forecasts.join(actuals, ["store_nbr", "family", "date"], "left")
            .withColumn("promoted", F.coalesce(F.col("_promo"), F.lit(False))).drop("_promo"))


def scored_forecasts(runs: DataFrame, grid: DataFrame, history_end: dt.date) -> DataFrame:
    """Logged forecasts whose cutoff lies before the end of history, with their actuals."""
    return attach_actuals(runs.filter(F.col("cutoff") < F.lit(history_end)), grid)


def forecast_metrics(scored: DataFrame, keys=("model", "cutoff")) -> DataFrame:
    return scored.groupBy(*keys).agg(*metric_columns())


SEGMENTS = ("family", "store_nbr", "promoted", "horizon_step")


def segmented_metrics(scored: DataFrame, segments=SEGMENTS) -> DataFrame:
    """The error bundle per model, cutoff and value of each segment column (NULL values kept).

    Each row is fanned out once per segment and reduced by one partial-then-final
    aggregate, so all segments cost one shuffle.
    """
    def as_text(c: str):
        if c == "promoted":
            return F.when(F.col(c), "true").when(~F.col(c), "false")
        return F.col(c).cast("string")

    pairs = F.array(*[F.struct(F.lit(s).alias("segment"), as_text(s).alias("segment_value")) for s in segments])
    fanned = scored.select("model", "cutoff", "actual", "prediction", F.explode(pairs).alias("_s"))
    return fanned.groupBy("model", "cutoff", F.col("_s.segment").alias("segment"),
                          F.col("_s.segment_value").alias("segment_value")).agg(*metric_columns())


# level -> the key columns that stay grouped
HIERARCHY_LEVELS = {
    "total": (),
    "state": ("state",),
    "city": ("city",),
    "store": ("store_nbr",),
    "family": ("family",),
    "state_family": ("state", "family"),
    "city_family": ("city", "family"),
    "store_family": ("store_nbr", "family"),
}
_LEVEL_COLUMNS = ("state", "city", "store_nbr", "family")


def hierarchy_metrics(scored: DataFrame, stores: DataFrame) -> DataFrame:
    """Error at eight levels of the store-geography by family hierarchy, per model and cutoff.

    Actuals and predictions are summed per date and level keys in one grouping-sets pass
    (unknown stores form their own NULL group), then each level is scored.
    """
    geo = broadcast_if_small(stores.dropDuplicates(["store_nbr"]).select("store_nbr", "state", "city"))
    rows = (scored.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
            .join(geo, "store_nbr", "left"))
    base = ["model", "cutoff", "date"]
    sets = [base + list(keys) for keys in HIERARCHY_LEVELS.values()]
    summed = rows.groupingSets(sets, *base, *_LEVEL_COLUMNS).agg(
        F.grouping_id().alias("_gid"),
        F.sum("actual").alias("actual"), F.sum("prediction").alias("prediction"))
    level = None
    for name, keys in HIERARCHY_LEVELS.items():
        gid = sum(1 << (3 - i) for i, c in enumerate(_LEVEL_COLUMNS) if c not in keys)
        level = (F.when(F.col("_gid") == gid, name) if level is None
                 else level.when(F.col("_gid") == gid, name))
    labelled = summed.withColumn("level", level)
    return labelled.groupBy("model", "cutoff", "level").agg(
        *metric_columns(),
        F.count_distinct(F.struct(*_LEVEL_COLUMNS)).alias("n_groups"),
    )


def rollup_levels(runs: DataFrame) -> DataFrame:
    """Bottom-up daily forecast totals at total, store and family level, for every run."""
    ok = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    sums = runs.groupingSets(
        [["model", "cutoff", "date"], ["model", "cutoff", "date", "store_nbr"], ["model", "cutoff", "date", "family"]],
        "model", "cutoff", "date", "store_nbr", "family",
    ).agg(F.grouping_id().alias("_gid"),
          F.sum(F.when(ok, F.col("prediction"))).alias("prediction"))
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "store").otherwise("family")
    key = (F.when(F.col("_gid") == 1, F.col("store_nbr").cast("string"))
           .when(F.col("_gid") == 2, F.col("family")))
    return sums.select("model", "cutoff", level.alias("level"), key.alias("key"), "date", "prediction")


def forecast_rollup(runs: DataFrame, cutoff: dt.date) -> DataFrame:
    """Totals for the runs made at ``cutoff``."""
    return rollup_levels(runs.filter(F.col("cutoff") == F.lit(cutoff))).drop("cutoff")


def bottom_up_coherence(runs: DataFrame, parents: DataFrame, tolerance: float = COHERENCE_TOLERANCE) -> DataFrame:
    """Largest gap per (model, cutoff) between store totals in ``parents`` and the sum of their children.

    ``parents`` is a roll-up table (level, key, date, prediction per model and cutoff), so
    the check compares two independently produced tables.
    """
    ok = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    children = runs.groupBy("model", "cutoff", "date", "store_nbr").agg(
        F.sum(F.when(ok, F.col("prediction"))).alias("child"))
    store_totals = parents.filter(F.col("level") == "store").select(
        "model", "cutoff", "date", F.col("key").cast("long").alias("store_nbr"), F.col("prediction").alias("parent"))
    joined = children.join(store_totals, ["model", "cutoff", "date", "store_nbr"], "full")
    gaps = joined.groupBy("model", "cutoff").agg(F.max(F.abs(F.col("parent") - F.col("child"))).alias("max_abs_gap"))
    return gaps.withColumn("coherent", F.col("max_abs_gap") <= F.lit(tolerance))


def weighted_rmsle(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """Family-weighted RMSLE of date-by-family totals, per model and cutoff.

    Totals sum the rows of each date and family that have a prediction, whether or not their
    sales are known; weights that are missing, negative or not finite drop the total; NULL when
    the weights sum to 0.
    """
    ok = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    totals = scored.groupBy("model", "cutoff", "date", "family").agg(
        F.sum(F.when(ok, F.col("actual"))).alias("actual"),
        F.sum(F.when(ok, F.col("prediction"))).alias("prediction"))
    joined = totals.join(weights.select("family", F.col("family_weight").alias("w")), "family", "left")
    w = F.col("w")
    keep = valid_pair("actual", "prediction") & w.isNotNull() & ~F.isnan(w) & (w >= 0) & (F.abs(w) < float("inf"))
    err = F.log1p(F.greatest("prediction", F.lit(0.0))) - F.log1p(F.greatest("actual", F.lit(0.0)))
    wsum = F.sum(F.when(keep, w))
    return joined.groupBy("model", "cutoff").agg(
        F.when(wsum > 0, F.sqrt(F.sum(F.when(keep, w * err * err)) / wsum)).alias("weighted_rmsle"))


def fold_scores(scored: DataFrame) -> DataFrame:
    """Per model and cutoff: the error bundle, promotion-day WAPE and a status."""
    return scored.groupBy("model", "cutoff").agg(
        *metric_columns(), wape_column(mask=F.col("promoted")).alias("promo_wape"),
    ).withColumn("status", F.when(F.col("n") > 0, "ok").otherwise("no_pairs"))


def validation_summary(scores: DataFrame, fold_cutoffs: list[dt.date]) -> DataFrame:
    """Per candidate over its ``ok`` validation folds: mean and spread of WAPE, mean bias, MAE, RMSLE, promo WAPE.

    A candidate without such a fold stays, with ``n_folds`` 0 and NULL for the rest.
    """
    counts = F.col("cutoff").isin(*fold_cutoffs) & (F.col("status") == "ok")

    def scored(name: str) -> Column:
        return F.when(counts, F.col(name))

    return scores.groupBy("model").agg(
        F.avg(scored("wape")).alias("mean_wape"),
        F.stddev_samp(scored("wape")).alias("std_wape"),
        F.avg(scored("bias")).alias("mean_bias"),
        F.avg(scored("mae")).alias("mean_mae"),
        F.avg(scored("rmsle")).alias("mean_rmsle"),
        F.avg(scored("promo_wape")).alias("mean_promo_wape"),
        F.count_distinct(scored("cutoff")).alias("n_folds"),
    )


def select_champion(summary: DataFrame, guardrail: float = BIAS_GUARDRAIL) -> DataFrame:
    """Lowest mean WAPE among candidates within the bias guardrail (all if none is), then std, promo WAPE, name.

    The candidate table has one row per model, so the ordering runs in one small task.
    """
    eligible = F.coalesce(F.abs(F.col("mean_bias")) <= guardrail, F.lit(False))
    everyone = Window.partitionBy()
    ranked = (summary.withColumn("_eligible", eligible)
              .withColumn("guardrail_passed", F.max(F.col("_eligible").cast("int")).over(everyone) == 1))
    pool = ranked.filter(F.col("_eligible") | ~F.col("guardrail_passed"))
    order = Window.partitionBy().orderBy(F.asc_nulls_last("mean_wape"), F.asc_nulls_last("std_wape"),
                                         F.asc_nulls_last("mean_promo_wape"), F.asc("model"))
    return (pool.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
            .select("model", "mean_wape", "mean_bias", "guardrail_passed"))


def rankings(tables: dict[str, DataFrame]) -> DataFrame:
    """Put the items of several small report tables in order: ``ranking, position, item, value, alert``.

    Items with an ``alert`` (a column a table may have) come first, then the highest ``value``, NULL last; ties go by item.
    """
    rows = [(table if "alert" in table.columns else table.withColumn("alert", F.lit(None).cast("boolean")))
            .select(F.lit(name).alias("ranking"), "item", "value", "alert") for name, table in tables.items()]
    order = Window.partitionBy("ranking").orderBy(F.desc_nulls_last("alert"), F.desc_nulls_last("value"), "item")
    return reduce(DataFrame.union, rows).select("ranking", F.row_number().over(order).alias("position"), "item", "value", "alert")


def gain_vs_baseline(summary: DataFrame, champion: DataFrame, baselines=BASELINE_MODELS) -> DataFrame:
    """Relative WAPE gain of the champion over the best baseline; NULL when undefined."""
    none = F.lit(None).cast("double")
    best = summary.filter(F.col("model").isin(*baselines)).agg(
        F.min("mean_wape").alias("best_baseline_wape"), none.alias("champion_wape"))
    champ = champion.select(none.alias("best_baseline_wape"), F.col("mean_wape").alias("champion_wape"))
    # Two one-row tables combined by a union and an aggregate: no join is needed.
    row = best.unionByName(champ).agg(
        F.max("best_baseline_wape").alias("best_baseline_wape"), F.max("champion_wape").alias("champion_wape"))
    b, c = F.col("best_baseline_wape"), F.col("champion_wape")
    return row.select(b, c, F.when(b != 0, (b - c) / b).alias("gain"))


def forecast_lookup(forecast: DataFrame, store_nbr: int | None = None, family: str | None = None,
                    start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """Filter a forecast table by optional store, family and inclusive dates; ISO dates; sorted."""
    rows = forecast
    if store_nbr is not None:
        rows = rows.filter(F.col("store_nbr") == F.lit(store_nbr))
    if family is not None:
        rows = rows.filter(F.col("family") == F.lit(family))
    if start_date is not None:
        rows = rows.filter(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.filter(F.col("date") <= F.lit(end_date))
    return rows.orderBy("date", "store_nbr", "family").select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "store_nbr", "family",
        F.nanvl(F.col("prediction"), F.lit(None).cast("double")).alias("prediction"))


def actual_vs_forecast_long(scored: DataFrame) -> DataFrame:
    """One row per scored forecast and series kind ('actual' or 'prediction')."""
    wide = scored.select("model", "cutoff", "date", "store_nbr", "family",
                         F.col("actual").alias("actual"),
                         F.nanvl(F.col("prediction"), F.lit(None).cast("double")).alias("prediction"))
    return wide.unpivot(["model", "cutoff", "date", "store_nbr", "family"], ["actual", "prediction"], "series", "sales")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORED_CTE = GRID_CTE + """,
scored AS (
  SELECT r.*, g.sales AS actual, coalesce(g.any_promotion, false) AS promoted
  FROM forecast_runs r LEFT JOIN grid g USING (store_nbr, family, date)
  WHERE r.cutoff < (SELECT end_date FROM bounds)
)"""

FORECAST_METRICS_SQL = "WITH " + SCORED_CTE + f"""
SELECT model, cutoff, {metric_sql()} FROM scored GROUP BY model, cutoff
"""

SEGMENTED_METRICS_SQL = "WITH " + SCORED_CTE + f""",
fanned AS (
  SELECT model, cutoff, actual, prediction, 'family' AS segment, family AS segment_value FROM scored
  UNION ALL SELECT model, cutoff, actual, prediction, 'store_nbr', CAST(store_nbr AS VARCHAR) FROM scored
  UNION ALL SELECT model, cutoff, actual, prediction, 'promoted', CASE WHEN promoted THEN 'true' ELSE 'false' END FROM scored
  UNION ALL SELECT model, cutoff, actual, prediction, 'horizon_step', CAST(horizon_step AS VARCHAR) FROM scored
)
SELECT model, cutoff, segment, segment_value, {metric_sql()} FROM fanned GROUP BY ALL
"""

HIERARCHY_METRICS_SQL = "WITH " + SCORED_CTE + """,
rows AS (
  SELECT s.*, m.state, m.city FROM scored s LEFT JOIN store_master m USING (store_nbr)
  WHERE s.prediction IS NOT NULL AND NOT isnan(s.prediction)
),
summed AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT model, cutoff, '{level}' AS level, date, "
    + ", ".join(f"{c}" if c in keys else f"NULL AS {c}" for c in ("state", "city", "store_nbr", "family"))
    + ", sum(actual) AS actual, sum(prediction) AS prediction FROM rows GROUP BY model, cutoff, date"
    + "".join(f", {c}" for c in keys)
    for level, keys in HIERARCHY_LEVELS.items()
) + f"""
)
SELECT model, cutoff, level, {metric_sql()},
  count(DISTINCT (state, city, store_nbr, family)) AS n_groups
FROM summed GROUP BY model, cutoff, level
"""

ROLLUP_CTE = """
rolled AS (
  SELECT model, cutoff, 'total' AS level, CAST(NULL AS VARCHAR) AS key, date,
    sum(prediction) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction)) AS prediction
  FROM forecast_runs GROUP BY model, cutoff, date
  UNION ALL
  SELECT model, cutoff, 'store', CAST(store_nbr AS VARCHAR), date,
    sum(prediction) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction))
  FROM forecast_runs GROUP BY model, cutoff, store_nbr, date
  UNION ALL
  SELECT model, cutoff, 'family', family, date,
    sum(prediction) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction))
  FROM forecast_runs GROUP BY model, cutoff, family, date
)"""

FORECAST_ROLLUP_SQL = "WITH " + ROLLUP_CTE + """
SELECT model, level, key, date, prediction FROM rolled
WHERE cutoff = (SELECT max(cutoff) FROM forecast_runs)
"""

BOTTOM_UP_COHERENCE_SQL = "WITH " + ROLLUP_CTE + """,
children AS (
  SELECT model, cutoff, date, store_nbr,
    sum(prediction) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction)) AS child
  FROM forecast_runs GROUP BY ALL
),
parents AS (SELECT model, cutoff, date, CAST(key AS BIGINT) AS store_nbr, prediction AS parent FROM rolled WHERE level = 'store')
SELECT model, cutoff, max(abs(parent - child)) AS max_abs_gap, max(abs(parent - child)) <= 1e-8 AS coherent
FROM children FULL JOIN parents USING (model, cutoff, date, store_nbr) GROUP BY model, cutoff
"""

FORECAST_LOOKUP_SQL = """
SELECT strftime(date, '%Y-%m-%d') AS date, store_nbr, family,
  CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
FROM forecast_runs
WHERE cutoff = (SELECT max(cutoff) FROM forecast_runs) AND model = 'gbt_medium' AND family = 'DAIRY'
  AND date BETWEEN DATE '2017-08-20' AND DATE '2017-08-25'
"""

ACTUAL_VS_FORECAST_LONG_SQL = "WITH " + SCORED_CTE + """
SELECT model, cutoff, date, store_nbr, family, 'actual' AS series, actual AS sales FROM scored
UNION ALL
SELECT model, cutoff, date, store_nbr, family, 'prediction', CASE WHEN isnan(prediction) THEN NULL ELSE prediction END FROM scored
"""


VALIDATION_SUMMARY_CTE = SCORED_CTE + """,
fold_cutoffs AS (
  SELECT CAST(d - 15 - 16 * k - 1 AS DATE) AS cutoff
  FROM (SELECT max(date) AS d FROM sales_history), (VALUES (1), (2)) v(k)
),
scores AS (
  SELECT model, cutoff, """ + metric_sql() + """,
    CASE WHEN sum(CASE WHEN promoted AND actual IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
                       THEN abs(actual) END) > 0
         THEN sum(CASE WHEN promoted AND actual IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
                       THEN abs(actual - prediction) END)
            / sum(CASE WHEN promoted AND actual IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
                       THEN abs(actual) END) END AS promo_wape
  FROM scored WHERE cutoff IN (SELECT cutoff FROM fold_cutoffs) GROUP BY model, cutoff
),
summary AS (
  SELECT model, avg(wape) AS mean_wape, stddev_samp(wape) AS std_wape, avg(bias) AS mean_bias,
    avg(mae) AS mean_mae, avg(rmsle) AS mean_rmsle, avg(promo_wape) AS mean_promo_wape,
    count(DISTINCT cutoff) AS n_folds
  FROM scores WHERE n > 0 GROUP BY model
),
ranked AS (
  SELECT *, coalesce(abs(mean_bias) <= 0.10, false) AS eligible,
    bool_or(coalesce(abs(mean_bias) <= 0.10, false)) OVER () AS guardrail_passed
  FROM summary
),
champion AS (
  SELECT model, mean_wape, mean_bias, guardrail_passed FROM ranked
  WHERE eligible OR NOT guardrail_passed
  ORDER BY mean_wape ASC NULLS LAST, std_wape ASC NULLS LAST, mean_promo_wape ASC NULLS LAST, model
  LIMIT 1
)"""

VALIDATION_SUMMARY_SQL = "WITH " + VALIDATION_SUMMARY_CTE + "\nSELECT * FROM summary\n"
SELECT_CHAMPION_SQL = "WITH " + VALIDATION_SUMMARY_CTE + "\nSELECT * FROM champion\n"
GAIN_VS_BASELINE_SQL = "WITH " + VALIDATION_SUMMARY_CTE + """
SELECT b.best_baseline_wape, c.mean_wape AS champion_wape,
  CASE WHEN b.best_baseline_wape <> 0 THEN (b.best_baseline_wape - c.mean_wape) / b.best_baseline_wape END AS gain
FROM (SELECT min(mean_wape) AS best_baseline_wape FROM summary
      WHERE model IN ('seasonal_naive_7', 'four_week_mean', 'dow_mean')) b, champion c
"""
