"""Temporal folds and closed-form forecasters: seasonal naive, four-week mean, weekday mean, Croston, TSB.

Each forecaster reads the history grid up to the last training day ``T`` and emits
``store_nbr, family, date, horizon_step, prediction`` for days T+1 .. T+H. None loops
over series or days on the driver: the recursive baselines fold a short per-series array
with Spark's higher-order ``aggregate``, and Croston/TSB use the closed form of
exponential smoothing (a weighted sum) inside one window pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.panel import GRID_CTE, SERIES_KEYS

FORECAST_COLUMNS = ("store_nbr", "family", "date", "horizon_step", "prediction")


def temporal_folds(dates: DataFrame, horizon: int = 16, folds: int = 2, holdout_days: int = 16) -> DataFrame:
    """Back-to-back validation folds of ``horizon`` days, oldest first, then the holdout.

    The holdout is the last ``holdout_days`` calendar days ending at the latest date;
    each window trains on everything before its first day.
    """
    last = dates.agg(F.max("date").alias("_last"))
    holdout_start = F.date_sub(F.col("_last"), holdout_days - 1)
    windows = last.select(F.explode(F.sequence(F.lit(1), F.lit(folds + 1))).alias("_k"), "_last")
    is_holdout = F.col("_k") == folds + 1
    start = F.when(is_holdout, holdout_start).otherwise(
        F.date_sub(holdout_start, (folds + 1 - F.col("_k")) * horizon))
    end = F.when(is_holdout, F.col("_last")).otherwise(F.date_add(start, horizon - 1))
    name = F.when(is_holdout, "holdout").otherwise(F.concat(F.lit("fold_"), F.col("_k").cast("string")))
    return windows.select(name.alias("window"), F.date_sub(start, 1).alias("train_end"),
                          start.alias("forecast_start"), end.alias("forecast_end"))


def _recent_state(grid: DataFrame, train_end: dt.date, width: int = 28, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per series with history up to T: the last ``width`` values (NULL before its start),
    its mean up to T, and its mean per weekday. One partial aggregate over the grid."""
    t = F.lit(train_end)
    hist = grid.filter(F.col("date") <= t)
    age = F.datediff(t, F.col("date"))
    recent = F.array(*[F.max(F.when(age == width - 1 - j, F.col("sales"))) for j in range(width)])
    weekday_means = F.array(*[F.avg(F.when(F.weekday("date") == k, F.col("sales"))) for k in range(7)])
    return hist.groupBy(*keys).agg(
        recent.alias("recent"), F.avg("sales").alias("series_mean"), weekday_means.alias("weekday_means"))


def _horizon_rows(state: DataFrame, train_end: dt.date, horizon: int) -> DataFrame:
    return state.withColumn("horizon_step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "date", F.date_add(F.lit(train_end), F.col("horizon_step")))


def seasonal_naive(grid: DataFrame, train_end: dt.date, horizon: int = 16, season: int = 7) -> DataFrame:
    """The value one season earlier, reusing its own forecasts past the first season.

    The forecast on T+h is the actual on T - season + 1 + (h - 1) mod season; a source day
    before the series start falls back to the series mean up to T. Clipped at 0.
    """
    state = _recent_state(grid, train_end, width=season)
    rows = _horizon_rows(state, train_end, horizon)
    source = F.element_at(F.col("recent"), ((F.col("horizon_step") - 1) % season) + 1)
    pred = F.greatest(F.coalesce(source, F.col("series_mean")), F.lit(0.0))
    return rows.select("store_nbr", "family", "date", F.col("horizon_step").cast("int"), pred.alias("prediction"))


def four_week_mean(grid: DataFrame, train_end: dt.date, horizon: int = 16, weeks: int = 4,
                   keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Mean of the present values 7, 14, 21 and 28 days earlier, feeding clipped forecasts forward.

    The per-series state is the last 28 actuals; ``aggregate`` appends one forecast per
    horizon day, so later days average earlier forecasts with the remaining actuals.
    """
    width = 7 * weeks
    state = _recent_state(grid, train_end, width, keys)

    def step(acc: Column, _h: Column) -> Column:
        n = F.size(acc)
        picks = F.array(*[F.element_at(acc, n - 7 * k + 1) for k in range(1, weeks + 1)])
        present = F.filter(picks, lambda x: x.isNotNull())
        total = F.aggregate(present, F.lit(0.0), lambda s, x: s + x)
        mean = F.when(F.size(present) > 0, total / F.size(present)).otherwise(F.col("series_mean"))
        return F.concat(acc, F.array(F.greatest(mean, F.lit(0.0))))

    rolled = state.withColumn("_path", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("recent"), step))
    forecasts = rolled.select(*keys, F.posexplode(F.slice("_path", width + 1, horizon)).alias("_i", "prediction"))
    return forecasts.select(
        *keys, F.date_add(F.lit(train_end), F.col("_i") + 1).alias("date"),
        (F.col("_i") + 1).cast("int").alias("horizon_step"), "prediction")


def dow_mean(grid: DataFrame, train_end: dt.date, horizon: int = 16) -> DataFrame:
    """Mean of all training days with the same weekday (the series mean if none); clipped at 0."""
    state = _recent_state(grid, train_end, width=1)
    rows = _horizon_rows(state, train_end, horizon)
    same_day = F.element_at(F.col("weekday_means"), F.weekday("date") + 1)
    pred = F.greatest(F.coalesce(same_day, F.col("series_mean")), F.lit(0.0))
    return rows.select("store_nbr", "family", "date", F.col("horizon_step").cast("int"), pred.alias("prediction"))


def _smoothing_state(grid: DataFrame, train_end: dt.date, alpha: float, alpha_p: float) -> DataFrame:
    """Closed-form exponential smoothing per series, in one window pass and one aggregate.

    Smoothing m values with weight alpha equals a weighted sum with weight (1-a)^(m-1) on
    the first value and a(1-a)^(m-k) on the k-th, so the recurrences of Croston (size and
    interval over sale days) and TSB (sale probability over all days) need no loop.
    """
    hist = grid.filter(F.col("date") <= F.lit(train_end)).select(*SERIES_KEYS, "date", "sales")
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    whole = Window.partitionBy(*SERIES_KEYS)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    sale = F.col("sales") > 0
    t = F.row_number().over(w)
    framed = hist.select(
        *SERIES_KEYS, "sales", sale.alias("_sale"), t.alias("_t"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.sum(sale.cast("int")).over(upto).alias("_k"),
        F.sum(sale.cast("int")).over(whole).alias("_m"),
        F.max(F.when(sale, t)).over(before).alias("_prev_t"),
    )
    k, m, n = F.col("_k"), F.col("_m"), F.col("_n")
    size_w = F.when(k == 1, F.pow(F.lit(1 - alpha), m - 1)).otherwise(alpha * F.pow(F.lit(1 - alpha), m - k))
    gap = F.when(k == 1, F.col("_t")).otherwise(F.col("_t") - F.col("_prev_t"))
    prob_w = F.when(F.col("_t") == 1, F.pow(F.lit(1 - alpha_p), n - 1)).otherwise(
        alpha_p * F.pow(F.lit(1 - alpha_p), n - F.col("_t")))
    on = F.col("_sale")
    return framed.groupBy(*SERIES_KEYS).agg(
        F.max("_m").alias("n_sales"),
        F.sum(F.when(on, size_w * F.col("sales"))).alias("size"),
        F.sum(F.when(on, size_w * gap)).alias("interval"),
        F.sum(F.when(on, prob_w)).alias("probability"),
    )


def croston(grid: DataFrame, train_end: dt.date, horizon: int = 16, alpha: float = 0.1) -> DataFrame:
    """Flat forecast: smoothed demand size / smoothed interval between sales (0 with no sale)."""
    state = _smoothing_state(grid, train_end, alpha, alpha)
    rows = _horizon_rows(state, train_end, horizon)
    pred = F.when(F.col("n_sales") > 0, F.col("size") / F.col("interval")).otherwise(F.lit(0.0))
    return rows.select("store_nbr", "family", "date", F.col("horizon_step").cast("int"), pred.alias("prediction"))


def tsb(grid: DataFrame, train_end: dt.date, horizon: int = 16, alpha_demand: float = 0.1,
        alpha_probability: float = 0.1) -> DataFrame:
    """Flat forecast: smoothed demand size x smoothed probability of a sale (0 with no sale)."""
    state = _smoothing_state(grid, train_end, alpha_demand, alpha_probability)
    rows = _horizon_rows(state, train_end, horizon)
    pred = F.when(F.col("n_sales") > 0, F.col("size") * F.col("probability")).otherwise(F.lit(0.0))
    return rows.select("store_nbr", "family", "date", F.col("horizon_step").cast("int"), pred.alias("prediction"))


BASELINE_FORECASTERS = {
    "seasonal_naive_7": seasonal_naive,
    "four_week_mean": four_week_mean,
    "dow_mean": dow_mean,
}


def baseline_forecasts(grid: DataFrame, train_end: dt.date, horizon: int = 16,
                       models=tuple(BASELINE_FORECASTERS)) -> DataFrame:
    """All baseline forecasts for one cutoff, tagged with ``model`` and ``cutoff``."""
    frames = [BASELINE_FORECASTERS[m](grid, train_end, horizon).withColumn("model", F.lit(m)) for m in models]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.withColumn("cutoff", F.lit(train_end))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _params_cte(train_end: str, horizon: int) -> str:
    return f"""params AS (SELECT DATE '{train_end}' AS t, {horizon} AS h),
hist AS (SELECT g.* FROM grid g, params WHERE g.date <= params.t),
series_mean AS (SELECT store_nbr, family, avg(sales) AS m FROM hist GROUP BY ALL),
steps AS (
  SELECT s.store_nbr, s.family, s.m, CAST(x.i AS INTEGER) AS horizon_step,
    CAST(p.t + CAST(x.i AS INTEGER) AS DATE) AS date, p.t
  FROM series_mean s, params p, range(1, {horizon} + 1) x(i)
)"""


def seasonal_naive_sql(train_end: str, horizon: int = 16) -> str:
    return "WITH " + GRID_CTE + ",\n" + _params_cte(train_end, horizon) + """
SELECT st.store_nbr, st.family, st.date, st.horizon_step,
  greatest(coalesce(h.sales, st.m), 0) AS prediction
FROM steps st LEFT JOIN hist h ON h.store_nbr = st.store_nbr AND h.family = st.family
  AND h.date = CAST(st.t - 6 + (st.horizon_step - 1) % 7 AS DATE)
"""


def dow_mean_sql(train_end: str, horizon: int = 16) -> str:
    return "WITH " + GRID_CTE + ",\n" + _params_cte(train_end, horizon) + """,
dm AS (SELECT store_nbr, family, isodow(date) AS dow, avg(sales) AS m FROM hist GROUP BY ALL)
SELECT st.store_nbr, st.family, st.date, st.horizon_step, greatest(coalesce(d.m, st.m), 0) AS prediction
FROM steps st LEFT JOIN dm d ON d.store_nbr = st.store_nbr AND d.family = st.family AND d.dow = isodow(st.date)
"""


def four_week_mean_sql(train_end: str, horizon: int = 16) -> str:
    """Layered reference: week k averages the values 7..28 days back, weeks before it included."""
    layers = ["known0 AS (SELECT store_nbr, family, date, sales AS v FROM hist)"]
    for week in range(1, (horizon + 6) // 7 + 1):
        lo, hi = 7 * (week - 1) + 1, min(7 * week, horizon)
        layers.append(f"""w{week} AS (
  SELECT st.store_nbr, st.family, st.date, st.horizon_step,
    greatest(coalesce((SELECT avg(k.v) FROM known{week - 1} k WHERE k.store_nbr = st.store_nbr
      AND k.family = st.family AND k.date IN (st.date - 7, st.date - 14, st.date - 21, st.date - 28)), st.m), 0) AS v
  FROM steps st WHERE st.horizon_step BETWEEN {lo} AND {hi}
)""")
        layers.append(f"known{week} AS (SELECT * FROM known{week - 1} UNION ALL SELECT store_nbr, family, date, v FROM w{week})")
    weeks = (horizon + 6) // 7
    union = "\nUNION ALL ".join(f"SELECT store_nbr, family, date, horizon_step, v AS prediction FROM w{k}"
                                 for k in range(1, weeks + 1))
    return "WITH " + GRID_CTE + ",\n" + _params_cte(train_end, horizon) + ",\n" + ",\n".join(layers) + "\n" + union + "\n"


def croston_sql(train_end: str, horizon: int = 16, alpha: float = 0.1) -> str:
    return "WITH " + GRID_CTE + ",\n" + _params_cte(train_end, horizon) + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS t FROM hist),
sales_days AS (
  SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY store_nbr, family) AS m,
    t - lag(t) OVER w AS q
  FROM numbered WHERE sales > 0 WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)
),
est AS (
  SELECT store_nbr, family,
    sum(CASE WHEN k = 1 THEN power(1 - {alpha}, m - 1) ELSE {alpha} * power(1 - {alpha}, m - k) END * sales) AS z,
    sum(CASE WHEN k = 1 THEN power(1 - {alpha}, m - 1) * t ELSE {alpha} * power(1 - {alpha}, m - k) * q END) AS p
  FROM sales_days GROUP BY ALL
)
SELECT st.store_nbr, st.family, st.date, st.horizon_step, coalesce(e.z / e.p, 0.0) AS prediction
FROM steps st LEFT JOIN est e USING (store_nbr, family)
"""


def tsb_sql(train_end: str, horizon: int = 16, alpha: float = 0.1) -> str:
    return "WITH " + GRID_CTE + ",\n" + _params_cte(train_end, horizon) + f""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS t,
  count(*) OVER (PARTITION BY store_nbr, family) AS n FROM hist),
sales_days AS (
  SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY store_nbr, family) AS m
  FROM numbered WHERE sales > 0 WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date)
),
est AS (
  SELECT store_nbr, family,
    sum(CASE WHEN k = 1 THEN power(1 - {alpha}, m - 1) ELSE {alpha} * power(1 - {alpha}, m - k) END * sales) AS z,
    sum(CASE WHEN t = 1 THEN power(1 - {alpha}, n - 1) ELSE {alpha} * power(1 - {alpha}, n - t) END) AS p
  FROM sales_days GROUP BY ALL
)
SELECT st.store_nbr, st.family, st.date, st.horizon_step, coalesce(e.z * e.p, 0.0) AS prediction
FROM steps st LEFT JOIN est e USING (store_nbr, family)
"""


TEMPORAL_FOLDS_SQL = """
WITH last AS (SELECT max(date) AS d FROM sales_history),
w AS (
  SELECT 'fold_1' AS "window", CAST(d - 15 - 32 AS DATE) AS forecast_start FROM last
  UNION ALL SELECT 'fold_2', CAST(d - 15 - 16 AS DATE) FROM last
  UNION ALL SELECT 'holdout', CAST(d - 15 AS DATE) FROM last
)
SELECT "window", CAST(forecast_start - 1 AS DATE) AS train_end, forecast_start,
  CAST(forecast_start + 15 AS DATE) AS forecast_end FROM w
"""

# Reference queries for the default run: last training day 2017-07-30, 16 days ahead.
SEASONAL_NAIVE_SQL = seasonal_naive_sql("2017-07-30")
FOUR_WEEK_MEAN_SQL = four_week_mean_sql("2017-07-30")
DOW_MEAN_SQL = dow_mean_sql("2017-07-30")
CROSTON_SQL = croston_sql("2017-07-30")
TSB_SQL = tsb_sql("2017-07-30")
