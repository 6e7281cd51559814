"""Feature diagnostics: missingness, correlated pairs, screening, imputation and encoding, mutual information.

Per-feature statistics work on the long form ``(feature, value)`` so one aggregation
covers every feature; pairwise correlations merge the moments of each task's rows
(one pass over the table for all pairs). Only per-feature summaries reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.quantiles import exact_quantiles
from shelfcast.functions.sizing import broadcast_if_small
from shelfcast.operators.features import ROLLING_WINDOWS, SALES_LAGS
from shelfcast.operators.panel import GRID_CTE

MAX_MISSING_RATE = 0.95
CORRELATION_THRESHOLD = 0.995
MIN_MI_ROWS = 20
# A column whose variance is a smaller share of its squared mean is constant but for rounding.
ROUNDING = 1e-26


def lag_window_features() -> list[str]:
    """Column order of the sales lags followed by the rolling statistics."""
    names = [f"sales_lag_{n}" for n in SALES_LAGS]
    for n in ROLLING_WINDOWS:
        names += [f"rolling_mean_{n}", f"rolling_median_{n}", f"rolling_std_{n}"]
    return names + ["recent_trend"]


def _long(table: DataFrame, features: list[str], extra: list[str] | None = None) -> DataFrame:
    keep = extra or []
    return table.select(*keep, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        keep, features, "feature", "value")


def feature_missingness(table: DataFrame, features: list[str], max_missing: float = MAX_MISSING_RATE) -> DataFrame:
    """Missing rate, distinct values (NULL counted once) and the keep decision per feature.

    Values are compared after rounding to 9 decimals, so window statistics that differ
    only in the last bits of floating-point summation count as one value.
    """
    long = _long(table, features)
    stats = long.groupBy("feature").agg(
        F.avg(F.col("value").isNull().cast("double")).alias("missing_rate"),
        (F.count_distinct(F.round("value", 9)) + F.max(F.col("value").isNull().cast("int"))).cast("long")
        .alias("n_distinct"))
    return stats.withColumn("keep", (F.col("missing_rate") <= max_missing) & (F.col("n_distinct") > 1))


def merge_moments(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Combine the pair moments of two sets of rows (see :func:`pair_moments`)."""
    (n, mean, square, cross), (m, other_mean, other_square, other_cross) = left, right
    total = n + m
    weight = np.divide(m, total, out=np.zeros_like(total), where=total > 0)
    apart = other_mean - mean
    between = n * weight
    return (total, mean + apart * weight, square + other_square + apart * apart * between,
            cross + other_cross + apart * apart.T * between)


def pair_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Moments of every pair of columns over the rows where both are known (not NaN).

    Returns four square matrices: the number of such rows; the mean of column i over them; the sum
    of its squared distances from that mean; and the sum of products of both columns' distances.
    """
    known = ~np.isnan(values)
    start = values[known.argmax(axis=0), np.arange(values.shape[1])]
    start = np.where(np.isnan(start), 0.0, start)  # sums of distances from a value of the column stay small
    apart, mask = np.where(known, values - start, 0.0), known.astype(np.float64)
    n = mask.T @ mask
    total = apart.T @ mask
    mean = np.divide(total, n, out=np.zeros_like(total), where=n > 0)
    return n, mean + start[:, None], (apart * apart).T @ mask - total * mean, apart.T @ apart - total * mean.T


_MOMENTS = "feature_a string, feature_b string, n double, x double, y double, xx double, yy double, xy double"


def pair_correlations(table: DataFrame, features: list[str]) -> DataFrame:
    """Pearson r on pairwise complete rows for every pair (a before b).

    NULL when fewer than two rows are complete or either side is constant; NaN counts as missing.
    Each task reduces its rows to one set of moments per pair by matrix products, so one pass
    over the table serves all pairs and only those few rows are shuffled.
    """
    places = [(i, j) for i in range(len(features)) for j in range(i + 1, len(features))]
    if not places:
        return table.sparkSession.createDataFrame([], "feature_a string, feature_b string, r double")
    names = ([features[i] for i, _ in places], [features[j] for _, j in places])
    first, second = np.array([i for i, _ in places], int), np.array([j for _, j in places], int)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                part = pair_moments(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                found = part if found is None else merge_moments(found, part)
        if found is not None:
            n, mean, square, cross = found
            columns = (n[first, second], mean[first, second], mean[second, first],
                       square[first, second], square[second, first], cross[first, second])
            yield pa.record_batch([pa.array(side, pa.string()) for side in names] + [pa.array(c) for c in columns],
                                  ["feature_a", "feature_b", "n", "x", "y", "xx", "yy", "xy"])

    parts = table.select(*[F.col(c).cast("double").alias(f"_{k}") for k, c in enumerate(features)]).mapInArrow(moments, _MOMENTS)
    pair = Window.partitionBy("feature_a", "feature_b")
    parts = parts.where("n > 0").withColumns({c: F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair) for c in ("x", "y")}
                                             | {"from_x": F.col("x"), "from_y": F.col("y")})
    dx, dy = F.col("from_x") - F.col("x"), F.col("from_y") - F.col("y")
    sums = parts.groupBy("feature_a", "feature_b").agg(
        F.sum(F.col("xx") + F.col("n") * dx * dx).alias("xx"), F.sum(F.col("yy") + F.col("n") * dy * dy).alias("yy"),
        F.sum(F.col("xy") + F.col("n") * dx * dy).alias("xy"),
        *[(F.sum("n") * F.max(F.col(c) * F.col(c)) * ROUNDING).alias(f"least_{c}") for c in ("x", "y")])
    varies = (F.col("xx") > F.col("least_x")) & (F.col("yy") > F.col("least_y"))
    return sums.select("feature_a", "feature_b", F.when(varies, F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("r"))


def correlated_pairs(table: DataFrame, features: list[str], threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    return pair_correlations(table, features).filter(F.abs(F.col("r")) >= threshold)


class NoFeaturesLeftError(ValueError):
    """Raised when screening removes every candidate feature."""


def feature_screening(table: DataFrame, features: list[str], train_end: dt.date | None = None,
                      max_missing: float = MAX_MISSING_RATE, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Drop sparse or constant features, then later members of highly correlated pairs.

    Walks the kept features in order and drops one whose |r| with an earlier feature
    that is still kept reaches ``threshold``. The statistics are computed on Spark; the
    walk reads only the per-feature and per-pair summaries.
    """
    spark = table.sparkSession
    rows = table if train_end is None else table.filter(F.col("date") <= F.lit(train_end))
    missing = {r["feature"]: r for r in feature_missingness(rows, features, max_missing).collect()}
    reasons: dict[str, str | None] = {}
    kept: list[str] = []
    for name in features:
        info = missing[name]
        if info["missing_rate"] > max_missing:
            reasons[name] = "missing"
        elif info["n_distinct"] <= 1:
            reasons[name] = "constant"
        else:
            kept.append(name)
    corr = {(r["feature_a"], r["feature_b"]): r["r"] for r in pair_correlations(rows, kept).collect()}
    selected: list[str] = []
    for name in kept:
        if any(corr.get((earlier, name)) is not None and abs(corr[(earlier, name)]) >= threshold for earlier in selected):
            reasons[name] = "correlated"
        else:
            selected.append(name)
            reasons[name] = None
    if not selected:
        raise NoFeaturesLeftError("feature screening removed every feature")
    return spark.createDataFrame([(f, reasons[f] is None, reasons[f]) for f in features],
                                 "feature string, selected boolean, reason string")


def impute_encode(table: DataFrame, numeric: list[str], categorical: list[str], train_end: dt.date) -> DataFrame:
    """Median-fill numeric columns and code categorical ones, both learned on rows up to ``train_end``.

    Numeric: ``<c>_filled`` takes the exact training median (midpoint for even counts);
    ``<c>_missing`` flags the original NULL, for columns that had a NULL in training.
    Categorical: NULL becomes the training mode (ties to the smallest text), then
    ``<c>_code`` is the 0-based position among sorted distinct training values; unseen -1.
    """
    train = table.filter(F.col("date") <= F.lit(train_end))
    out = table
    gaps = train.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in numeric]).first() if numeric else {}
    for c in numeric:
        median = exact_quantiles(train, c, [0.5])[0]
        out = out.withColumn(f"{c}_filled", F.coalesce(F.col(c).cast("double"), F.lit(median).cast("double")))
        if gaps[c]:
            out = out.withColumn(f"{c}_missing", F.col(c).isNull())
    for c in categorical:
        mode = train.agg(F.mode(c, deterministic=True)).first()[0]
        filled = F.coalesce(F.col(c), F.lit(mode))
        levels = train.select(F.coalesce(F.col(c), F.lit(mode)).alias("_v")).distinct()
        dictionary = levels.withColumn("_code", (F.row_number().over(Window.orderBy("_v")) - 1).cast("int"))
        out = (out.withColumn("_v", filled)
               .join(broadcast_if_small(dictionary), "_v", "left")
               .withColumn(f"{c}_code", F.coalesce(F.col("_code"), F.lit(-1)).cast("int"))
               .drop("_v", "_code"))
    return out


def mutual_information(table: DataFrame, features: list[str], target: str = "sales", bins: int = 10,
                       min_rows: int = MIN_MI_ROWS) -> DataFrame:
    """Rank features by binned mutual information with the target, in nats.

    Each feature and the target are cut at their approximate deciles (learned in one
    aggregate); NULL features take their median bin. MI = sum p(x,y) ln(p(x,y) / (p(x) p(y))).
    Needs at least ``min_rows`` rows with a target.
    """
    rows = table.filter(F.col(target).isNotNull())
    probs = [i / bins for i in range(1, bins)]
    long = _long(rows, features, extra=[target]).withColumnRenamed(target, "_y")
    edges = long.groupBy("feature").agg(
        F.percentile_approx("value", probs, 10_000).alias("_edges"),
        F.percentile_approx("value", 0.5, 10_000).alias("_median"))
    # the target's decile edges are a handful of numbers: read them once and inline them
    y_edges = rows.agg(F.percentile_approx(target, probs, 10_000)).first()[0] or []
    binned = (long.join(broadcast_if_small(edges), "feature")
              .withColumn("_yedges", F.array(*[F.lit(float(e)) for e in y_edges]).cast("array<double>"))
              .withColumn("_x", F.coalesce(F.col("value"), F.col("_median")))
              .select("feature",
                      F.size(F.filter("_edges", lambda e: e <= F.col("_x"))).alias("bx"),
                      F.size(F.filter("_yedges", lambda e: e <= F.col("_y"))).alias("by")))
    joint = binned.groupBy("feature", "bx", "by").agg(F.count(F.lit(1)).alias("n_xy"))
    by_feature = Window.partitionBy("feature")
    joint = (joint.withColumn("n", F.sum("n_xy").over(by_feature))
             .withColumn("n_x", F.sum("n_xy").over(Window.partitionBy("feature", "bx")))
             .withColumn("n_y", F.sum("n_xy").over(Window.partitionBy("feature", "by"))))
    term = (F.col("n_xy") / F.col("n")) * F.log(F.col("n_xy") * F.col("n") / (F.col("n_x") * F.col("n_y")))
    mi = joint.groupBy("feature").agg(F.sum(term).alias("mutual_information"), F.max("n").alias("n_rows"))
    mi = mi.withColumn("mutual_information", F.when(F.col("n_rows") >= min_rows, F.col("mutual_information")))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("mutual_information"), "feature"))
    return mi.withColumn("rank", rank)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _features_cte() -> str:
    from shelfcast.operators.features import ROLLING_WINDOW_STATS_SQL_BODY, SALES_LAGS_SQL_BODY
    return (GRID_CTE + ",\nlags AS (" + SALES_LAGS_SQL_BODY + "),\nrolls AS (" + ROLLING_WINDOW_STATS_SQL_BODY
            + "),\nfeat AS (SELECT * FROM lags JOIN rolls USING (store_nbr, family, date))")


FEATURE_MISSINGNESS_SQL = "WITH " + _features_cte() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate, "
    f"CAST(count(DISTINCT round({c}, 9)) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct, "
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) <= 0.95 AND "
    f"count(DISTINCT round({c}, 9)) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 AS keep FROM feat"
    for c in lag_window_features()) + "\n"


def _pairs_sql() -> str:
    names = lag_window_features()
    items = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            r = (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                 f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")
            items.append(f"{{'feature_a': '{a}', 'feature_b': '{b}', 'r': {r}}}")
    return "SELECT unnest(l, recursive := true) FROM (SELECT [" + ",\n".join(items) + "] AS l FROM feat)"


CORRELATED_PAIRS_SQL = "WITH " + _features_cte() + ",\npairs AS (\n" + _pairs_sql() + "\n)\nSELECT * FROM pairs WHERE abs(r) >= 0.995\n"

IMPUTE_ENCODE_SQL = "WITH " + GRID_CTE + """,
lags AS (
  SELECT g.store_nbr, g.family, g.date, lag(g.sales, 7) OVER (PARTITION BY g.store_nbr, g.family ORDER BY g.date) AS l7,
    m.type
  FROM grid g LEFT JOIN store_master m USING (store_nbr)
),
train AS (SELECT * FROM lags WHERE date <= DATE '2017-07-30'),
med AS (SELECT quantile_cont(l7, 0.5) AS m FROM train),
fam_mode AS (SELECT family AS v FROM train GROUP BY family ORDER BY count(*) DESC, family LIMIT 1),
type_mode AS (SELECT type AS v FROM train WHERE type IS NOT NULL GROUP BY type ORDER BY count(*) DESC, type LIMIT 1),
fam_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
              FROM (SELECT DISTINCT coalesce(family, (SELECT v FROM fam_mode)) AS v FROM train)),
type_codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
               FROM (SELECT DISTINCT coalesce(type, (SELECT v FROM type_mode)) AS v FROM train))
SELECT l.store_nbr, l.family, l.date, coalesce(l.l7, (SELECT m FROM med)) AS sales_lag_7_filled,
  l.l7 IS NULL AS sales_lag_7_missing,
  coalesce(f.code, -1) AS family_code, coalesce(t.code, -1) AS type_code
FROM lags l
LEFT JOIN fam_codes f ON f.v = coalesce(l.family, (SELECT v FROM fam_mode))
LEFT JOIN type_codes t ON t.v = coalesce(l.type, (SELECT v FROM type_mode))
"""
