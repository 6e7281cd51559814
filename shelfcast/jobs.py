"""Named jobs: each reads the raw tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``. ``tables_dir`` holds
one Parquet dataset per raw table (``sales_history.parquet``, ``item_catalog.parquet``, ...).
Defaults for dates follow the data: the grid ends at the latest sales date, the last
training day is the day before the 16-day holdout, and the plan starts the day after
history. Pass explicit values to the operators for other settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.sizing import broadcast_if_small
from shelfcast.operators import (audit, baselines, diagnostics, drift, evaluation, features, intervals, item_grain, models,
                                 panel, point_in_time, profiling, reconciliation, replenishment, scope, statistical)
from shelfcast.operators import trading_gaps as gaps
from shelfcast.sources import sales as sales_ops
from shelfcast.sources import sinks
from shelfcast.plans import forecasting
from shelfcast.session import checkpoint_dir, results_dir
from shelfcast.sources.tables import RAW_TABLES, load_tables
from shelfcast.sources.text_tables import read_tolerant_tables

HORIZON = 16
HOLDOUT_DAYS = 16
VALIDATION_FOLDS = 2


class Context:
    """Lazily loaded tables and shared derived frames for one job run."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._tables: dict[str, DataFrame] = {}
        self._cache: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables.update(load_tables(self.spark, self.tables_dir, [name]))
        return self._tables[name]

    def require(self, *names: str) -> None:
        todo = [n for n in names if n not in self._tables]
        if todo:
            self._tables.update(load_tables(self.spark, self.tables_dir, todo))

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def valid(self) -> DataFrame:
        return self._memo("valid", lambda: sales_ops.valid_sales(self.table("sales_history")))

    @property
    def facts(self) -> DataFrame:
        """Sales rows with parsed quantities, for the roll-ups that remove copies themselves."""
        return self._memo("facts", lambda: sales_ops.sales_facts(self.table("sales_history")))

    @property
    def history_end(self) -> dt.date:
        return self._memo("history_end", lambda: panel.max_date(self.table("sales_history")))

    @property
    def training_end(self) -> dt.date:
        """Last training day before the holdout: history end minus the holdout length."""
        return self.history_end - dt.timedelta(days=HOLDOUT_DAYS)

    @property
    def panel(self) -> DataFrame:
        return self._memo("panel", lambda: panel.curated_panel(
            self.facts, self.table("sales_plan"), self.table("item_catalog"), self.table("store_master"),
            self.table("oil_prices"), self.table("holiday_events"), self.table("store_transactions")))

    @property
    def features(self):
        """(feature table, FeatureSpec) over the curated panel, history and plan."""
        return self._memo("features", lambda: features.feature_table(
            self.panel, panel.oil_lag_features(self.table("oil_prices"))))

    @property
    def feature_store(self):
        """(feature table, FeatureSpec), materialised once in the shared checkpoint folder, because
        fitting, forecasting and scoring each read it several times."""
        def build():
            checkpoint_dir(self.spark)
            table, spec = self.features
            return table.checkpoint(), spec
        return self._memo("feature_store", build)

    @property
    def grid(self) -> DataFrame:
        return self._memo("grid", lambda: panel.sales_grid(self.facts, self.table("item_catalog"), self.history_end))

    @property
    def grid_store(self) -> DataFrame:
        """The grid materialised once in the shared checkpoint folder, for jobs that read it
        in several small steps (statistics first, then the rows)."""
        def build():
            checkpoint_dir(self.spark)
            return self.grid.checkpoint()
        return self._memo("grid_store", build)


def _ctx(spark: SparkSession, tables_dir: str, *names: str) -> Context:
    ctx = Context(spark, tables_dir)
    ctx.require(*names)
    return ctx


# ---------------------------------------------------------------- raw facts and panel

def sales_key_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history")
    return sales_ops.sales_key_rollup(ctx.table("sales_history"))


def daily_family_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return panel.daily_family_sales(ctx.facts, ctx.table("item_catalog")).drop("any_promotion")


def future_promotion_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_plan", "item_catalog")
    return panel.future_promotion_rollup(ctx.table("sales_plan"), ctx.table("item_catalog"))


def family_catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "item_catalog")
    return panel.family_catalog_stats(ctx.table("item_catalog"))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "sales_plan", "item_catalog")
    spine = panel.date_spine(ctx.facts, ctx.table("sales_plan"), ctx.table("item_catalog"))
    return spine.select("store_nbr", "family", "date", "is_test", "sales", "returns_units",
                        "was_missing_historical_row", "n_items_on_promotion")


def panel_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "sales_plan", "item_catalog")
    return panel.panel_qa(panel.date_spine(ctx.facts, ctx.table("sales_plan"), ctx.table("item_catalog")))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return panel.distinct_keys(ctx.valid, ctx.table("item_catalog"))


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "holiday_events", "store_master")
    return panel.holiday_flags(ctx.table("holiday_events"), panel.unique_stores(ctx.table("store_master")))


def oil_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "oil_prices")
    return panel.oil_interpolated(ctx.table("oil_prices"))


def oil_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "oil_prices")
    return panel.oil_lag_features(ctx.table("oil_prices"))


def curated_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "sales_plan", "item_catalog", "store_master",
               "oil_prices", "holiday_events", "store_transactions")
    return panel.curated_panel(ctx.facts, ctx.table("sales_plan"), ctx.table("item_catalog"),
                               ctx.table("store_master"), ctx.table("oil_prices"),
                               ctx.table("holiday_events"), ctx.table("store_transactions"))


# ---------------------------------------------------------------- features

def sales_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return features.sales_lags(ctx.grid)


def rolling_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return features.rolling_window_stats(ctx.grid)


def promotion_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return features.promotion_recency(ctx.grid)


def prior_promo_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return features.prior_promo_means(ctx.grid)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return features.calendar_features(ctx.grid)


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "store_transactions")
    return features.transaction_features(ctx.table("store_transactions")).drop("transactions")


def leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return features.leakage_check(ctx.grid)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "sales_plan", "item_catalog", "store_master",
               "oil_prices", "holiday_events", "store_transactions")
    table, inputs = ctx.features
    kinds = {"categorical": inputs.categorical, "numeric": inputs.numeric}
    sinks.write_result_table(spark.createDataFrame([(name, kind) for kind, names in kinds.items() for name in names],
                                                   "feature string, kind string"), "feature_lists")
    return table


# ---------------------------------------------------------------- series statistics

def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.series_profile(ctx.grid)


def demand_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.demand_class_counts(profiling.series_profile(ctx.grid))


def representative_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.representative_series(profiling.series_profile(ctx.grid))


def lag_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.lag_autocorrelation(ctx.grid)


def theil_sen_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.theil_sen_trend(ctx.grid)


def promotion_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.promotion_effects(ctx.grid)


def day_of_week_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.day_of_week_effects(ctx.grid_store)


def holiday_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "holiday_events", "store_master")
    return profiling.holiday_effects(ctx.grid_store, ctx.table("holiday_events"), ctx.table("store_master"))


def oil_sales_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "oil_prices")
    return profiling.oil_sales_spearman(ctx.grid, ctx.table("oil_prices"))


def sales_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return profiling.sales_summaries(ctx.grid)


# ---------------------------------------------------------------- forecasts and their evaluation

def _scored(ctx: Context) -> DataFrame:
    return ctx._memo("scored", lambda: evaluation.scored_forecasts(
        ctx.table("forecast_runs"), ctx.grid, ctx.history_end))


def _fold_cutoffs(ctx: Context) -> list[dt.date]:
    folds = baselines.temporal_folds(ctx.table("sales_history").select("date"), HORIZON, VALIDATION_FOLDS, HOLDOUT_DAYS)
    return [r["train_end"] for r in folds.filter(F.col("window") != "holdout").collect()]


def _validation_summary(ctx: Context) -> DataFrame:
    scores = evaluation.fold_scores(_scored(ctx))
    return evaluation.validation_summary(scores, _fold_cutoffs(ctx))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return evaluation.forecast_metrics(_scored(ctx))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return intervals.forecast_intervals(evaluation.attach_actuals(ctx.table("forecast_runs"), ctx.grid))


def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "store_transactions")
    return gaps.trading_gaps(ctx.table("sales_history"), ctx.table("store_transactions"), ctx.grid, ctx.history_end)


def item_grain_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the holdout item by item, land those forecasts, and compare their sums with family forecasts."""
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    by_item = sinks.write_result_table(
        item_grain.item_forecasts(ctx.facts, ctx.table("item_catalog"), ctx.training_end, HORIZON), "item_forecasts")
    return item_grain.compare_grains(by_item, ctx.grid, ctx.training_end, HORIZON)


def segmented_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return evaluation.segmented_metrics(_scored(ctx))


def hierarchy_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog", "store_master")
    return evaluation.hierarchy_metrics(_scored(ctx), ctx.table("store_master"))


def forecast_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs")
    runs = ctx.table("forecast_runs")
    return evaluation.forecast_rollup(runs, panel.max_date(runs, "cutoff"))


def bottom_up_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs")
    runs = ctx.table("forecast_runs")
    return evaluation.bottom_up_coherence(runs, evaluation.rollup_levels(runs))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return _validation_summary(ctx)


def select_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return evaluation.select_champion(_validation_summary(ctx))


def gain_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    summary = _validation_summary(ctx)
    return evaluation.gain_vs_baseline(summary, evaluation.select_champion(summary))


def forecast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs")
    runs = ctx.table("forecast_runs")
    final = runs.filter((F.col("cutoff") == F.lit(panel.max_date(runs, "cutoff"))) & (F.col("model") == "gbt_medium"))
    return evaluation.forecast_lookup(final, family="DAIRY", start_date=dt.date(2017, 8, 20),
                                      end_date=dt.date(2017, 8, 25))


def actual_vs_forecast_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return evaluation.actual_vs_forecast_long(_scored(ctx))


def temporal_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history")
    return baselines.temporal_folds(ctx.table("sales_history").select("date"), HORIZON, VALIDATION_FOLDS, HOLDOUT_DAYS)


def forecast_seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return baselines.seasonal_naive(ctx.grid, ctx.training_end, HORIZON)


def forecast_four_week_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return baselines.four_week_mean(ctx.grid, ctx.training_end, HORIZON)


def forecast_dow_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return baselines.dow_mean(ctx.grid, ctx.training_end, HORIZON)


def forecast_croston(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return baselines.croston(ctx.grid, ctx.training_end, HORIZON)


def forecast_tsb(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return baselines.tsb(ctx.grid, ctx.training_end, HORIZON)


def forecast_ets(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return statistical.forecast_ets(ctx.grid, ctx.training_end, HORIZON)


def forecast_sarima(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return statistical.forecast_sarima(ctx.grid, ctx.training_end, HORIZON)


def _last_fold_end(ctx: Context) -> dt.date:
    return max(_fold_cutoffs(ctx))


def statistical_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series error of the closed-form and statistical models on the last validation fold."""
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return statistical.statistical_benchmark(ctx.grid_store, _last_fold_end(ctx), HORIZON)


def point_in_time_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the baselines on the sales known when each forecast was due, beside the sales known today."""
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    checkpoint_dir(spark)
    folds = baselines.temporal_folds(ctx.table("sales_history").select("date"), HORIZON, VALIDATION_FOLDS, HOLDOUT_DAYS).collect()
    windows = [(row["window"], row["train_end"], row["forecast_start"]) for row in folds]
    return point_in_time.point_in_time_backtest(ctx.facts, ctx.table("item_catalog"), windows, HORIZON)


def reconciled_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the logged store-family forecasts of the holdout agree with direct forecasts of every level above."""
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog", "store_master")
    return reconciliation.reconciled_forecast(ctx.grid_store, ctx.table("forecast_runs"), ctx.table("store_master"),
                                              ctx.training_end, HORIZON)


def item_plan_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the logged store-family forecasts of the plan out to its items, and land the result."""
    ctx = _ctx(spark, tables_dir, "sales_plan", "sales_history", "item_catalog", "forecast_runs")
    return sinks.write_result_table(reconciliation.item_forecast(
        ctx.table("sales_plan"), ctx.valid, ctx.table("item_catalog"), ctx.table("forecast_runs"), ctx.history_end), "item_plan_forecast")


# ---------------------------------------------------------------- audit, typing and scope

def raw_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every raw table (failing on missing ones) and land the audit as a result table."""
    tables = load_tables(spark, tables_dir, RAW_TABLES)
    return sinks.write_result_table(audit.raw_table_audit(spark, tables), "raw_table_audit")


def typed_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the typed fact table partitioned by date, and quarantine unparseable rows beside it.

    Both tables are overwritten; the returned frame reads the landed typed table back,
    so later work starts from the written files rather than the raw scan.
    """
    ctx = _ctx(spark, tables_dir, "sales_history")
    typed = sinks.write_result_table(sales_ops.typed_sales(ctx.table("sales_history")), "typed_sales",
                                     partition_by=["date"])
    sinks.write_result_table(typed.filter(~F.col("unit_sales_valid")), "typed_sales_quarantine")
    return typed.select("id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "unit_sales_valid")


def _scope_window(ctx: Context):
    def build():
        row = scope.scope_dates(ctx.table("sales_history")).first()
        return row["selection_window_start"], row["selection_date_max"], row["history_start"]
    return ctx._memo("scope_window", build)


def scope_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history")
    return scope.scope_dates(ctx.table("sales_history"))


def store_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "store_master")
    lo, hi, _ = _scope_window(ctx)
    return scope.store_volume_stats(ctx.valid, ctx.table("store_master"), lo, hi)


def _chosen_stores(ctx: Context) -> DataFrame:
    lo, hi, _ = _scope_window(ctx)
    return scope.select_stores_diverse(scope.store_volume_stats(ctx.valid, ctx.table("store_master"), lo, hi), n=8)


def select_stores_diverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "store_master")
    return _chosen_stores(ctx)


def _family_stats(ctx: Context) -> DataFrame:
    lo, hi, _ = _scope_window(ctx)
    return scope.family_selection_stats(ctx.valid, ctx.table("item_catalog"), _chosen_stores(ctx), lo, hi)


def family_selection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "store_master")
    return _family_stats(ctx)


def select_families_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "store_master")
    return scope.select_families_quota(_family_stats(ctx), n=12)


def scope_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's scope as a one-row manifest, also landed as a JSON document."""
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "store_master")
    manifest = scope.scope_manifest(scope.scope_dates(ctx.table("sales_history")), _chosen_stores(ctx),
                                    scope.select_families_quota(_family_stats(ctx), n=12))
    return sinks.write_json_manifest(spark, manifest, "scope_manifest")


def scoped_panel(spark: SparkSession, tables_dir: str, stores: list[int] | None = None,
                 families: list[str] | None = None) -> DataFrame:
    """Choose the scope of a run, write it as a manifest, and land the panel of just that scope.

    ``stores`` and ``families`` replace the automatic choice. Facts and plan are cut down to the scope before
    they are rolled up, so a series starts at its first row in scope. Fails when no series is left.
    """
    ctx = _model_ctx(spark, tables_dir)
    lo, hi, _ = _scope_window(ctx)
    chosen = scope.select_stores_diverse(scope.store_volume_stats(ctx.valid, ctx.table("store_master"), lo, hi), n=8, explicit=stores)
    listed = scope.select_families_quota(
        scope.family_selection_stats(ctx.valid, ctx.table("item_catalog"), chosen, lo, hi), n=12, explicit=families)
    manifest = sinks.write_json_manifest(
        spark, scope.scope_manifest(scope.scope_dates(ctx.table("sales_history")), chosen, listed), "run_scope")
    items, first_day = ctx.table("item_catalog"), manifest.first()["history_start"]
    facts = scope.within_scope(ctx.facts.where(F.col("date") >= F.lit(first_day)), items, manifest)
    plan = scope.within_scope(ctx.table("sales_plan"), items, manifest)
    whole = panel.assemble_panel(facts, plan, items, *(ctx.table(name) for name in (
        "store_master", "oil_prices", "holiday_events", "store_transactions")))
    landed = sinks.write_result_table(whole.withColumn("transactions", F.col("transactions").cast("long")), "scoped_panel")
    panel.require_series(landed)
    return landed


def csv_intake_audit(spark: SparkSession, files_dir: str) -> DataFrame:
    """Audit the raw tables as comma-separated text, ``<table>.csv``: count broken lines, profile the rest, land the audit."""
    files = read_tolerant_tables(spark, files_dir, RAW_TABLES)
    return sinks.write_result_table(audit.intake_audit(files), "csv_intake_audit")


def _family_weights(ctx: Context) -> DataFrame:
    _, _, history_start = _scope_window(ctx)
    return scope.family_weights(ctx.valid, ctx.table("item_catalog"), history_start, ctx.training_end)


def family_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return _family_weights(ctx)


def weighted_rmsle(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return evaluation.weighted_rmsle(_scored(ctx), _family_weights(ctx))


# ---------------------------------------------------------------- replenishment

def _outcomes(ctx: Context) -> DataFrame:
    cutoff = ctx.training_end
    scored = _scored(ctx).filter(F.col("cutoff") == F.lit(cutoff))
    safety = replenishment.safety_stock(ctx.grid, cutoff)
    return replenishment.replenishment_outcomes(scored, safety)


def safety_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return replenishment.safety_stock(ctx.grid, ctx.training_end)


def replenishment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return _outcomes(ctx)


def policy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    return replenishment.policy_comparison(_outcomes(ctx))


# ---------------------------------------------------------------- feature diagnostics

def feature_missingness(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return diagnostics.feature_missingness(features.lag_window_table(ctx.grid), diagnostics.lag_window_features())


def correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return diagnostics.correlated_pairs(features.lag_window_table(ctx.grid), diagnostics.lag_window_features())


def feature_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    return diagnostics.feature_screening(features.lag_window_table(ctx.grid_store),
                                         diagnostics.lag_window_features(), ctx.training_end)


def impute_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "store_master")
    types = panel.unique_stores(ctx.table("store_master")).select("store_nbr", "type")
    table = features.sales_lags(ctx.grid_store).join(broadcast_if_small(types), "store_nbr", "left")
    coded = diagnostics.impute_encode(table, ["sales_lag_7"], ["family", "type"], ctx.training_end)
    return coded.select("store_nbr", "family", "date", "sales_lag_7_filled", "sales_lag_7_missing",
                        "family_code", "type_code")


def mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    table = features.lag_window_table(ctx.grid).join(ctx.grid.select("store_nbr", "family", "date", "sales"),
                                                      ["store_nbr", "family", "date"])
    return diagnostics.mutual_information(table, diagnostics.lag_window_features())


# ---------------------------------------------------------------- drift

DRIFT_REFERENCE_DAYS = 90


def _drift_windows(ctx: Context):
    holdout_start = ctx.training_end + dt.timedelta(days=1)
    reference = (holdout_start - dt.timedelta(days=DRIFT_REFERENCE_DAYS), ctx.training_end)
    return reference, (holdout_start, ctx.history_end)


def population_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog")
    (r0, r1), (c0, c1) = _drift_windows(ctx)
    grid = ctx.grid_store
    return drift.population_stability_index(grid.filter(F.col("date").between(r0, r1)),
                                            grid.filter(F.col("date").between(c0, c1)), "sales")


def drift_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir, "sales_history", "sales_plan", "item_catalog", "store_master",
               "oil_prices", "holiday_events", "store_transactions")
    table, spec = ctx.feature_store
    reference, current = _drift_windows(ctx)
    return drift.drift_snapshot(table, spec.numeric, spec.categorical, reference, current)


def report_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rankings for the run report, highest first.

    Families by the champion's forecast error on the holdout and by promotion uplift, and the lag and window features by drift,
    those with an alert first.
    """
    ctx = _ctx(spark, tables_dir, "forecast_runs", "sales_history", "item_catalog")
    grid = ctx.grid_store
    holdout = evaluation.scored_forecasts(ctx.table("forecast_runs"), grid, ctx.history_end).where(
        (F.col("cutoff") == F.lit(ctx.training_end)) & (F.col("model") == _logged_champion(ctx)))
    errors = evaluation.segmented_metrics(holdout, ("family",))
    window_features = diagnostics.lag_window_features()
    drifted = drift.drift_snapshot(features.lag_window_table(grid).checkpoint(), window_features, [], *_drift_windows(ctx), decimals=6)
    return evaluation.rankings({
        "family_error": errors.select(F.col("segment_value").alias("item"), F.col("wape").alias("value")),
        "family_uplift": profiling.promotion_effects(grid).select(F.col("family").alias("item"), F.col("uplift_rel").alias("value")),
        "feature_drift": drifted.select(F.col("feature").alias("item"), F.col("psi").alias("value"), "alert")})


def unseen_category_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unseen-category rate of the series' categorical attributes (family, store, store type)."""
    ctx = _ctx(spark, tables_dir, "sales_history", "item_catalog", "store_master")
    types = panel.unique_stores(ctx.table("store_master")).select("store_nbr", F.col("type").alias("store_type"))
    table = ctx.grid.select("store_nbr", "family", "date").join(broadcast_if_small(types), "store_nbr", "left")
    reference, current = _drift_windows(ctx)
    categorical = ["family", "store_nbr", "store_type"]
    tagged = drift._periods(table, reference, current)
    long = tagged.select("period", *[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
        ["period"], categorical, "feature", "value")
    rates = drift.unseen_category_rate(long)
    return rates.select("feature", F.col("unseen_category_rate").alias("unseen_rate"),
                        F.coalesce(F.col("unseen_category_rate") > drift.UNSEEN_ALERT, F.lit(False)).alias("alert"))


# ---------------------------------------------------------------- global model, backtest and final forecast

MODEL_TABLES = ("sales_history", "sales_plan", "item_catalog", "store_master", "oil_prices",
                "holiday_events", "store_transactions")
DEFAULT_MODEL = "gbt_medium"


def _model_ctx(spark: SparkSession, tables_dir: str) -> Context:
    return _ctx(spark, tables_dir, *MODEL_TABLES)


def _fit(ctx: Context, name: str, train_end: dt.date) -> models.FittedModel:
    def build():
        table, spec = ctx.feature_store
        return models.fit_gbt(table, spec.numeric, spec.categorical, train_end, name)
    return ctx._memo(("fit", name, train_end), build)


def _logged_champion(ctx: Context) -> str:
    """Champion chosen from the logged validation runs (the cheap, already-scored source)."""
    ctx.require("forecast_runs")
    return evaluation.select_champion(_validation_summary(ctx)).first()["model"]


def _gbt_champion(ctx: Context) -> str:
    """The champion if it is a tree preset, else the best tree preset of the logged runs."""
    champion = _logged_champion(ctx)
    if champion in models.PRESETS:
        return champion
    summary = _validation_summary(ctx).filter(F.col("model").isin(*models.PRESETS))
    best = evaluation.select_champion(summary).first()
    return best["model"] if best is not None else DEFAULT_MODEL


def gbt_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the global tree model up to the last training day; one row per model input with its importance."""
    ctx = _model_ctx(spark, tables_dir)
    model = _fit(ctx, DEFAULT_MODEL, ctx.training_end)
    rows = [(model.name, model.train_end, name, weight) for name, weight in models.feature_importances(model)]
    out = spark.createDataFrame(rows, "model string, train_end date, feature string, importance double")
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a fitted model with its feature lists, reload it, and score the holdout rows with both.

    One row: the model, its inputs, how many rows were scored and the largest difference
    between the two scorings (0 when the round trip is exact).
    """
    ctx = _model_ctx(spark, tables_dir)
    table, _ = ctx.feature_store
    model = _fit(ctx, "gbt_small", ctx.training_end)
    path = f"{results_dir(spark)}/models/{model.name}"
    models.save_model(spark, model, path)
    loaded = models.load_model(spark, path)
    rows = table.filter((F.col("date") > F.lit(ctx.training_end)) & (F.col("date") <= F.lit(ctx.history_end)))
    keys = ["store_nbr", "family", "date"]
    first = models.predict(model, rows).select(*keys, F.col("prediction").alias("_a"))
    second = models.predict(loaded, rows).select(*keys, F.col("prediction").alias("_b"))
    both = first.join(second, keys, "full")
    stats = both.agg(F.count(F.lit(1)).alias("n_scored"),
                     F.max(F.abs(F.col("_a") - F.col("_b"))).alias("max_abs_difference"),
                     F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("_unmatched"))
    return stats.select(
        F.lit(loaded.name).alias("model"), F.lit(loaded.train_end).alias("train_end"),
        F.array(*[F.lit(c) for c in loaded.features]).alias("features"),
        F.lit(loaded.features == model.features).alias("same_features"),
        "n_scored", "max_abs_difference",
        ((F.coalesce(F.col("max_abs_difference"), F.lit(0.0)) == 0) & (F.col("_unmatched") == 0)).alias("identical"))


def forecast_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the tree model forward over the 16 holdout days from the last training day."""
    ctx = _model_ctx(spark, tables_dir)
    table, _ = ctx.feature_store
    model = _fit(ctx, DEFAULT_MODEL, ctx.training_end)
    return models.recursive_forecast(model, table, ctx.training_end, HORIZON).withColumn("model", F.lit(model.name))


def _backtest(ctx: Context) -> DataFrame:
    def build():
        table, spec = ctx.feature_store
        folds = baselines.temporal_folds(ctx.table("sales_history").select("date"), HORIZON, VALIDATION_FOLDS, HOLDOUT_DAYS)
        cut = [(r["window"], r["train_end"]) for r in folds.filter(F.col("window") != "holdout").orderBy("train_end").collect()]
        return forecasting.grid_backtest(ctx.grid_store, table, spec, cut, HORIZON).checkpoint()
    return ctx._memo("backtest", build)


def grid_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every baseline and every parameter set of the tree presets on both validation folds: error, bias, promotion WAPE and status."""
    ctx = _model_ctx(spark, tables_dir)
    checkpoint_dir(spark)
    return _backtest(ctx)


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the champion up to the holdout, score it beside seasonal naive, and land the scored
    forecasts and a model card. Returns the per-model holdout metrics."""
    ctx = _model_ctx(spark, tables_dir)
    table, spec = ctx.feature_store
    metrics, scored, card = forecasting.holdout_evaluation(ctx.grid_store, table, spec,
                                                           forecasting.candidate(_logged_champion(ctx)), ctx.training_end, HOLDOUT_DAYS)
    sinks.write_result_table(scored, "holdout_scored")
    sinks.write_json_manifest(spark, card, "model_card")
    return metrics


def final_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the champion on all history, forecast every plan day, and land the forecast table."""
    ctx = _model_ctx(spark, tables_dir)
    table, spec = ctx.feature_store
    plan_end = panel.max_date(ctx.table("sales_plan"))
    forecast = forecasting.final_forecast(ctx.grid_store, table, spec, forecasting.candidate(_logged_champion(ctx)),
                                          ctx.history_end, plan_end)
    return sinks.write_result_table(forecast, "final_forecast")


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise in holdout MAE when each input of the champion tree model is shuffled (3 repeats)."""
    ctx = _model_ctx(spark, tables_dir)
    table, _ = ctx.feature_store
    model = _fit(ctx, _gbt_champion(ctx), ctx.training_end)
    rows = table.filter((F.col("date") > F.lit(ctx.training_end)) & (F.col("date") <= F.lit(ctx.history_end)))
    return models.permutation_importance(model, rows).withColumn("model", F.lit(model.name))


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from raw tables to every result table, landed under the results folder.

    Audit, curated panel, feature table, candidate backtest and champion selection, holdout
    evaluation with a model card, final forecast, replenishment costing of the holdout
    forecasts and the drift snapshot. Returns one row per landed output with its row count.
    """
    ctx = _model_ctx(spark, tables_dir)
    checkpoint_dir(spark)
    landed: list[tuple[str, str, int]] = []

    def land(step: str, name: str, frame: DataFrame, **options) -> DataFrame:
        written = sinks.write_result_table(frame, f"end_to_end/{name}", **options)
        landed.append((step, name, written.count()))
        return written

    land("audit", "raw_table_audit", audit.raw_table_audit(spark, load_tables(spark, tables_dir, RAW_TABLES)))
    land("panel", "curated_panel", ctx.panel)
    table, spec = ctx.feature_store
    landed.append(("features", "feature_table", table.count()))
    backtest = land("backtest", "grid_backtest", _backtest(ctx))
    summary = land("selection", "validation_summary", forecasting.validation_summary(backtest))
    # The summary has one row per candidate: a model's parameters take part in its name while they compete.
    named = summary.withColumn("model", F.concat_ws(":", "model", "params"))
    champion_row = land("selection", "champion", evaluation.select_champion(named)).first()
    champion = forecasting.candidate(*(champion_row["model"].split(":", 1) if champion_row else ["seasonal_naive_7"]))
    metrics, scored, card = forecasting.holdout_evaluation(ctx.grid_store, table, spec, champion, ctx.training_end,
                                                           HOLDOUT_DAYS)
    scored = land("holdout", "holdout_scored", scored)
    land("holdout", "holdout_metrics", metrics)
    sinks.write_json_manifest(spark, card, "end_to_end/model_card")
    landed.append(("holdout", "model_card", 1))
    plan_end = panel.max_date(ctx.table("sales_plan"))
    land("forecast", "final_forecast",
         forecasting.final_forecast(ctx.grid_store, table, spec, champion, ctx.history_end, plan_end))
    outcomes = land("replenishment", "replenishment_outcomes",
                    replenishment.replenishment_outcomes(scored, replenishment.safety_stock(ctx.grid_store, ctx.training_end)))
    land("replenishment", "policy_comparison", replenishment.policy_comparison(outcomes))
    reference, current = _drift_windows(ctx)
    land("drift", "drift_snapshot", drift.drift_snapshot(table, spec.numeric, spec.categorical, reference, current))
    return spark.createDataFrame(landed, "step string, output string, n_rows bigint")
