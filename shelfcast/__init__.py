"""shelfcast: daily sales forecasting and analysis as Spark DataFrame operators.

Every operator takes DataFrames and returns a DataFrame, so a whole workflow from raw
sales facts to forecasts, error reports, stock costs and drift checks is one lazy Spark
plan that Catalyst optimises and the cluster executes.

Subpackages:

- ``sources``: typed readers for the raw tables, quantity parsing, result sinks.
- ``functions``: reusable column expressions (metrics, statistics, calendar).
- ``operators``: panel building, features, profiling, scope selection, forecasters,
  evaluation, diagnostics, drift and replenishment.
- ``plans``: multi-step jobs (model training, backtesting, the full run).
- ``streaming``: incremental maintenance of the daily roll-up.
- ``jobs``: one callable per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
