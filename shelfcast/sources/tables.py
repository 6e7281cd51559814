"""Raw table definitions and readers.

The seven raw tables of a store-by-item daily demand workload, plus the log of forecast
runs. Schemas are declared rather than inferred, so a scan never samples data and a
changed column type fails loudly at read time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("unit_sales", T.StringType()),
    T.StructField("onpromotion", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SALES_PLAN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("onpromotion", T.BooleanType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("perishable", T.IntegerType()),
])

STORE_MASTER = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

STORE_TRANSACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("transactions", T.LongType()),
])

OIL_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAY_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

FORECAST_RUNS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("cutoff", T.DateType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("horizon_step", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sales_history": SALES_HISTORY,
    "sales_plan": SALES_PLAN,
    "item_catalog": ITEM_CATALOG,
    "store_master": STORE_MASTER,
    "store_transactions": STORE_TRANSACTIONS,
    "oil_prices": OIL_PRICES,
    "holiday_events": HOLIDAY_EVENTS,
    "forecast_runs": FORECAST_RUNS,
}

RAW_TABLES = ("sales_history", "sales_plan", "item_catalog", "store_master",
              "store_transactions", "oil_prices", "holiday_events")

# The key each raw table is expected to be unique on.
EXPECTED_KEYS: dict[str, tuple[str, ...]] = {
    "sales_history": ("date", "store_nbr", "item_nbr"),
    "sales_plan": ("id",),
    "item_catalog": ("item_nbr",),
    "store_master": ("store_nbr",),
    "store_transactions": ("date", "store_nbr"),
    "oil_prices": ("date",),
    "holiday_events": ("date", "type", "locale", "locale_name", "description"),
}


class MissingTablesError(FileNotFoundError):
    """Raised when one or more input tables cannot be found."""

    def __init__(self, missing: list[str], base_dir: str):
        self.missing = missing
        super().__init__(f"missing input tables in {base_dir}: {', '.join(missing)}")


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema. ``fmt`` is ``parquet`` or ``csv``."""
    schema = SCHEMAS[name]
    path = table_path(base_dir, name, fmt)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        frame = reader.option("header", True).option("mode", "FAILFAST").csv(path)
    else:
        frame = reader.parquet(path)
    return frame


def load_tables(spark: SparkSession, base_dir: str, names: Iterable[str],
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables; fail once, naming every table that is missing."""
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            frame = read_table(spark, base_dir, name, fmt)
            frame.schema  # resolves the path eagerly
            frames[name] = frame
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingTablesError(missing, base_dir)
    return frames
