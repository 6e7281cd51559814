"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ("sales_history", "sales_plan", "item_catalog", "store_master",
                  "store_transactions", "oil_prices", "holiday_events", "forecast_runs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel=1e-6, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def compare(spark_df, con, sql: str, rel: float = 1e-6, abs_tol: float = 1e-7) -> list[str]:
    """Return a list of mismatch descriptions (empty when the results agree)."""
    columns = spark_df.columns
    spark_rows = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    rel_result = con.execute(sql)
    duck_columns = [d[0] for d in rel_result.description]
    duck_raw = rel_result.fetchall()
    index = [duck_columns.index(c) for c in columns]
    duck_rows = [tuple(_norm(r[i]) for i in index) for r in duck_raw]
    problems: list[str] = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count spark={len(spark_rows)} duckdb={len(duck_rows)}")
    spark_sorted = sorted(spark_rows, key=_sort_key)
    duck_sorted = sorted(duck_rows, key=_sort_key)
    for s, d in zip(spark_sorted, duck_sorted):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(s, d)):
            problems.append(f"spark={s} duckdb={d}")
            if len(problems) > 5:
                break
    return problems
