"""The typed fact table is landed, and unparseable quantities are quarantined beside it."""

import os

from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.session import results_dir


def test_typed_load_lands_table_and_quarantine(spark, tables_dir):
    typed = jobs.typed_sales_load(spark, tables_dir)
    assert typed.columns == ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion", "unit_sales_valid"]
    n_rows = typed.count()
    assert n_rows == typed.select("id").distinct().count()
    quarantine = spark.read.parquet(os.path.join(results_dir(spark), "typed_sales_quarantine"))
    invalid = typed.filter(~F.col("unit_sales_valid"))
    assert quarantine.count() == invalid.count() > 0
    assert quarantine.filter(F.col("unit_sales_valid") | F.col("unit_sales").isNotNull()).count() == 0
    # running it again overwrites rather than appends (the first frame's files are replaced)
    assert jobs.typed_sales_load(spark, tables_dir).count() == n_rows
