"""Where tables are written, and how their rows are dealt over files."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.session import results_dir, shared_warehouse
from shelfcast.sources.sinks import write_result_table


def test_a_large_date_gets_more_files(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 100 == 0, F.lit("2017-01-02")).otherwise(F.lit("2017-01-01")).alias("date"),
        F.sha2(F.col("id").cast("string"), 256).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "512k")
    try:
        written = write_result_table(rows, "by_date", str(tmp_path), ["date"])
    finally:
        spark.conf.unset(size)

    def files(date):
        return sum(name.endswith(".parquet") for name in os.listdir(tmp_path / "by_date" / f"date={date}"))

    assert files("2017-01-01") > 8 and files("2017-01-02") == 1
    assert written.count() == 200_000


def test_a_cluster_refuses_the_default_local_warehouse():
    default = "file:" + os.path.abspath("spark-warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_warehouse("spark://host:7077", default, "spark.checkpoint.dir")
    assert shared_warehouse("local[8]", default, "spark.checkpoint.dir") == default
    for shared in ("hdfs://nodes/spark-warehouse", "file:/shared/warehouse", "/shared/warehouse"):
        assert shared_warehouse("yarn", shared, "spark.checkpoint.dir") == shared


def test_a_cluster_with_the_default_warehouse_lands_results_beside_its_checkpoints():
    def session(on_context=None, **settings):
        return SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: on_context),
                               conf={name.replace("_", "."): value for name, value in settings.items()})

    assert results_dir(session(spark_checkpoint_dir="hdfs://nodes/kept")) == "hdfs://nodes/kept/shelfcast_results"
    assert results_dir(session(spark_checkpoint_dir="hdfs://nodes/kept", spark_sql_warehouse_dir="hdfs://nodes/tables")
                       ) == "hdfs://nodes/tables/shelfcast_results"
    assert results_dir(session("hdfs://nodes/context")) == "hdfs://nodes/context/shelfcast_results"
    with pytest.raises(ValueError, match="spark.shelfcast.results.dir"):
        results_dir(session())
