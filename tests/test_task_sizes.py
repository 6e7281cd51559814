"""The number of tasks follows the number of rows, so that no task's memory grows with the table."""

from pyspark.sql import functions as F

from shelfcast.functions import sizing


def test_more_facts_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    for rows in (50, 5_000):
        facts = spark.range(rows).select(F.col("id"), (F.col("id") % 1_000).alias("item_nbr"))
        parts = sizing.spread_facts(facts, ["item_nbr"]).withColumn("part", F.spark_partition_id())
        largest = parts.groupBy("part").count().agg(F.max("count")).first()[0]
        assert largest <= 200
        assert parts.groupBy("item_nbr").agg(F.count_distinct("part").alias("n")).where("n > 1").isEmpty()


def test_long_work_on_little_data_goes_to_all_cores(spark):
    series = spark.range(1_000).select((F.col("id") % 500).alias("store_nbr"), "id")
    parts = sizing.spread_work(series, ["store_nbr"]).select("store_nbr", F.spark_partition_id().alias("part"))
    assert parts.select("part").distinct().count() >= 2 * spark.sparkContext.defaultParallelism
    assert parts.distinct().count() == 500
