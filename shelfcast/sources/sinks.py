"""Result sinks: land a DataFrame as a table and read it back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import results_dir


def spread_by(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Deal rows out by the columns a table is partitioned by; large values are split over several tasks by size.

    Adaptive execution cuts and joins the parts to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return frame.hint("rebalance", *columns)


def write_result_table(frame: DataFrame, name: str, base_dir: str | None = None,
                       partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Overwrite the result table ``name`` under ``base_dir`` (default: the session's results folder)
    and return a DataFrame reading the written table, which cuts the lineage."""
    spark = frame.sparkSession
    target = os.path.join(base_dir or results_dir(spark), name)
    writer = frame.write.mode("overwrite")
    if partition_by:
        writer = spread_by(frame, partition_by).write.mode("overwrite").partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(target)
        return spark.read.option("header", True).schema(frame.schema).csv(target)
    writer.parquet(target)
    return spark.read.parquet(target)


def write_json_manifest(spark: SparkSession, frame: DataFrame, name: str, base_dir: str | None = None) -> DataFrame:
    """Write a small result (a manifest or model card) as one JSON document per row."""
    target = os.path.join(base_dir or results_dir(spark), name)
    frame.coalesce(1).write.mode("overwrite").json(target)
    return spark.read.schema(frame.schema).json(target)
