"""Landing intermediate results in the shared folder, which cuts their lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfcast.session import checkpoint_dir


def landed(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet below the shared checkpoint folder and read it back.

    Later stages that fail or lose executors start again from these files instead of
    from the raw texts.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
