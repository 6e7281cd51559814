"""Bounded Arrow batches for functions that read whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that a task holds as Arrow data at a time. Spark's default of 10,000 is meant for numbers;
# so many long texts would fill an executor.
TEXTS_PER_BATCH = 500

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(frame: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size to TEXTS_PER_BATCH rows; returns ``frame`` for chaining."""
    conf = frame.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= TEXTS_PER_BATCH:
        conf.set(_SETTING, str(TEXTS_PER_BATCH))
    return frame
