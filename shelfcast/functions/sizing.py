"""Broadcast joins and shuffles that fit the size of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is shipped to every executor and held in memory there; this bound
# keeps that copy to a few tens of MB for the narrow dimension tables it is used on.
DEFAULT_BROADCAST_ROWS = 500_000

# Facts that one task holds in its hash tables at a time, about 100 MB with two or three tables over them.
ROWS_PER_TASK = 100_000


def broadcast_if_small(frame: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``frame`` for broadcast only when its row count is proven to be at most ``max_rows``.

    Beyond the bound the frame is returned unchanged, so Spark plans a shuffle join and
    adaptive execution can still convert it at run time from measured sizes. Use this on
    tables read from storage, where the count is a Parquet footer read. Frames derived from
    large facts need no hint: counting them would compute them twice, and adaptive execution
    picks the broadcast from their measured size.
    """
    if frame.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(frame)
    return frame


def spread_facts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Bring equal ``keys`` together, in as many tasks as the rows need.

    A fixed number of tasks would make each one's memory grow with the table. Use this on tables read from storage, where the
    count is a Parquet footer read, with keys that have few rows each.
    """
    return facts.repartition(facts.count() // ROWS_PER_TASK + 1, *keys)


def spread_work(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring equal ``keys`` together, and deal them over all cores.

    For long computations on little data. Adaptive execution joins small partitions, which would leave them to a few tasks.
    """
    spark = rows.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys)
