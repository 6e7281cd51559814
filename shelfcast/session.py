"""Session helpers: a tuned local session for tests and the shared storage locations."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RESULTS_DIR_CONF = "spark.shelfcast.results.dir"


def local_session(app_name: str = "shelfcast", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the production one.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at run time.
    The UI is off: nothing here needs a web server.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_warehouse(master: str, warehouse: str, setting: str) -> str:
    """The warehouse, unless a cluster would use Spark's default one, a folder that only the driver sees.

    Raises ``ValueError`` naming the ``setting`` that would give a shared folder.
    """
    scheme, _, path = warehouse.rpartition(":")
    default = os.path.abspath("spark-warehouse")
    if master.split("[")[0] != "local" and scheme in ("", "file") and os.path.abspath("/" + path.lstrip("/")) == default:
        raise ValueError(f"{master} needs shared storage: set {setting} or spark.sql.warehouse.dir")
    return warehouse


def _warehouse(spark: SparkSession, setting: str) -> str:
    default = os.path.abspath("spark-warehouse")
    return shared_warehouse(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir", default), setting)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already set on
    the context). Only when neither exists does it fall back to a folder in the
    warehouse; on a cluster that must be shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(_warehouse(spark, "spark.checkpoint.dir"), "_shelfcast_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def results_dir(spark: SparkSession) -> str:
    """Where jobs land their result tables: ``spark.shelfcast.results.dir`` or the warehouse.

    On a cluster with Spark's default warehouse, which only the driver may see, it is a folder beside the checkpoints,
    in ``spark.checkpoint.dir`` or the folder set on the context.
    """
    configured = spark.conf.get(RESULTS_DIR_CONF, None)
    if configured:
        return configured
    try:
        shared = _warehouse(spark, RESULTS_DIR_CONF)
    except ValueError:
        shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not shared:
            raise
    return os.path.join(shared, "shelfcast_results")
