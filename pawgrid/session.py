"""Session helpers: a local session for tests and tools, and checkpoint lookup."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(app: str = "pawgrid", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, warehouse_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect.

    AQE is on so shuffle partitions coalesce and skewed joins split at run time;
    the UI is off; the session time zone is UTC so dates never depend on the host.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Use the session's checkpoint folder; set ``fallback``, or one in the warehouse, only when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if spark.sparkContext.getCheckpointDir() is None:
        target = configured or fallback or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        if target:
            spark.sparkContext.setCheckpointDir(target)
    return checkpoint_dir(spark)


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    The initial shuffle partition count is set so that each partition holds
    about ``target_partition_bytes`` of input (at least two waves of tasks);
    adaptive execution then merges small partitions toward the same size and
    splits skewed join and rebalance partitions, so a key holding a large
    share of the rows is spread over several tasks. Scan splits use the same
    size, so a task's input fits comfortably in executor memory.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
