"""Session settings for skew handling, broadcast joins and parallelism. They affect performance only, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

GROUP_ROWS_CONF = "spark.graphkiln.groupRows"
BROADCAST_ROWS_CONF = "spark.graphkiln.broadcastRows"
BROADCAST_BYTES_CONF = "spark.graphkiln.broadcastBytes"
SORT_ROWS_CONF = "spark.graphkiln.sortRows"


def get_skew_row_threshold(df: DataFrame) -> int:
    """Return the approximate row count at which a group or join key is considered skewed and split across tasks."""
    return _get_int_conf(df, GROUP_ROWS_CONF, default=100_000, least=1)


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return _get_int_conf(df, BROADCAST_ROWS_CONF, default=1_000_000, least=0)


def get_max_broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes. Defaults to Spark's auto-broadcast threshold, or 10 MB if disabled."""
    spark_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _get_int_conf(
        df,
        BROADCAST_BYTES_CONF,
        default=spark_threshold if spark_threshold > 0 else 10 << 20,
        least=0,
    )


def sort_rows(df: DataFrame) -> int:
    """Return the row limit for a single-task sort. Larger shards are sorted in parallel if they would be stragglers."""
    return _get_int_conf(df, SORT_ROWS_CONF, default=1_000_000, least=1)


def get_shuffle_task_count(df: DataFrame) -> int:
    """Return the task count for shuffles that need an explicit number of partitions: at least one per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _get_int_conf(df: DataFrame, key: str, default: int, least: int) -> int:
    value = int(df.sparkSession.conf.get(key, str(default)))
    if value < least:
        raise ValueError(f"{key} must be at least {least}, not {value}")
    return value
