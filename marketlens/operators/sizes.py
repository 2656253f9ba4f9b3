"""Helpers for estimating a DataFrame's size without executing it and for choosing partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession

# Narrow rows take several times their compressed size in a sort or a hash table, and more after a join fans them out.
_BYTES_PER_TASK = 16 << 20
_ROWS_PER_TASK = 500_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files or local data, or a very large value if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether this is a batch DataFrame whose input size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and estimate_input_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(row_count: int) -> int:
    """Return the number of partitions needed for `row_count` narrow rows to fit comfortably in task memory."""
    return max(math.ceil(row_count / _ROWS_PER_TASK), 1)


def build_task_size_conf(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return Spark settings that cap the task size for scans and for shuffles of up to `row_count` narrow rows.

    Session settings that already produce smaller partitions are preserved.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_key, "64m")
        )
    )
    return {
        "spark.sql.shuffle.partitions": str(
            max(
                sql_conf.defaultNumShufflePartitions(),
                estimate_partition_count(row_count),
            )
        ),
        "spark.sql.files.maxPartitionBytes": str(
            min(sql_conf.filesMaxPartitionBytes(), _BYTES_PER_TASK)
        ),
        advisory_key: str(min(advisory_bytes, _BYTES_PER_TASK)),
    }
