"""Distributed model training on Spark using iterative parameter mixing (McDonald et al., 2010).

A bounded sample of labelled texts is split into a few shards. In each epoch, every shard runs an online learner over
its texts, starting from the shared model state, and the results are averaged. Shard assignment and row order depend
only on the texts, so the model is independent of the input partitioning and task retries are deterministic.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from marketlens.llm.workers import prepare_workers

# Averaging over more shards slows convergence per epoch, and each shard returns a full model state to the driver.
_MAX_SHARDS = 8
_ROWS_PER_SHARD = 2000


def bounded_sample(
    rows: DataFrame,
    id_column: str,
    group_size: Column | int,
    rows_per_group: int,
    limit: int,
) -> DataFrame:
    """Sample about `rows_per_group` rows from each group by id hash, up to `limit` rows in total.

    `group_size` is the size of each row's group. Groups with at most `rows_per_group` rows are not downsampled.
    """
    sample_key = pmod(xxhash64(id_column), lit(1 << 52)) / (1 << 52) * group_size
    return (
        rows.filter(sample_key < rows_per_group)
        .orderBy(sample_key, *rows.columns)
        .limit(limit)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def shard_examples(examples_df: DataFrame, rows: int) -> DataFrame:
    """Split about `rows` examples (`label`, `text`) into shards, one per partition, in pseudo-random order.

    Examples are deduplicated so that a text with thousands of duplicates does not dominate training.
    """
    num_shards = min(max(math.ceil(rows / _ROWS_PER_SHARD), 1), _MAX_SHARDS)
    sharded_df = examples_df.distinct().repartitionById(
        num_shards, pmod(F.hash("text"), num_shards)
    )
    return sharded_df.sortWithinPartitions(xxhash64("text"), "label")


def map_shards(
    shards_df: DataFrame, shard_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> list[np.ndarray]:
    """Broadcast `shard_fn` with any bound state, apply it to each non-empty shard and collect the results."""
    spark = shards_df.sparkSession
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(shard_fn)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in islice(batches, 1):
            yield pa.record_batch(
                {
                    "result": [
                        pickle.dumps(broadcast_fn.value(chain([first_batch], batches)))
                    ]
                }
            )

    try:
        return [
            pickle.loads(row.result)
            for row in shards_df.mapInArrow(process_shard, "result binary").collect()
        ]
    finally:
        broadcast_fn.destroy()
