"""Streaming sinks. Each applies a micro-batch exactly once, even when it is replayed after a restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.sources.outputs import ProgressMarker
from marketlens.sources.scratch import Scratch
from marketlens.sources.warehouse import Table, Warehouse

# Appended batches are compacted once this many of a similar size have accumulated.
COMPACTION_FAN_IN = 8


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each batch and its id to `process_batch`, materialized so that it can be reread."""

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(stream_df.sparkSession) as scratch:
            # This also evaluates a replayed batch, whose state Spark must commit even though the tables skip it.
            process_batch(scratch.keep(batch_df), batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(materialize_and_process)
        .option("checkpointLocation", checkpoint_path)
    )


def last_sent(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key of a streaming aggregate, which emits each changed group once per batch."""
    value_struct = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(value_struct, "batch_id").alias("_newest"))
        .select(*keys, "_newest.*")
    )


@dataclass(frozen=True)
class LiveTable:
    """An append-only, merge-on-read table whose write cost depends on the batch size rather than the table size.

    `resolve` merges any consecutive range of appended rows, each with its `batch_id`, into an equivalent smaller set.
    It is applied on read, and periodically to compact the newest batches and limit the file count. Older rows are
    compacted only once as much data has been appended after them, so a row is rewritten once each time the table
    doubles in size.
    """

    name: str
    resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows as of the last committed batch."""
        return self.resolve(warehouse.read(self.name)).drop("batch_id")

    def open(self, warehouse: Warehouse, schema: StructType) -> Table:
        """Return the backing table, with `schema` plus a `batch_id` column, creating it if needed."""
        table = warehouse.table(
            self.name, StructType([*schema, StructField("batch_id", LongType())])
        )
        table.create()
        return table

    def add(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Append a batch to the backing table, unless it is already committed."""
        parts = table.version().folders
        sizes = [table.version().folder_bytes[part] for part in parts]
        compaction_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts),
        )
        if len(parts) - compaction_start >= COMPACTION_FAN_IN:
            # Files superseded by the previous compaction were retained until now for in-flight readers.
            table.vacuum()
            table.rewrite_parts(
                parts[compaction_start:], parts[:compaction_start], self.resolve
            )
        table.append(
            rows.withColumn("batch_id", lit(batch_id)),
            ProgressMarker("stream", batch_id),
        )

    def checkpoint(self, warehouse: Warehouse) -> str:
        """Return the checkpoint location, which is inside the table's folder so that the two stay together."""
        return f"{warehouse.path}/{self.name}/_checkpoint"

    def writer(self, warehouse: Warehouse, stream_df: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(
            stream_df,
            self.checkpoint(warehouse),
            partial(self.add, self.open(warehouse, stream_df.schema)),
        )


class QuarantiningSink:
    """An append-only table with a quarantine partition, written by Spark's file sink in one commit per batch."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._path = f"{warehouse.path}/{name}"
        self._schema = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that routes each row to the table or the quarantine by its boolean `accepted` column."""
        routed_df = stream_df.withColumn(
            "route", when(col("accepted"), "table").otherwise("quarantine")
        ).drop("accepted")
        self._schema = routed_df.schema
        options = {
            "path": f"{self._path}/rows",
            "checkpointLocation": f"{self._path}/_checkpoint",
        }
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy("route")
            .options(**options)
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation, across all committed batches."""
        return self._read("table")

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, with their error details."""
        return self._read("quarantine")

    def _read(self, route: str) -> DataFrame:
        df = self._spark.read.load(f"{self._path}/rows", "parquet", self._schema)
        return df.filter(col("route") == route).drop("route")
