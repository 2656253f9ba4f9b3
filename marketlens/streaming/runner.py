"""Helpers for reading tables as streams and running streaming jobs on all available data."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.schemas import SCHEMAS
from marketlens.session import configured
from marketlens.sources.folders import Folder
from marketlens.sources.warehouse import Warehouse

# Split a backlog into at least MIN_BATCHES micro-batches so that results appear early, each at most MAX_BATCH_BYTES.
MIN_BATCHES = 3
MAX_BATCH_BYTES = 256 << 30

_INBOX_FILE_BYTES = 128 << 20

# State never expires, so it must be kept off the heap. These defaults apply unless the session overrides them.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts. Overrides last only until then and are serialized by this lock.
_QUERY_START_LOCK = Lock()


def read_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    num_partitions: int | None = None,
    **trigger_options,
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint, with an on-disk state store.

    `trigger_options` are passed to `DataStreamWriter.trigger`. `num_partitions` sets the number of state partitions
    and defaults to the session's shuffle partitions. It cannot change after the first start.
    """
    with _QUERY_START_LOCK:
        conf_overrides = {
            key: value
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        if num_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
        with configured(spark, conf_overrides):
            return writer.trigger(**trigger_options).start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> None:
    """Process all available data, then stop."""
    start(spark, writer, num_partitions, availableNow=True).awaitTermination()


def _stage_new_rows(source: Folder, table: str, inbox: Folder) -> None:
    """Stage the new rows of a single-file table as multiple files in the inbox, unless the file is unchanged."""
    name = f"{table}.parquet"
    reader = source.spark.read.schema(SCHEMAS[table])
    delivery_name = f"delivery-{source.modified(name)}-{source.size(name)}"
    previous_deliveries = [
        entry for entry in inbox.names() if entry.startswith("delivery-")
    ]
    if delivery_name in previous_deliveries:
        return
    df = reader.parquet(f"{source.path}/{name}")
    if previous_deliveries:
        staged_df = reader.parquet(
            *(f"{inbox.path}/{entry}" for entry in previous_deliveries)
        )
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{source.path}/{name} has lost rows that were streamed; start in another warehouse"
            )
        df = df.exceptAll(staged_df)
    temp_name = inbox.new_name("draft")
    df.repartition(
        max(MIN_BATCHES, source.size(name) // _INBOX_FILE_BYTES)
    ).write.parquet(f"{inbox.path}/{temp_name}")
    inbox.rename_own(temp_name, delivery_name)


def run_streaming_job(
    warehouse: Warehouse,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
) -> None:
    """Call `build_writer` with one stream per source table and run the resulting query on all available data.

    A table stored as a folder is streamed in place, and the next call resumes with any newly added files. Spark reads
    each file in a single batch and never rereads it, so a single-file table is staged through an inbox folder.
    """
    spark = warehouse.spark
    source = Folder(warehouse.spark, warehouse.source)
    # AQE cannot coalesce state partitions, and single-file tables need at most one partition per core.
    streams = []
    num_partitions = spark.sparkContext.defaultParallelism
    for table in tables:
        if source.is_file(name := f"{table}.parquet"):
            inbox = Folder(spark, f"{warehouse.path}/inbox/{table}")
            _stage_new_rows(source, table, inbox)
            path = f"{inbox.path}/delivery-*"
            size_bytes = inbox.size("")
        else:
            path = f"{source.path}/{name}"
            size_bytes = source.size(name)
            num_partitions = None
        streams.append(
            read_stream(
                spark, path, table, min(size_bytes // MIN_BATCHES + 1, MAX_BATCH_BYTES)
            )
        )
    run_available_now(spark, build_writer(*streams), num_partitions)
