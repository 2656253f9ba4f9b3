"""Read and write raw pages and responses as folders of text files, the format that collectors deliver."""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)

from marketlens.operators.sizes import estimate_input_bytes
from marketlens.sources.folders import Folder

# Sized so that each shard holds a few thousand pages.
_STORED_BYTES_PER_SHARD = 4 << 20
_MIN_SHARDS = 64

_PAGE_PATH_PATTERN = r"/page_(-?[0-9]+)_(-?[0-9]+)_([^/]*)\.html$"

_RESPONSE_LINE_SCHEMA = (
    "response_id bigint, user_id bigint, mall_id string, body string, entity string"
)


def save_pages(pages: DataFrame, path: str) -> None:
    """Write each page with non-null HTML to `shelf-<n>/page_<user_id>_<page_id>_<entity>.html`.

    Pages are sharded by a hash of their id, so a large seller cannot skew one folder and shards are listed in parallel.
    Spark's writers cannot set file names, so tasks write through PyArrow. Each file is written to a temporary path and
    renamed when complete, which makes task retries idempotent.
    """
    root_uri = Folder(pages.sparkSession, path).create().replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for shard in batch["shelf"].unique():
                fs.create_dir(f"{root_path}/shelf-{shard}")
            for shard, name, html in zip(*batch.columns):
                temp_path = f"{root_path}/shelf-{shard}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(html.as_buffer())
                fs.move(
                    temp_path,
                    f"{root_path}/shelf-{shard}/page_{quote(name.as_py(), safe='')}.html",
                )
        yield from ()

    num_shards = _MIN_SHARDS + estimate_input_bytes(pages) // _STORED_BYTES_PER_SHARD
    sharded_pages = pages.filter(col("html").isNotNull()).select(
        pmod(xxhash64("page_id"), lit(num_shards)).alias("shelf"),
        concat_ws("_", "user_id", "page_id", "entity").alias("name"),
        "html",
    )
    sharded_pages.mapInArrow(write_batches, "nothing int").collect()


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each file under `path` as one row, parsing user_id, page_id and entity from the file name."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    user_id, page_id, entity = (
        regexp_extract("path", _PAGE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return files.select(
        user_id.cast("bigint").alias("user_id"),
        page_id.cast("bigint").alias("page_id"),
        url_decode(replace(entity, lit("+"), lit("%2B"))).alias("entity"),
        col("content").cast("string").alias("html"),
    )


def save_responses(responses: DataFrame, path: str) -> None:
    """Write responses as JSON Lines partitioned by entity, with each body stored as a string field.

    A truncated or multiline body cannot corrupt adjacent records, and files stay large and splittable.
    """
    records = responses.filter(col("body").isNotNull()).select(
        "response_id", "user_id", "mall_id", "body", "entity"
    )
    records.write.partitionBy("entity").json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `save_responses`, taking `entity` from the partition directory."""
    return spark.read.schema(_RESPONSE_LINE_SCHEMA).json(path)
