"""Distribute code, models and files to executors, and apply functions to text in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from marketlens.llm.arrays import iter_row_blocks, get_string_buffers
from marketlens.sources.scratch import get_checkpoint_folder

# A task's working memory is roughly 30x this size, or 30x its longest text if that is larger.
CHUNK_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark includes the row that exceeds this limit in the batch, so leave headroom for it to fit in the same chunk.
_BATCH_BYTES = CHUNK_BYTES * 3 // 4

_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_LIBRARY_ARCHIVE = "marketlens-library.zip"
_distribution_lock = Lock()


def _is_distributed(spark: SparkSession, name: str) -> bool:
    return any(path.endswith(f"/{name}") for path in spark.sparkContext.listFiles)


def _write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared checkpoint folder so that executors added later can still fetch it."""
    checkpoint_folder = get_checkpoint_folder(spark)
    relative_path = f"{checkpoint_folder.new_name('file')}/{name}"
    checkpoint_folder.create_file(relative_path, content)
    return f"{checkpoint_folder.path}/{relative_path}"


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute the content to every executor and return its file name for lookup with `SparkFiles`."""
    name = f"marketlens-{sha256(content).hexdigest()[:24]}"
    with _distribution_lock:
        if not _is_distributed(spark, name):
            spark.sparkContext.addFile(_write_shared_file(spark, name, content))
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, which may not have it installed, and limit the Arrow batch size.

    Spark's default batch is up to 64 MB, and a task holds several off-heap copies of it. The lower limit is not
    reset afterwards because Spark only reads it at execution time. An explicitly configured limit is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _distribution_lock:
        if _LIBRARY_DIR.is_dir() and not _is_distributed(spark, _LIBRARY_ARCHIVE):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in _LIBRARY_DIR.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(_LIBRARY_DIR.parent).as_posix(),
                        module.read_bytes(),
                    )
            spark.sparkContext.addPyFile(
                _write_shared_file(spark, _LIBRARY_ARCHIVE, buffer.getvalue())
            )


def sanitise_text(text: Column | str) -> Column:
    """Sanitise operator input by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def _iter_text_blocks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` without splitting a text, allowing 256 bytes of overhead per row."""
    _, offsets = get_string_buffers(texts)
    return iter_row_blocks(offsets + 256 * np.arange(len(offsets)), chunk_bytes)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks holding about `CHUNK_BYTES` of data in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_text_blocks(batch[column], CHUNK_BYTES)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in chunks that never split a text.

    The function is broadcast along with any model bound to it, so the caller must limit its size.
    """
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[row_slice])
                for row_slice in _iter_text_blocks(texts, chunk_bytes)
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not inline it into every filter and column that uses its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitise_text(text)
    )
