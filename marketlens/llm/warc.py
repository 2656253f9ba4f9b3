"""Read and write Zstandard-compressed web archives (`.warc.zst`).

An archive starts with a skippable frame containing a compression dictionary. Each record is a separate frame, so it
can be decompressed and validated independently. Each task writes one archive, and archives are not split on read.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.corpus import read_corpus
from marketlens.llm.selection import lookup_join
from marketlens.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    InvalidRecordError,
    format_record,
    parse_record,
)
from marketlens.llm.workers import CHUNK_BYTES, rechunk_batches, prepare_workers
from marketlens.settings import DEFAULT_AS_OF
from marketlens.sources.folders import Folder
from marketlens.sources.scratch import Scratch, get_checkpoint_folder

# Spark loads archives up to this size fully into memory. Larger ones are streamed from the file system.
WHOLE_FILE_BYTES = 256 << 20
# Frames that decompress to more than this are reported as invalid, so a decompression bomb cannot exhaust memory.
MAX_RECORD_BYTES = 1 << 30

_RECORD_MAGIC = 0xFD2FB528
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_EMPTY_SKIPPABLE_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS[0], 0)
_RUN_LENGTH_BLOCK = 1

_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_RECORDS = 256
_MAX_CONCURRENT_RENAMES = 64

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    samples = [record[:_DICTIONARY_BYTES] for record in records[:_DICTIONARY_RECORDS]]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        # Training fails with too few samples, and the format allows an archive without a dictionary.
        return None


def _compress_partition(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Compress a partition of pages into consecutive chunks of a single archive."""
    record_chunks = (
        [format_record(page, date) for page in pages.to_pylist()]
        for pages in rechunk_batches(batches, "payload")
    )
    for first_chunk in islice(record_chunks, 1):
        dictionary = _train_dictionary(first_chunk)
        dictionary_bytes = dictionary.as_bytes() if dictionary else b""
        dictionary_frame = (
            dictionary_bytes
            and struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary_bytes))
            + dictionary_bytes
        )
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for records in chain([first_chunk], record_chunks):
            yield pa.record_batch(
                {
                    "frames": [
                        dictionary_frame + b"".join(map(compressor.compress, records))
                    ]
                }
            )
            dictionary_frame = b""


def _rename_archives(folder: Folder, name: str) -> None:
    """Rename Spark's `.txt` part files to `.warc.zst`, concurrently because each rename is a copy on object stores."""

    def rename(file: str) -> None:
        folder.rename_own(
            f"{name}/{file}", f"{name}/{file.removesuffix('.txt')}.warc.zst"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename, (file for file in folder.names(name) if file.endswith(".txt"))
            )
        )


def write_archives(
    pages: DataFrame,
    parent_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime = DEFAULT_AS_OF,
) -> str:
    """Write one WARC record per row to archives in a new folder under `parent_dir`, and return that folder's path.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest (id, URL) is written as a
    response and the others as revisits that refer to it. Null ids sort first, and duplicate rows produce identical
    records. Payloads may have any length. A null payload is written as empty, and a null URL as `about:blank`.
    `captured_at` is in UTC. Other columns are ignored, and empty input produces archives with no records.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    payload = coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload")
    keyed_df = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        col(url_column).alias("url"),
        payload,
    )
    # SHA-1 collisions can be crafted, so use SHA-256 as the deduplication key.
    keyed_df = keyed_df.withColumns(
        {"url": make_valid_utf8("url"), "payload_key": unhex(sha2("payload", 256))}
    )
    page_key = F.struct("page_id", "url")
    payload_groups = keyed_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "payload_key"
    )
    duplicates_df = payload_groups.agg(
        F.max(page_key).alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    folder = Folder(spark, parent_dir)
    name = folder.new_name("archives")
    with Scratch(spark) as scratch:
        joined_df = lookup_join(
            keyed_df,
            scratch.keep(duplicates_df),
            "payload_key",
            "left",
            spread_by="page_id",
        )
        original = when(col("original") != page_key, col("original")).alias("original")
        compress = partial(
            _compress_partition, date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        )
        frames_df = joined_df.select("page_id", "url", "payload", original).mapInArrow(
            compress, "frames binary"
        )
        # Spark's text writer writes raw bytes to any file system and commits each task once, even with retries. It
        # always appends a line separator, so use an empty skippable frame, which every Zstandard reader ignores.
        lines_df = frames_df.select(col("frames").cast("string"))
        lines_df.write.text(
            f"{folder.path}/{name}",
            compression="none",
            lineSep=_EMPTY_SKIPPABLE_FRAME.decode(),
        )
    _rename_archives(folder, name)
    return f"{folder.path}/{name}"


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(min(size, MAX_RECORD_BYTES))
    if len(content) < size:
        raise InvalidRecordError("the archive ends inside a frame")
    return content


def _read_next_frame(stream: BinaryIO) -> tuple[int, bytes]:
    """Return the next frame's magic number and bytes: the entire frame if compressed, or its content if skippable."""
    prefix = _read_exactly(stream, 4)
    magic = int.from_bytes(prefix, "little")
    if magic in _SKIPPABLE_MAGICS:
        return magic, _read_exactly(
            stream, int.from_bytes(_read_exactly(stream, 4), "little")
        )
    if magic != _RECORD_MAGIC:
        raise InvalidRecordError("no Zstandard frame starts here")
    prefix += _read_exactly(stream, 1)
    parts = [
        prefix,
        _read_exactly(stream, zstandard.frame_header_size(prefix) - len(prefix)),
    ]
    is_last_block = False
    while not is_last_block:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last_block = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exactly(stream, 1 if block_type == _RUN_LENGTH_BLOCK else size)
        )
    has_checksum = prefix[4] & 0b100
    return magic, b"".join([*parts, _read_exactly(stream, 4 if has_checksum else 0)])


def _decompress_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    content = bytearray()
    try:
        for chunk in decompressor.read_to_iter(frame):
            content += chunk
            if len(content) > MAX_RECORD_BYTES:
                raise InvalidRecordError("the frame is too large")
    except zstandard.ZstdError as error:
        raise InvalidRecordError(f"the frame cannot be decoded: {error}") from error
    return bytes(content)


def iter_archive_records(stream: BinaryIO, size: int) -> Iterator[dict]:
    """Yield the records of an archive of `size` bytes. Corrupt records contain only `offset` and `fault`."""
    decompressor = zstandard.ZstdDecompressor()
    while (offset := stream.tell()) < size:
        try:
            magic, frame = _read_next_frame(stream)
        except InvalidRecordError as error:
            # The next frame cannot be located without knowing where this one ends, so stop reading.
            yield {
                "offset": offset,
                "fault": f"{error}; {size - offset} bytes are unread",
            }
            return
        try:
            if magic == _RECORD_MAGIC:
                yield {
                    "offset": offset,
                    **parse_record(_decompress_frame(frame, decompressor)),
                }
            elif magic == _DICTIONARY_MAGIC:
                dictionary = (
                    _decompress_frame(frame, decompressor)
                    if frame.startswith(zstandard.FRAME_HEADER)
                    else frame
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        except (InvalidRecordError, zstandard.ZstdError) as error:
            yield {"offset": offset, "fault": str(error)}


def _open_archive(file: dict) -> BinaryIO:
    if file["content"] is not None:
        return io.BytesIO(file["content"])
    file_system, path = FileSystem.from_uri(file["path"].replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), CHUNK_BYTES)


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += 1024 + len(record.get("payload", b""))
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (file,) in (
            batch.slice(row_index, 1).to_pylist() for row_index in range(len(batch))
        ):
            with _open_archive(file) as stream:
                records = iter_archive_records(stream, file["length"])
                yield from _batch_records(
                    record | {"archive": file["path"]} for record in records
                )


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the `.warc.zst` files at `path` into a DataFrame with one row per record.

    The columns are `archive`, `offset`, `record_type`, `headers` (keyed by lowercase name), `payload`, `payload_bytes`,
    `payload_digest` (base32 SHA-1) and `fault`. Frame checksums, mandatory headers, lengths and digests are all
    validated. An invalid record has only `archive`, `offset` and `fault` set, and reading continues with the next
    frame; nothing is skipped silently. Empty files produce no rows. Archives larger than `whole_file_bytes` are
    streamed, which requires a file system supported by PyArrow.
    """
    prepare_workers(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    is_small = col("length") <= whole_file_bytes
    small_files_df = files_df.where(is_small).select("path", "length", "content")
    large_files_df = files_df.where(~is_small).select(
        "path", "length", lit(None).cast("binary")
    )
    return small_files_df.union(large_files_df).mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def archive_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives back and return the record metadata."""
    archives_path = write_archives(
        read_corpus(spark, source, "pages"), output or get_checkpoint_folder(spark).path
    )
    error_message = format_string("%s at byte %d: %s", "archive", "offset", "fault")
    records_df = read_archives(spark, archives_path).where(
        assert_true(col("fault").isNull(), error_message).isNull()
    )
    page_id, refers_to = (
        col("headers")[name.lower()].cast("bigint")
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return records_df.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )
