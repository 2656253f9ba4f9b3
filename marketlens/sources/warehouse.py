"""The file-based warehouse in which jobs store their tables and publish their results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, substring_index, xxhash64
from pyspark.sql.types import StructType

from marketlens.concurrency import run_concurrently
from marketlens.operators.replace import replace_rows, exclude_keys
from marketlens.operators.sizes import estimate_input_bytes
from marketlens.schemas import SCHEMAS
from marketlens.sources.folders import Folder
from marketlens.sources.outputs import ProgressMarker, Output
from marketlens.sources.scratch import get_checkpoint_folder
from marketlens.sources.tables import resolve_table_paths

BUCKET_BYTES = 1 << 30
MAX_BUCKETS = 4096

# Each bucket's keys are hashed into this many separately written groups, so that a key spans only a few files.
_KEY_GROUPS = 32
_MIN_FILE_ROWS = 100
_ASSUMED_ROW_BYTES = 64

# The fastest compression level is enough for the field names and values repeated across adjacent rows.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class Table(Output):
    """A bucketed, copy-on-write table that supports incremental updates.

    Rows are hashed by `bucket_by` into folders of about `bucket_bytes`, and an update rewrites only the files
    that contain its keys. Until the first write, the table reads from the `seed` files, which are never modified.
    A write whose `mark` is already committed is skipped, so replaying a batch is idempotent. Text formats can be
    compressed with `gzip`; compressed and uncompressed files are read the same way.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        bucket_by: str = "user_id",
        bucket_bytes: int = BUCKET_BYTES,
        seed: Sequence[str] = (),
        format: str = "parquet",
        gzip: bool = False,
    ):
        super().__init__(spark, path)
        self.schema = schema.toNullable()
        self.bucket_by = bucket_by
        self.bucket_bytes = bucket_bytes
        self.seed = list(seed)
        self.format = format
        self.gzip = gzip

    def paths(self) -> list[str]:
        return self.seed if self._reads_seed() else super().paths()

    def read(self) -> DataFrame:
        return self.read_paths(self.paths())

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given files of the table, whether current or superseded."""
        return self._load(paths, self.format, self.schema)

    def lookup(self, key: object) -> DataFrame:
        """Return the rows whose `bucket_by` column equals `key`, scanning only the matching bucket."""
        key_literal = lit(key).cast(self.schema[self.bucket_by].dataType)
        keys = self.spark.range(1).select(key_literal.alias(self.bucket_by))
        df = (
            self.read()
            if self._reads_seed()
            else self._read_parts(self._parts_in_buckets_of(keys))
        )
        return df.filter(col(self.bucket_by) == key_literal)

    def create(self) -> None:
        """Commit an empty version of a new, unseeded table so that others can read it before its first write."""
        if self.version().number == 0 and not self.seed:
            self._commit(None, format=self.format, schema=self.schema.jsonValue())

    def overwrite(
        self, df: DataFrame, mark: ProgressMarker | None = None, expected_bytes: int = 0
    ) -> None:
        """Replace all rows. `expected_bytes` is a size hint for bucketing a table that has no previous size."""
        if not self.has(mark):
            self._write(df, [], self._wanted_buckets(expected_bytes), mark)

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Append rows without reading existing data, except to copy the seed on the first write."""
        if self._reads_seed():
            self.overwrite(self.read().unionByName(df.to(self.schema)), mark)
        elif not self.has(mark):
            self._write(df, self.version().folders, self.version().buckets, mark)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        mark: ProgressMarker | None = None,
    ) -> None:
        """Rewrite the files that contain `keys` using `transform`, which must leave rows with other keys unchanged."""
        if self.has(mark):
            return
        if self._reads_seed() or self._wanted_buckets() > self.version().buckets:
            self.overwrite(transform(self.read()), mark)
        else:
            self.rewrite_parts(*self._parts_with_and_without(keys), transform, mark)

    def rewrite_parts(
        self,
        affected_parts: list[str],
        retained_parts: list[str],
        transform: Callable[[DataFrame], DataFrame],
        mark: ProgressMarker | None = None,
    ) -> None:
        """Commit a version made of `retained_parts` (folders or files) and `transform` applied to `affected_parts`."""
        self._write(
            transform(self._read_parts(affected_parts)),
            retained_parts,
            self.version().buckets,
            mark,
        )

    def replace(
        self, keys: DataFrame, df: DataFrame, mark: ProgressMarker | None = None
    ) -> None:
        """Atomically delete all rows that match `keys` and insert `df`."""
        self.rewrite(
            keys, lambda existing_df: replace_rows(existing_df, keys, df), mark
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows that match `keys`."""
        self.rewrite(keys, lambda existing_df: exclude_keys(existing_df, keys))

    def _reads_seed(self) -> bool:
        return bool(self.seed) and self.version().number == 0

    def _read_parts(self, names: list[str]) -> DataFrame:
        return self.read_paths([f"{self.folder.path}/{name}" for name in names])

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(num_buckets)).alias("bucket")

    def _wanted_buckets(self, expected_bytes: int = 0) -> int:
        """Return the target bucket count.

        It is a power of two and never decreases, so rebucketing a growing table costs at most two rewrites in total.
        """
        version = self.version()
        stored_bytes = (
            estimate_input_bytes(self.read())
            if self._reads_seed()
            else sum(version.folder_bytes.values())
        )
        required_buckets = (
            1 << (max(stored_bytes, expected_bytes) // self.bucket_bytes).bit_length()
        )
        return max(version.buckets, min(required_buckets, MAX_BUCKETS))

    def _parts_in_buckets_of(self, keys: DataFrame) -> list[str]:
        version = self.version()
        if version.buckets == 1:
            return version.folders
        matching_buckets = {
            f"bucket={row.bucket}"
            for row in keys.select(self._bucket(version.buckets)).distinct().collect()
        }
        return [
            name for name in version.folders if name.split("/")[1] in matching_buckets
        ]

    def _parts_with_and_without(self, keys: DataFrame) -> tuple[list[str], list[str]]:
        """Split the table into the files that contain any of `keys` and the rest, scanning only the key column."""
        version = self.version()
        candidates = self._parts_in_buckets_of(keys)
        if version.buckets == 1 or not candidates:
            return candidates, [
                name for name in version.folders if name not in candidates
            ]
        file_col = substring_index("_metadata.file_path", "/", -3).alias("file")
        key_files_df = (
            self._read_parts(candidates).select(self.bucket_by, file_col).distinct()
        )
        matched_df = key_files_df.join(
            keys.select(self.bucket_by).distinct(), self.bucket_by, "left_semi"
        )
        affected_files = {
            row.file for row in matched_df.select("file").distinct().collect()
        }
        affected_folders = {name.rpartition("/")[0] for name in affected_files}
        parts = (
            part
            for name in version.folders
            for part in (self._contents(name) if name in affected_folders else [name])
        )
        return sorted(affected_files), [
            part for part in parts if part not in affected_files
        ]

    def _write(
        self,
        df: DataFrame,
        retained_parts: list[str],
        num_buckets: int,
        mark: ProgressMarker | None,
    ) -> None:
        name = self.folder.new_name("data")
        path = f"{self.folder.path}/{name}"
        df = df.to(self.schema)
        max_file_rows = max(
            self.bucket_bytes // (_KEY_GROUPS * _ASSUMED_ROW_BYTES), _MIN_FILE_ROWS
        )
        options = {"ignoreNullFields": False}
        if self.gzip:
            # Gzip files are not splittable, so cap their size.
            options |= _GZIP_OPTIONS | {"maxRecordsPerFile": max_file_rows}
        if num_buckets == 1:
            df.write.save(path, self.format, **options)
            new_parts = [name]
        else:
            # Rebalancing coalesces small groups into one task and splits a large seller's skewed group across many.
            rebalanced_df = df.withColumn(
                "bucket", self._bucket(num_buckets * _KEY_GROUPS)
            ).hint("rebalance", "bucket")
            bucketed_df = rebalanced_df.withColumn("bucket", self._bucket(num_buckets))
            options |= {"partitionBy": "bucket", "maxRecordsPerFile": max_file_rows}
            bucketed_df.sortWithinPartitions("bucket", self.bucket_by).write.save(
                path, self.format, **options
            )
            new_parts = self._contents(name)
        known_sizes = self.version().folder_bytes
        sizes = {
            part: known_sizes[part] if part in known_sizes else self.folder.size(part)
            for part in (*retained_parts, *new_parts)
        }
        self._commit(
            mark,
            folders=list(sizes),
            folder_bytes=sizes,
            buckets=num_buckets,
            format=self.format,
            schema=self.schema.jsonValue(),
        )


@contextmanager
def changed_together(tables: Sequence[Table]) -> Iterator[None]:
    """Roll back any modified tables to their previous rows if the block raises an exception."""
    snapshots = [(table, table.version().number, table.read()) for table in tables]
    try:
        yield
    except Exception:
        for table, version_number, snapshot_df in snapshots:
            if table.version().number != version_number:
                table.overwrite(snapshot_df)
        raise


class Warehouse:
    """A folder of tables and results. The path defaults to a new subfolder of the cluster's checkpoint folder.

    Stored tables are seeded from the corresponding tables in `source`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        source: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        if path is None:
            checkpoint_folder = get_checkpoint_folder(spark)
            path = f"{checkpoint_folder.path}/{checkpoint_folder.new_name('warehouse')}"
        self.spark = spark
        self.path = str(path)
        self.source = source
        self.bucket_bytes = bucket_bytes

    def stored(self, name: str) -> Table:
        """Return a table declared in `SCHEMAS`."""
        seed = resolve_table_paths(self.spark, self.source, name) if self.source else []
        return self.table(name, StructType.fromDDL(SCHEMAS[name]), seed=seed)

    def table(self, name: str, schema: StructType, **options) -> Table:
        """Return a job-specific table, which starts empty by default."""
        return Table(
            self.spark,
            f"{self.path}/{name}",
            schema,
            bucket_bytes=self.bucket_bytes,
            **options,
        )

    def output(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current version of any table or result written to this warehouse."""
        return self.output(name).read()

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        mark: ProgressMarker | None = None,
    ) -> DataFrame:
        """Overwrite the named result with `df` and return the published data."""
        output = self.output(name)
        output.publish(
            partial(df.write.parquet, partitionBy=list(partition_by)), mark, df.schema
        )
        return output.read().select(*df.columns)

    def publish_all(
        self, results: Mapping[str, DataFrame], mark: ProgressMarker | None = None
    ) -> dict[str, DataFrame]:
        """Publish several results concurrently."""
        write_tasks = [
            partial(self.publish, name, df, mark=mark) for name, df in results.items()
        ]
        return dict(zip(results, run_concurrently(self.spark, write_tasks)))

    def superseded(self) -> list[str]:
        """List the paths that no current version references.

        Call this only while no job is running, because in-progress writes are listed too.
        """
        return [
            path
            for name in Folder(self.spark, self.path).names()
            for path in self.output(name).vacuum()
        ]
