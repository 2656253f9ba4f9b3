"""Atomic publishing of output files.

Plain files have no transactions, so nothing is modified in place. Spark writes a new folder, which is then committed
by writing a small numbered manifest that lists the current folders. A job that fails at any point leaves each output
at either its previous or its new version, and readers never see a partial write. Each output supports one writer at
a time.

    <output>/data-<id>/                 data files written by Spark
    <output>/_versions/00000007.json    the manifest with the highest number is current
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.folders import Folder

# A batch id, an ISO timestamp, or a list of such values compared lexicographically.
Position = int | str | list


class ProgressMarker(NamedTuple):
    """A job's progress, committed atomically with the rows that the job wrote."""

    job: str
    position: Position


@dataclass(frozen=True)
class Version:
    """The contents of a version manifest. Version 0 means the output has never been written."""

    number: int = 0
    # A partially superseded folder is listed as its individual current files.
    folders: list[str] = field(default_factory=list)
    format: str = "parquet"
    schema: dict | None = None
    buckets: int = 1
    folder_bytes: dict[str, int] = field(default_factory=dict)
    marks: dict[str, Position] = field(default_factory=dict)


class Output:
    """A versioned output that is overwritten in full, such as a report, an export or a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._version: Version | None = None

    def version(self) -> Version:
        """Return the cached version: the one current at first access, or the last one this instance committed."""
        if self._version is None:
            manifest_names = [
                name
                for name in self.folder.names("_versions")
                if name.endswith(".json")
            ]
            manifest = (
                json.loads(self.folder.read_text(f"_versions/{manifest_names[-1]}"))
                if manifest_names
                else {}
            )
            self._version = Version(**manifest)
        return self._version

    def paths(self) -> list[str]:
        """Return the current data paths, for readers that do not use this library."""
        return [f"{self.folder.path}/{name}" for name in self.version().folders]

    def position(self, job: str) -> Position | None:
        """Return the last position that the job committed to this output, if any."""
        return self.version().marks.get(job)

    def has(self, mark: ProgressMarker | None) -> bool:
        """Return whether the job has already committed this position or a later one."""
        committed_position = self.position(mark.job) if mark else None
        return committed_position is not None and committed_position >= mark.position

    def read(self) -> DataFrame:
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table is published at {self.folder.path}")
        return self._load(
            self.paths(), version.format, StructType.fromJson(version.schema)
        )

    def publish(
        self,
        write: Callable[[str], None],
        mark: ProgressMarker | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Call `write` on a new folder and commit it as the current version, unless `mark` is already committed."""
        if not self.has(mark):
            name = self.folder.new_name("data")
            write(f"{self.folder.path}/{name}")
            self._commit(mark, folders=[name], schema=schema and schema.jsonValue())

    def vacuum(self) -> list[str]:
        """Delete the superseded files that this instance wrote, and return the paths of all other superseded files.

        The returned files are never deleted here: their retention is up to the storage administrator.
        """
        unowned_paths = []
        for name in self._superseded():
            if self.folder.is_own(name):
                self.folder.remove_own(name)
            else:
                unowned_paths.append(f"{self.folder.path}/{name}")
        return unowned_paths

    def _superseded(self) -> list[str]:
        current = set(self.version().folders)
        superseded = []
        active_parents = {
            str(parent) for name in current for parent in PurePosixPath(name).parents
        }
        pending = [name for name in self.folder.names() if name.startswith("data-")]
        while pending:
            if (name := pending.pop()) in active_parents:
                pending += self._contents(name)
            elif name not in current:
                superseded.append(name)
        return sorted(superseded)

    def _contents(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self.folder.names(folder)
            if not name.startswith(("_", "."))
        ]

    def _load(self, paths: list[str], format: str, schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.range(0).select().to(schema.toNullable())
        return self.spark.read.load(paths, format, schema)

    def _commit(self, mark: ProgressMarker | None, **changes) -> None:
        previous = self.version()
        marks = previous.marks | ({mark.job: mark.position} if mark else {})
        version = replace(previous, number=previous.number + 1, marks=marks, **changes)
        # Invalidate the cached version first: a manifest write that raises may still have succeeded.
        self._version = None
        self.folder.create_text(
            f"_versions/{version.number:08d}.json", json.dumps(asdict(version))
        )
        self._version = version
