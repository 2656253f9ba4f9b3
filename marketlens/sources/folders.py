"""A thin wrapper over the Hadoop FileSystem API for folder operations on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> str:
        """Create the folder if it does not exist and return its fully qualified URI."""
        self._files.mkdirs(self._at())
        return self._files.makeQualified(self._at()).toUri().toASCIIString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of this folder or `subfolder`, or an empty list if it does not exist."""
        folder_path = self._at(subfolder)
        if not self._files.exists(folder_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder_path)
        )

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isFile()

    def modified(self, name: str) -> int:
        """Return the entry's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def size(self, name: str) -> int:
        """Return the entry's total size in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise FileExistsError rather than overwrite an existing one."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name for the caller to write to, and record it as owned by this instance."""
        name = f"{prefix}-{uuid4().hex}"
        self._made.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether the entry is, or is inside, a subfolder named by this instance's `new_name`."""
        return name.partition("/")[0] in self._made

    def rename_own(self, name: str, target: str) -> None:
        """Publish a fully written subfolder from `new_name` by renaming it to `target`, the name readers expect."""
        if not self.is_own(name) or not self._files.rename(
            self._at(name), self._at(target)
        ):
            raise OSError(f"cannot rename {self.path}/{name} to {target}")

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry owned by this instance. Raise ValueError for any other entry."""
        if not self.is_own(name):
            raise ValueError(f"{self.path}/{name} was not made by this run")
        self._files.delete(self._at(name), True)
