"""Intermediate results, materialized in the cluster's checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.folders import Folder


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Our part of the folder named by `spark.checkpoint.dir`. Only a session on one machine may leave that unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        path = sc.getCheckpointDir()
    return Folder(spark, f"{path.rstrip('/')}/marketlens")


class Scratch:
    """A temporary subfolder of the checkpoint folder. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._shared = get_checkpoint_folder(spark)
        self._name = self._shared.new_name("scratch")
        self._kept: dict[DataFrame, str] = {}

    def keep(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage and giving it accurate size statistics.

        Later filters on the `partition_by` columns benefit from partition pruning. If `replacing` was returned by
        this method, for example in the previous iteration of a loop, its files are deleted after the write.
        """
        name = f"{self._name}/{uuid4().hex}"
        path = f"{self._shared.path}/{name}"
        df.write.parquet(path, partitionBy=list(partition_by))
        if replacing in self._kept:
            self._shared.remove_own(self._kept.pop(replacing))
        materialized_df = self._shared.spark.read.schema(df.schema).parquet(path)
        self._kept[materialized_df] = name
        return materialized_df

    def release_unread(self, result_df: DataFrame) -> DataFrame:
        """Delete the materialized data that `result_df` does not read, and return `result_df`."""
        input_path_segments = {
            segment for file in result_df.inputFiles() for segment in file.split("/")
        }
        for df, name in list(self._kept.items()):
            if name.rpartition("/")[2] not in input_path_segments:
                self._shared.remove_own(self._kept.pop(df))
        return result_df

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._shared.remove_own(self._name)


def materialize(df: DataFrame) -> DataFrame:
    """Run `Scratch.keep` without cleaning up the checkpoint folder, for data that a returned DataFrame still reads."""
    return Scratch(df.sparkSession).keep(df)
