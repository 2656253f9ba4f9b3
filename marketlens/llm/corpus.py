"""Schemas and a reader for the text tables in a source directory, and hash-based train/test splitting."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read `<source>/<table>.parquet`, either a file or a directory, using the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


class Fold(NamedTuple):
    """A deterministic fold of the documents: those where `crc32(id as string) % folds == remainder`."""

    remainder: int
    folds: int

    def holds(self, id_column: str = "doc_id") -> Column:
        """Return a boolean column that is true for rows in this fold. Null ids give false."""
        return (
            crc32(col(id_column).cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.remainder)
