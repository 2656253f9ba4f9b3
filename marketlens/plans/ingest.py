"""Archive fetched data as files and ingest records from those archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, posexplode, when

from marketlens.extract import ably, cafe24
from marketlens.functions.numbers import sum_or_zero
from marketlens.settings import MALL_KEY
from marketlens.sources import archive
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_landing
from marketlens.sources.warehouse import Warehouse

_DOCUMENT_KEY = (*MALL_KEY, "response_id")


def ingest_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw cells of every data row in a directory of archived pages, with page ID and row number."""
    rows = ably.explode_page_rows(archive.read_pages(spark, path)).filter(
        col("row_no").isNotNull()
    )
    return rows.select("page_id", "row_no", "user_id", "entity", "cells")


def page_files_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive today's Ably pages, one file per page, then parse their table rows using only the archive."""
    files = Warehouse(spark, output).output("ably_page_files")
    files.publish(
        partial(archive.save_pages, read_landing(spark, source, "ably_pages"))
    )
    return ingest_pages(spark, *files.paths())


def _records(parsed: DataFrame, entity: str) -> DataFrame:
    records = parsed.filter(col("entity") == entity).select(
        *_DOCUMENT_KEY, posexplode(f"records.{entity}")
    )
    return records.select(*_DOCUMENT_KEY, (col("pos") + 1).alias("record_no"), "col.*")


def ingest_responses(warehouse: Warehouse, path: str) -> DataFrame:
    """Parse a directory of archived responses into `cafe24_<entity>_records` and quarantine invalid documents.

    Returns counts per mall and entity: total documents, corrupt documents, refused documents (such as API error
    responses), and records in the valid documents.
    """
    is_invalid = col("records").isNull()
    reason = when(col("corrupt"), "corrupt").otherwise("refused")
    parsed = cafe24.parse_responses(
        archive.read_responses(warehouse.spark, path), list(cafe24.RECORD_SCHEMAS)
    )
    with Scratch(warehouse.spark) as scratch:
        parsed = scratch.keep(parsed.withColumn("body", when(is_invalid, col("body"))))
        quarantine = parsed.filter(is_invalid).select(
            *_DOCUMENT_KEY, "entity", reason.alias("reason"), "body"
        )
        counts = parsed.groupBy(*MALL_KEY, "entity").agg(
            count("*").alias("document_count"),
            count_if("corrupt").alias("corrupt_count"),
            count_if(is_invalid & ~col("corrupt")).alias("refused_count"),
            sum_or_zero(array_size("records")).alias("record_count"),
        )
        records = {
            f"cafe24_{entity}_records": _records(parsed, entity)
            for entity in cafe24.RECORD_SCHEMAS
        }
        warehouse.publish_all(
            records
            | {"cafe24_document_quarantine": quarantine, "cafe24_ingest_counts": counts}
        )
    return warehouse.read("cafe24_ingest_counts")


def response_files_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive today's Cafe24 responses as text files, then parse their records using only the archive."""
    warehouse = Warehouse(spark, output)
    responses = read_landing(spark, source, "cafe24_responses").filter(
        col("entity").isin(*cafe24.RECORD_SCHEMAS)
    )
    files = warehouse.output("cafe24_response_files")
    files.publish(partial(archive.save_responses, responses))
    return ingest_responses(warehouse, *files.paths())
