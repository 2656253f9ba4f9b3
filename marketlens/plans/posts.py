"""Append posted records to the stored tables, processing each request exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketlens.concurrency import run_concurrently
from marketlens.extract.posts import (
    PRODUCTS_FORM,
    SALES_FORM,
    FormSchema,
    validate_posts,
    deduplicate_posts,
)
from marketlens.operators.ranking import with_surrogate_ids
from marketlens.operators.sizes import is_broadcastable
from marketlens.schemas import data_columns
from marketlens.sources.outputs import ProgressMarker
from marketlens.sources.scratch import Scratch
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import Table, Warehouse

_QUARANTINE_COLUMNS = ("request_id", "user_id", "body", "errors")


def append_posts(
    warehouse: Warehouse, requests: DataFrame, form: FormSchema
) -> DataFrame:
    """Append valid posts to the form's table and quarantine the rest. Returns all validation results to date.

    Stored rows have no request ID, so each request is first recorded once in a journal, tagged with the current batch
    number (`intake`). The target and quarantine tables each track the last batch they committed. This makes the append
    idempotent: a redelivered request adds nothing, and an interrupted run is completed by the next one.
    """
    with Scratch(warehouse.spark) as scratch:
        posts = deduplicate_posts(requests, form)
        posts = posts if is_broadcastable(posts) else scratch.keep(posts)
        validated = validate_posts(
            posts, warehouse.stored("sellers").read(), form
        ).withColumn("intake", lit(0))
        journal = warehouse.table(
            f"{form.table}_posts", validated.schema, bucket_by="request_id"
        )
        marker = ProgressMarker("posts", journal.version().number + 1)
        new_posts = validated.join(journal.read(), "request_id", "left_anti")
        journal.append(new_posts.withColumn("intake", lit(marker.position)))
    results = journal.read()

    def get_pending_posts(table: Table, accepted: bool) -> DataFrame:
        last_committed_batch = table.position(marker.job) or 0
        return results.filter(
            (col("intake") > last_committed_batch) & (col("accepted") == accepted)
        )

    table = warehouse.stored(form.table)
    rows = with_surrogate_ids(
        get_pending_posts(table, accepted=True), table.read(), "row_id", "request_id"
    )
    quarantine = warehouse.table(
        f"{form.table}_quarantine", results.select(*_QUARANTINE_COLUMNS).schema
    )
    rejects = get_pending_posts(quarantine, accepted=False)
    run_concurrently(
        warehouse.spark,
        [
            partial(table.append, rows, marker),
            partial(quarantine.append, rejects, marker),
        ],
    )
    return results


def posted_sales_append(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append valid posted order lines to Ably sales. Returns each request's validation result and per-field errors."""
    results = append_posts(
        Warehouse(spark, output, source),
        read_table(spark, source, "seller_requests"),
        SALES_FORM,
    )
    return results.select("request_id", "user_id", "accepted", "errors")


def posted_products_append(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append valid posted products to Ably products and quarantine the rest. Returns the updated table."""
    warehouse = Warehouse(spark, output, source)
    append_posts(warehouse, read_table(spark, source, "seller_requests"), PRODUCTS_FORM)
    return warehouse.read("ably_products").select(*data_columns("ably_products"))
