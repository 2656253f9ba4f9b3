"""Test that streaming results are independent of arrival order, micro-batch size and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from marketlens.schemas import data_columns
from marketlens.settings import DEFAULT_AS_OF
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming import fetches, ledger, requests
from marketlens.streaming.runner import run_available_now, read_stream
from marketlens.streaming.sinks import (
    COMPACTION_FAN_IN,
    QuarantiningSink,
    LiveTable,
    last_sent,
)
from tests.awkward import make_edge_case_tables
from tests.payloads import POSTED_SALE, post, response
from tests.support import (
    assert_matches_sql_definition,
    failing_writes,
    collect_sorted,
    sql,
    write_table,
)

TABLES = make_edge_case_tables()

# Maps each upsert job to (input tables, writer factory, target table, optional custom result reader).
UPSERT_JOBS = {
    "stream_cafe24_order_upsert": (
        ["cafe24_responses"],
        fetches.cafe24_orders_writer,
        fetches.LIVE_ORDERS,
        lambda warehouse: fetches.LIVE_ORDERS.read(warehouse).drop("record_no"),
    ),
    "stream_fetch_health": (
        ["ably_pages", "cafe24_responses"],
        fetches.fetch_health_writer,
        fetches.LIVE_FETCHES,
        fetches.fetch_health,
    ),
    "stream_dashboard_kpis": (
        ["order_ledger"],
        partial(ledger.seller_kpis_writer, as_of=DEFAULT_AS_OF),
        ledger.LIVE_KPIS,
        None,
    ),
    "stream_trailing_week": (
        ["order_ledger"],
        ledger.trailing_week_writer,
        ledger.LIVE_WEEKS,
        None,
    ),
    "stream_account_state": (
        ["seller_requests"],
        requests.account_state_writer,
        requests.LIVE_ACCOUNTS,
        None,
    ),
    "stream_refresh_bursts": (
        ["seller_requests"],
        requests.refresh_bursts_writer,
        requests.LIVE_BURSTS,
        None,
    ),
}


class TableFeeder:
    """Feeds each table's rows to a file stream in random order, split into two unequal batches."""

    def __init__(self, spark, base_dir: Path, tables: list[str]):
        self.folder = base_dir
        self.rows = {
            table: random.Random(7).sample(get_rows_with_ids(table), len(TABLES[table]))
            for table in tables
        }
        self.streams = [
            read_stream(spark, f"{base_dir / table}/*", table) for table in tables
        ]

    def deliver(self, part: int) -> None:
        for table, rows in self.rows.items():
            split_index = len(rows) // 3
            write_table(
                self.folder / table / str(part) / "rows.parquet",
                table,
                rows[split_index:] if part else rows[:split_index],
            )


def get_rows_with_ids(table: str) -> list[dict]:
    """Return the table's test rows with the same IDs they have in the stored table."""
    id_column = {"ably_pages": "page_id", "cafe24_responses": "response_id"}.get(table)
    return [
        row | {id_column: row_id} if id_column else row
        for row_id, row in enumerate(TABLES[table], 1)
    ]


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_batch_committed_but_not_checkpointed_is_applied_exactly_once(
    spark, awkward, tmp_path, output, name
):
    inputs, make_writer, live_table, read_result = UPSERT_JOBS[name]
    warehouse = Warehouse(spark, output, bucket_bytes=4000)
    feeder = TableFeeder(spark, tmp_path, inputs)
    table = live_table.name
    writer = make_writer(warehouse, *feeder.streams)
    initial_version = warehouse.output(table).version().number
    assert warehouse.read(table).isEmpty()
    feeder.deliver(0)
    with failing_writes(table, after_commit=True), pytest.raises(
        StreamingQueryException
    ):
        run_available_now(spark, writer)
    feeder.deliver(1)
    run_available_now(spark, make_writer(warehouse, *feeder.streams))
    assert warehouse.output(table).version().number == initial_version + 2
    assert_matches_sql_definition(
        (read_result or live_table.read)(warehouse), name, awkward
    )


def test_redelivered_pages_are_deduplicated(spark, awkward, tmp_path, warehouse):
    feeder = TableFeeder(spark, tmp_path, ["ably_pages"])
    sink = QuarantiningSink(warehouse, "sales")
    for part in (0, 1, 2):
        feeder.deliver(part)
        run_available_now(spark, fetches.ably_sales_writer(sink, *feeder.streams))
    assert_matches_sql_definition(
        sink.accepted().select(*data_columns("ably_sales")),
        "stream_ably_sales",
        awkward,
    )
    quarantined = collect_sorted(
        QuarantiningSink(warehouse, "sales").quarantined(),
        "page_id",
        "row_no",
        "reason",
    )
    assert len(set(quarantined)) == len(quarantined)
    assert {reason for _, _, reason in quarantined} == {
        "no_table",
        "cell_count",
        "bad_value",
    }


def test_replay_is_idempotent_and_quarantines_invalid_posts(
    spark, awkward, output, warehouse
):
    for _ in range(2):
        accepted = requests.stream_posted_sales(spark, awkward, output)
        assert_matches_sql_definition(accepted, "stream_posted_sales", awkward)
    quarantined = requests.QUARANTINED_POSTS.read(warehouse)
    posts_query = "SELECT DISTINCT request_id FROM seller_requests WHERE request_type = 'post' AND entity = 'sales'"
    assert quarantined.filter("size(errors) > 0").count() + accepted.count() == len(
        sql(awkward, posts_query).fetchall()
    )


def test_directory_source_is_streamed_in_place_in_multiple_batches(
    spark, awkward, tmp_path, output, warehouse
):
    order_lines = TABLES["order_ledger"]
    source_dir = tmp_path / "source"
    for parts in ((0, 1, 2, 3), (4,)):
        for part in parts:
            write_table(
                source_dir / "order_ledger.parquet" / f"{part}.parquet",
                "order_ledger",
                order_lines[part::5],
            )
        kpis = ledger.stream_dashboard_kpis(spark, str(source_dir), output)
    assert_matches_sql_definition(kpis, "stream_dashboard_kpis", awkward)
    assert warehouse.output("live_seller_kpis").position("stream") >= 3
    assert not Path(output, "inbox").exists()
    with pytest.raises(ValueError, match="begun as of 2024-03-31"):
        ledger.stream_dashboard_kpis(
            spark, str(source_dir), output, DEFAULT_AS_OF.replace(year=2025)
        )


def test_single_file_source_ingests_appended_rows_and_rejects_truncation(
    spark, source, output
):
    tables = source(sellers=[{}], seller_requests=[post("sales", POSTED_SALE)] * 3)
    source_file = Path(tables, "seller_requests.parquet")
    inbox_dir = Path(output, "inbox", "seller_requests")
    for _ in range(2):
        assert requests.stream_posted_sales(spark, tables, output).count() == 3
    assert len(list(inbox_dir.iterdir())) == 1
    write_table(source_file, "seller_requests", [post("sales", POSTED_SALE)] * 6)
    assert collect_sorted(
        requests.stream_posted_sales(spark, tables, output), "request_id"
    ) == [(n,) for n in range(1, 7)]
    write_table(source_file, "seller_requests", [post("sales", POSTED_SALE)] * 5)
    with pytest.raises(ValueError, match="lost rows"):
        requests.stream_posted_sales(spark, tables, output)


def test_single_file_source_is_split_into_multiple_batches(
    spark, awkward, output, warehouse
):
    ledger.stream_trailing_week(spark, awkward, output)
    assert warehouse.output(ledger.LIVE_WEEKS.name).position("stream") >= 2


def test_upsert_for_many_sellers_does_not_read_existing_rows(
    spark, tmp_path, warehouse
):
    writer = fetches.cafe24_orders_writer(
        warehouse, read_stream(spark, f"{tmp_path}/landed/*", "cafe24_responses")
    )

    def ingest_batch(part: int, orders: list[dict]) -> None:
        responses = [
            response(seller, "orders", orders, response_id=part * 200 + seller)
            for seller in range(200)
        ]
        write_table(
            tmp_path / "landed" / str(part) / "rows.parquet",
            "cafe24_responses",
            responses,
        )
        run_available_now(spark, writer)

    ingest_batch(0, [{"order_id": str(number), "paid": "F"} for number in range(20)])
    (data_dir,) = warehouse.output(fetches.LIVE_ORDERS.name).paths()
    original_contents = {
        file: file.read_bytes() for file in Path(data_dir).glob("*.parquet")
    }
    # Temporarily corrupt the existing data files so the next batch fails if it reads them.
    for file in original_contents:
        file.write_bytes(b"unreadable")
    ingest_batch(1, [{"order_id": "7", "paid": "T"}])
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_sorted(
        fetches.LIVE_ORDERS.read(warehouse).groupBy("paid").count()
    ) == [("F", 3800), ("T", 200)]


def test_compaction_merges_small_batches_without_rewriting_large_initial_batch(
    spark, warehouse
):
    live_table = LiveTable("live", partial(last_sent, keys=["id"]))
    initial_df = spark.range(50_000).withColumn("value", lit(0))
    table = live_table.open(warehouse, initial_df.schema)
    live_table.add(table, initial_df, 0)
    (initial_path,) = table.paths()
    for batch_id in range(1, 2 * COMPACTION_FAN_IN + 2):
        live_table.add(
            table,
            spark.range(batch_id, 20, numPartitions=1).withColumn(
                "value", lit(batch_id)
            ),
            batch_id,
        )
    assert table.paths()[0] == initial_path and len(table.paths()) <= COMPACTION_FAN_IN
    assert collect_sorted(live_table.read(warehouse).filter("value > 0")) == [
        (key, min(key, batch_id)) for key in range(1, 20)
    ]
