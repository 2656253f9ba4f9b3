"""Check physical plans for performance problems that would not show up on small inputs."""

from pathlib import Path

import pytest

from marketlens.cli import discover_jobs
from marketlens.extract import cafe24
from marketlens.session import configured
from marketlens.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF, with_read_counter, get_physical_plan

JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("extract", "reports")
]


@pytest.fixture
def plan(spark, awkward):
    with configured(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield lambda name: get_physical_plan(JOBS[name](spark, awkward))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udfs_cross_joins_or_orphaned_scratch_files(spark, awkward, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/scratch-*/*"))
    with configured(spark, NO_BROADCAST_CONF):
        result = JOBS[name](spark, awkward)
        physical_plan = get_physical_plan(result)
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "CartesianProduct", "NestedLoop")
        if node in physical_plan
    ]
    new_dir_names = {
        path.name for path in set(checkpoint_dir.glob("*/scratch-*/*")) - existing_dirs
    }
    assert new_dir_names <= {
        Path(file).parts[-depth] for file in result.inputFiles() for depth in (2, 3)
    }


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "monthly_sales",
        "monthly_sales_by_platform",
        "platform_mix",
        "product_mix",
    ],
)
def test_panel_scans_and_shuffles_once_with_pushdown_and_column_pruning(plan, name):
    physical_plan = plan(name)
    assert (
        physical_plan.count("FileScan") == 1
        and physical_plan.count("Exchange") == 1
        and "partial_" in physical_plan
    )
    assert (
        "GreaterThanOrEqual(order_ts" in physical_plan
        and "customer_name" not in physical_plan
    )


@pytest.mark.parametrize(
    "name",
    ["cafe24_categories_extract", "cafe24_orders_extract", "cafe24_coupons_extract"],
)
def test_cafe24_responses_are_parsed_once(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("from_json") == 1 and "EqualTo(entity" in physical_plan


@pytest.mark.parametrize("name", ["ably_sales_extract", "ably_products_extract"])
def test_ably_pages_are_parsed_once(plan, name):
    physical_plan = plan(name)
    assert (
        physical_plan.count("regexp_extract_all") == 1
        and "EqualTo(entity" in physical_plan
    )


def test_cafe24_products_and_details_are_parsed_once(spark, awkward, monkeypatch):
    responses = read_table(spark, awkward, "cafe24_responses")
    instrumented_df, read_counter = with_read_counter(responses)
    monkeypatch.setattr(cafe24, "read_landing", lambda *_: instrumented_df)
    with configured(spark, NO_BROADCAST_CONF):
        cafe24.cafe24_products_extract(spark, awkward).collect()
    assert read_counter.value == responses.count()
