from datetime import datetime
from pathlib import Path

import pytest

from marketlens.cli import discover_jobs, main
from tests.support import collect_sorted


def test_report_is_published_using_cli_options(
    spark, source, output, warehouse, capsys
):
    tables = source(
        order_ledger=[
            {"order_ts": datetime(2020, 1, day), "sale_price": 1000} for day in (1, 9)
        ]
    )
    main(
        [
            "dashboard_kpis",
            tables,
            "--output",
            output,
            "--period",
            "week",
            "--as-of",
            "2020-01-10 08:00",
        ]
    )
    assert collect_sorted(
        warehouse.read("dashboard_kpis").filter("platform = 'ALL'"), "sales"
    ) == [(1000,)]
    assert "1,000" in capsys.readouterr().out


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "daily_refresh" in capsys.readouterr().out


def test_every_job_is_documented():
    root = Path(__file__).parents[1]
    for doc_path in ("README.md", "docs/jobs.md"):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in discover_jobs() if f"`{name}`" not in text] == []


def test_superseded_directories_are_listed_but_not_deleted(spark, warehouse, capsys):
    warehouse.publish("numbers", spark.range(1))
    (old_path,) = warehouse.output("numbers").paths()
    warehouse.publish("numbers", spark.range(2))
    main(["superseded", warehouse.path])
    assert capsys.readouterr().out.split() == [old_path] and Path(old_path).exists()
