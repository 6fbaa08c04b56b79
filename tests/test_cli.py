"""End-to-end CLI tests, from raw file ingestion to reports."""

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from orderlake import cli, commands
from orderlake.lake_reports import lake_reports
from tests import shop
from tests.compare import rows


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Yield a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_loads_updates_and_queries_lake(raw_lake, run):
    root = raw_lake.root
    increments_dir = raw_lake.raw.increments
    expected_counts = {
        "run_id": "first",
        "total_raw": 20,
        "total_valid": 9,
        "total_invalid": 11,
    }
    assert json.loads(run("batch-load", root, "--run-id", "first")) == expected_counts
    run("enable-totals", root, "daily")
    run(
        "upsert",
        root,
        shop.write_jsonl(increments_dir, shop.FIRST_FILE, shop.FIRST_INCREMENT),
        "by-hand",
    )

    shop.write_jsonl(increments_dir, shop.SECOND_FILE, shop.SECOND_INCREMENT)
    assert "2024-03-01" in run("verify", root)
    run("stream", root, "--checkpoint", raw_lake.path("checkpoint"))
    run("backfill", root, "2024-01-01", "2024-01-31")
    assert "2024" not in run("verify", root)
    assert raw_lake.daily_totals.read().count() == 5

    statement = "SELECT sum(qty * unit_price) FROM curated_orders WHERE month = 3"
    assert "161.0" in run(
        "sql", root, statement, "--database", f"test_{uuid.uuid4().hex}"
    )


def test_all_reports_return_rows_after_refresh(raw_lake, run):
    root = raw_lake.root
    shop.write_both_increments(raw_lake.raw.increments)
    assert "195.5" in run("refresh-all", root, "--database", f"test_{uuid.uuid4().hex}")
    run("publish", root)
    run("compact-quarantine", root)
    assert rows(raw_lake.compact_quarantine.read().groupBy().sum("true_copies")) == [
        (15,)
    ]

    reports = lake_reports(raw_lake, raw_lake.raw, date(2024, 3, 1))
    assert run("report", root).split() == list(reports)
    assert "|26 " in run("report", root, "latest_quality_report")
    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(reports, pool.map(lambda report: rows(report()), reports.values()))
        )
    assert [name for name, result in results.items() if not result] == []


def test_report_date_range_prunes_partitions(fact_lake, run):
    for path in Path(fact_lake.fact.path).glob("year=2023/*/*/part-*"):
        path.write_text("damage made up for the test")
    output = run("report", fact_lake.root, "daily_revenue", "--first", "2024-01-02")
    assert re.findall(r"\d{4}-\d\d-\d\d", output) == ["2024-01-02", "2024-02-29"]


def test_revenue_forecast_uses_full_history_by_default(raw_lake, run):
    run("batch-load", raw_lake.root)
    forecast_args = (
        "report",
        raw_lake.root,
        "revenue_forecast",
        "--as-of",
        "2026-01-01",
        "--rows",
        999,
    )
    assert "books" in run(*forecast_args)
    assert "books" not in run(*forecast_args, "--first", "2024-02-01")


def test_all_monitors_process_generated_orders(raw_lake, run):
    root = raw_lake.root
    run("batch-load", root, "--policy", "strict")
    run("generate", root, "--count", 30, "--from-dimensions")
    for monitor in commands.MONITORS:
        run(
            "monitor",
            root,
            monitor,
            "--checkpoint",
            raw_lake.path(f"checkpoints/{monitor}"),
        )

    assert (
        raw_lake.accepted_lines.read().count()
        == raw_lake.first_deliveries.read().count()
        == 30
    )
    for intake_table in (raw_lake.hourly_intake, raw_lake.state_intake):
        assert rows(intake_table.read().groupBy().sum("row_count")) == [(30,)]
    assert raw_lake.pending_orders.exists()


def test_query_writes_output_and_rejects_existing_path(spark, tables, run, tmp_path):
    arguments = (
        "query",
        "top_products",
        tables / "sf0.001",
        "--output",
        tmp_path / "top",
    )
    run(*arguments)
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*arguments)


@pytest.mark.parametrize(
    "arguments",
    [
        ("report", "unknown"),
        ("rebuild", "--policy", "unknown"),
        ("backfill", "today", "tomorrow"),
    ],
)
def test_exits_on_invalid_arguments(lake, run, arguments):
    with pytest.raises(SystemExit):
        run(arguments[0], lake.root, *arguments[1:])
