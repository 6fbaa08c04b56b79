"""Tests for the jobs that load raw files into a lake. All corrupt data is synthetic."""

import os
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from orderlake import schemas
from orderlake.operators.cleaning import current_orders
from orderlake.plans import compaction, load, refresh, totals
from orderlake.plans.runs import Run
from orderlake.plans.upsert import upsert_orders
from orderlake.sources.csv_lines import HEADER
from orderlake.sources.raw import write_raw
from orderlake.sources.tables import PartitionedTable
from tests import shop
from tests.compare import (
    assert_same_rows,
    row_multiset,
    get_data_file_mtimes,
    make_dataframe,
    rows,
)
from tests.shop import Order

MARCH_FIRST = date(2024, 3, 1)


def read_malformed_records(lake):
    malformed_df = lake.quarantine.read().filter("reject_reason = 'malformed'")
    return row_multiset(malformed_df.select(schemas.MALFORMED_RECORD.names))


def read_quality_report_counts(lake):
    return rows(lake.quality_reports.read().orderBy("run_ts").drop("run_ts", "run_id"))


def test_batch_load_writes_all_five_outputs_once_per_run_id(raw_lake):
    for _ in range(2):
        assert load.load_batch(raw_lake, run_id="nightly") == Run("nightly", 20, 9, 11)

    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.EXPORT)
    assert row_multiset(raw_lake.dim_customers.read()) == row_multiset(
        [shop.CUSTOMERS[0], *shop.CUSTOMERS[2:]]
    )
    assert row_multiset(raw_lake.dim_products.read()) == row_multiset(shop.PRODUCTS[1:])
    rejects_df = raw_lake.quarantine.read().select(*Order._fields, "reject_reason")
    assert row_multiset(rejects_df) == row_multiset(
        (*order, reason) for order, reason in shop.EXPORT_WITH_REJECT_REASONS if reason
    )
    assert read_quality_report_counts(raw_lake) == [(20, 9, 11)]


def test_run_without_rejects_skips_quarantine_write(spark, lake):
    write_raw(
        make_dataframe(spark, schemas.ORDER, [Order("1"), Order("2")]), lake.raw.orders
    )
    load.rebuild(lake)
    assert not Path(lake.quarantine.path).exists()
    assert read_quality_report_counts(lake) == [(2, 2, 0)]


def test_rebuild_merges_landed_increments_and_refreshes_daily_totals(raw_lake):
    load.rebuild(raw_lake)
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.EXPORT)

    totals.enable_daily_totals(raw_lake)
    shop.write_both_increments(raw_lake.raw.increments)
    load.rebuild(raw_lake)
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)
    assert_same_rows(
        raw_lake.daily_totals.read(),
        totals.aggregate_daily_totals(raw_lake.fact.read()),
    )
    assert read_quality_report_counts(raw_lake) == [(20, 9, 11), (26, 11, 15)]
    assert raw_lake.quarantine.read().count() == 11 + 15
    assert not raw_lake.dim_customers.exists()


def test_unreadable_increments_fail_refresh_and_preserve_fact(raw_lake):
    shop.write_jsonl(
        raw_lake.raw.increments, "orders.json.gz", ["this is not compressed"]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh.refresh_lake(raw_lake, f"test_{uuid.uuid4().hex}")

    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.EXPORT)
    assert read_quality_report_counts(raw_lake) == [(20, 9, 11)]
    assert not Path(raw_lake.path("results")).exists()


def test_malformed_lines_count_toward_raw_and_invalid_totals(raw_lake):
    Path(raw_lake.raw.orders, "damaged.csv").write_text('1;2;3\n\n99,1,101,"open\n')
    shop.write_both_increments(raw_lake.raw.increments)
    shop.write_jsonl(
        raw_lake.raw.increments, "damaged.json", ['{"order_id": "1", "qt', " "]
    )
    run = load.rebuild_from_lines(
        raw_lake, raw_lake.raw.orders, raw_lake.raw.increments
    )

    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)
    assert (run.total_raw, run.total_invalid) == (26 + 3, 15 + 3)
    assert read_malformed_records(raw_lake) == row_multiset(
        [
            ("damaged.csv", "1;2;3"),
            ("damaged.csv", '99,1,101,"open'),
            ("damaged.json", '{"order_id": "1", "qt'),
        ]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_records_with_wrong_field_count_are_quarantined_with_raw_text(
    raw_lake, multiline
):
    malformed_lines = [
        f"90,1,101,2024-01-02T10:00:00Z,1,{suffix}"
        for suffix in ("1,299.00,COMPLETED", "9")
    ]
    Path(raw_lake.raw.orders, "bad.csv").write_text(
        "\n".join([HEADER, *malformed_lines])
    )
    shop.write_jsonl(
        raw_lake.raw.products,
        "bad.csv",
        ["product_id,category,price", "101,zips,1,299"],
    )
    run = load.load_batch(raw_lake, replace(raw_lake.raw, multiline=multiline))

    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.EXPORT)
    assert (run.total_raw, run.total_invalid) == (20 + 2, 11 + 2)
    assert read_malformed_records(raw_lake) == row_multiset(
        ("bad.csv", line) for line in malformed_lines
    )
    assert row_multiset(raw_lake.dim_products.read()) == row_multiset(shop.PRODUCTS[1:])
    assert rows(raw_lake.malformed_products.read()) == [
        ("bad.csv", "101,zips,1,299", run.run_id)
    ]


def test_embedded_newline_without_multiline_does_not_load_partial_order(raw_lake):
    fragments = ['92,1,101,2024-01-02T10:00:00Z,1,9,"two', 'lines"']
    lines = [f"\ufeff{HEADER}", *fragments, "", HEADER]
    Path(raw_lake.raw.orders, "bad.csv").write_text(
        "\r\n".join(lines), encoding="utf-8"
    )
    load.rebuild(raw_lake)
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.EXPORT)
    assert read_malformed_records(raw_lake) == row_multiset(
        ("bad.csv", fragment) for fragment in fragments
    )


def test_header_mismatch_in_one_file_fails_load(raw_lake):
    Path(raw_lake.raw.orders, "swapped.csv").write_text(
        ",".join(HEADER.split(",")[::-1]) + "\n1"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        load.rebuild(raw_lake)
    assert not raw_lake.fact.exists()


def test_increment_glob_loads_matching_files_and_raises_if_none_match(raw_lake):
    shop.write_both_increments(folder := raw_lake.raw.increments)
    load.rebuild(raw_lake, replace(raw_lake.raw, increments=f"{folder}/*.json"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load.rebuild(raw_lake, replace(raw_lake.raw, increments=f"{folder}/*.jsno"))
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)


def test_extra_columns_are_opt_in_and_preserved_by_later_jobs(spark, lake):
    def read_extra_columns():
        return row_multiset(
            lake.fact.read().select("order_id", "outcome", "`gift.note`")
        )

    line_template = "{},{},1,101,2024-01-02T10:00:00Z,1,10.0,PENDING,{}"
    orders = [
        line_template.format("won", 1, "a"),
        line_template.format("lost", 1, "z"),
        line_template.format("", 2, "b"),
    ]
    shop.write_jsonl(
        lake.raw.orders, "orders.csv", [f"outcome,{HEADER},gift.note", *orders]
    )
    shop.write_jsonl(
        lake.raw.products,
        "products.csv",
        ["product_id,category,price,brand", "1,a,2,b"],
    )
    write_raw(
        make_dataframe(spark, schemas.CUSTOMER, shop.CUSTOMERS), lake.raw.customers
    )
    load.load_batch(lake)
    assert lake.fact.read().columns == schemas.FACT.names

    run = load.load_batch(lake, replace(lake.raw, keep_extra_columns=True))
    assert rows(lake.dim_products.read()) == [(1, "a", 2.0, "b")]
    rejects_df = lake.quarantine.read_run(run.run_id)
    assert rows(rejects_df.select("outcome", "`gift.note`")) == [("lost", "z")]
    assert (initial_rows := read_extra_columns()) == row_multiset(
        [("1", "won", "a"), ("2", None, "b")]
    )
    upsert_orders(
        lake, make_dataframe(spark, schemas.ORDER, [Order("2", qty=5)]), "update"
    )
    assert read_extra_columns() == row_multiset([("1", "won", "a"), ("2", None, None)])
    load.backfill(lake, date(2024, 1, 2), date(2024, 1, 2))
    assert read_extra_columns() == initial_rows

    shop.write_jsonl(lake.raw.orders, "orders.csv", [f"{HEADER},Revenue"])
    with pytest.raises(ValueError, match="columns of its own named revenue"):
        load.load_batch(lake, replace(lake.raw, keep_extra_columns=True))


def test_backfill_returns_partition_date_of_stale_duplicate(raw_lake):
    load.load_batch(raw_lake)
    shop.write_both_increments(raw_lake.raw.increments)
    [stale_date] = load.backfill(raw_lake, MARCH_FIRST, MARCH_FIRST)
    assert (
        stale_date == date(2023, 12, 31)
        and load.backfill(raw_lake, stale_date, stale_date) == set()
    )
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)


def test_backfill_rewrites_only_partitions_in_range(spark, raw_lake):
    fact_table = raw_lake.fact
    start_date = date(2023, 12, 31)
    end_date = date(2024, 1, 2)
    shop.write_both_increments(raw_lake.raw.increments)
    partial_history = [
        order for order in shop.HISTORY if "2024-01-01" not in (order.order_ts or "")
    ]
    unexpected_order = Order("stray", order_ts="2023-12-31T12:00:00Z")
    fact_table.replace(
        current_orders(
            make_dataframe(spark, schemas.ORDER, [*partial_history, unexpected_order])
        )
    )
    mismatches_df = load.verify_fact(raw_lake).filter("NOT intact").drop("intact")
    assert row_multiset(mismatches_df) == row_multiset(
        [(start_date, 1, 0), (date(2024, 1, 1), 0, 2)]
    )

    expected_mtimes = get_data_file_mtimes(fact_table.path)
    for name in [
        name for name in expected_mtimes if "day=2/" in name or "day=31/" in name
    ]:
        Path(fact_table.path, name).write_text("no longer Parquet")
        del expected_mtimes[name]
    assert load.backfill(raw_lake, start_date, end_date) == set()

    shop.assert_fact_matches_orders(fact_table.read(), shop.HISTORY)
    assert start_date not in fact_table.stored_days()
    assert expected_mtimes.items() <= get_data_file_mtimes(fact_table.path).items()


def test_backfill_excludes_order_with_latest_version_outside_range(raw_lake):
    shop.write_both_increments(raw_lake.raw.increments)
    assert load.backfill(raw_lake, date(2023, 12, 1), date(2024, 1, 1)) == {
        date(2024, 1, 2),
        MARCH_FIRST,
    }
    assert row_multiset(raw_lake.fact.read().select("order_id")) == row_multiset(
        [("2",), (None,)]
    )


def test_verify_fact_detects_modified_value(spark, raw_lake):
    modified_orders = [
        o._replace(status=None) if o.order_id == "12" else o for o in shop.EXPORT
    ]
    raw_lake.fact.replace(
        current_orders(make_dataframe(spark, schemas.ORDER, modified_orders))
    )
    assert rows(load.verify_fact(raw_lake).filter("NOT intact")) == [
        (None, 1, 1, False)
    ]


def test_backfill_rejects_reversed_date_range(lake):
    with pytest.raises(ValueError, match="ends before it starts"):
        load.backfill(lake, date(2024, 2, 1), date(2024, 1, 1))


def test_compaction_is_idempotent_and_output_can_replace_raw_increments(raw_lake):
    shop.write_both_increments(raw_lake.raw.increments)
    shop.write_jsonl(raw_lake.raw.increments, "undated.json", ["cut off {"])
    for _ in range(2):
        compaction.compact_increments(raw_lake)

    compacted_table = raw_lake.compact_increments
    compacted_df = compacted_table.read().select("landing_date", "malformed_text")
    assert row_multiset(compacted_df) == {
        (date(2024, 3, 1), None): 6,
        (None, "cut off {"): 1,
    }
    assert len(get_data_file_mtimes(compacted_table.path)) == 2
    shop.write_jsonl(raw_lake.raw.increments, "since.json", [Order("since")])
    load.rebuild(raw_lake, replace(raw_lake.raw, increments=compacted_table.path))
    shop.assert_fact_matches_orders(
        raw_lake.fact.read(), [*shop.HISTORY, Order("since")]
    )


def test_compaction_keeps_same_named_files_from_different_folders(lake):
    for source in ("north", "south"):
        path = shop.write_jsonl(
            lake.raw.increments, f"{source}/orders.json", [Order(source)]
        )
        compaction.compact_increments(lake, path)
    assert row_multiset(
        lake.compact_increments.read().select("order_id")
    ) == row_multiset([("north",), ("south",)])


def test_compacting_single_file_preserves_other_rows_in_partition(raw_lake):
    folder = raw_lake.raw.increments
    first_path = shop.write_jsonl(folder, shop.FIRST_FILE, shop.FIRST_INCREMENT)
    compaction.compact_increments(raw_lake, first_path)
    second_path = shop.write_jsonl(folder, shop.SECOND_FILE, [Order("sent by mistake")])
    compaction.compact_increments(raw_lake, second_path)
    shop.write_jsonl(folder, shop.SECOND_FILE, shop.SECOND_INCREMENT)

    assert load.rebuild(raw_lake).total_raw == len(shop.HISTORY)
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)
    compaction.compact_increments(raw_lake, second_path)
    compacted_df = raw_lake.compact_increments.read().select(*Order._fields)
    assert row_multiset(compacted_df) == row_multiset(
        shop.FIRST_INCREMENT + shop.SECOND_INCREMENT
    )


def test_rebuild_reads_compacted_table_and_only_uncompacted_files(raw_lake):
    first_batch = [*shop.FIRST_INCREMENT, "{"]
    first_path = Path(
        shop.write_jsonl(raw_lake.raw.increments, shop.FIRST_FILE, first_batch)
    )
    compaction.compact_increments(raw_lake)
    shop.write_jsonl(raw_lake.raw.increments, shop.SECOND_FILE, shop.SECOND_INCREMENT)
    original_stat = first_path.stat()
    first_path.write_text("x" * original_stat.st_size)
    os.utime(first_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    assert load.rebuild(raw_lake).total_raw == len(shop.HISTORY) + 1
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)
    assert read_malformed_records(raw_lake) == row_multiset([(shop.FIRST_FILE, "{")])


def test_compaction_failure_during_partition_swap_preserves_expired_file_data(
    raw_lake, tmp_path
):
    def delete_data_files_and_fail(table, _):
        for path in Path(table.path).rglob("part-*"):
            path.unlink()
        raise OSError

    expired_path = shop.write_jsonl(
        str(tmp_path / "expired"), shop.FIRST_FILE, shop.FIRST_INCREMENT
    )
    compaction.compact_increments(raw_lake, expired_path)
    shop.write_jsonl(raw_lake.raw.increments, shop.SECOND_FILE, shop.SECOND_INCREMENT)
    with patch.object(
        PartitionedTable, "replace_partitions", delete_data_files_and_fail
    ), pytest.raises(OSError):
        compaction.compact_increments(raw_lake)
    assert load.rebuild(raw_lake).total_raw == len(shop.HISTORY)
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)
