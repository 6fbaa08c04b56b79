"""Tests that upserts match a full rebuild even if batches are reordered, repeated or interrupted."""

import uuid
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from orderlake import schemas
from orderlake.operators.validate import DEFAULT_POLICY
from orderlake.plans import load, replay, totals, upsert
from orderlake.plans.runs import Run
from orderlake.sources import catalog, files, order_index
from orderlake.sources.tables import DailyTable
from tests import shop
from tests.compare import (
    assert_same_rows,
    row_multiset,
    get_data_file_mtimes,
    make_dataframe,
)
from tests.settings import session_settings
from tests.shop import Order

LATER_TIMESTAMP = "2024-03-03T00:00:00Z"


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def run_upsert(lake, orders, run_id):
    return upsert.upsert_orders(
        lake, make_dataframe(lake.spark, schemas.ORDER, orders), run_id
    )


def enable_totals(lake):
    totals.enable_daily_totals(lake)
    totals.enable_customer_totals(lake)


def assert_tables_match_history(lake, history):
    fact_df = lake.fact.read()
    shop.assert_fact_matches_orders(fact_df, history)
    assert_same_rows(lake.daily_totals.read(), totals.aggregate_daily_totals(fact_df))
    assert_same_rows(
        lake.customer_totals.read(), totals.aggregate_customer_totals(fact_df)
    )


@contextmanager
def unreadable(directory, should_skip):
    """Temporarily corrupt the data files not matched by `should_skip`, so reading them fails."""
    paths = [
        Path(directory, name)
        for name in get_data_file_mtimes(directory)
        if not should_skip(name)
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in paths:
        path.write_text("not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_only_changed_partitions_are_rewritten(fact_lake):
    mtimes_before = get_data_file_mtimes(fact_lake.fact.path)
    assert run_upsert(fact_lake, shop.FIRST_INCREMENT, "first") == Run("first", 5, 3, 2)

    shop.assert_fact_matches_orders(
        fact_lake.fact.read(), shop.EXPORT + shop.FIRST_INCREMENT
    )
    changed_files = (
        mtimes_before.items() ^ get_data_file_mtimes(fact_lake.fact.path).items()
    )
    changed_partitions = {str(Path(name).parent) for name, _ in changed_files}
    assert changed_partitions == {
        "year=2023/month=12/day=31",
        "year=2024/month=3/day=1",
    }
    assert date(2023, 12, 31) not in fact_lake.fact.stored_days()
    rejected_df = fact_lake.quarantine.read().select(*Order._fields)
    assert row_multiset(rejected_df) == row_multiset(
        [shop.EXPORT[0], shop.FIRST_INCREMENT[2]]
    )


def test_redelivery_rewrites_no_fact_files_and_repeated_run_id_is_noop(fact_lake):
    fact_mtimes = get_data_file_mtimes(fact_lake.fact.path)
    run = run_upsert(fact_lake, shop.EXPORT, "again")
    assert get_data_file_mtimes(fact_lake.fact.path) == fact_mtimes

    lake_mtimes = get_data_file_mtimes(fact_lake.root)
    assert run_upsert(fact_lake, shop.FIRST_INCREMENT, "again") == run
    assert get_data_file_mtimes(fact_lake.root) == lake_mtimes


def test_out_of_order_batches_build_same_fact_table_from_empty_lake(lake):
    run_upsert(lake, shop.SECOND_INCREMENT + shop.FIRST_INCREMENT, "late")
    run_upsert(lake, shop.EXPORT, "early")
    shop.assert_fact_matches_orders(lake.fact.read(), shop.HISTORY)
    all_orders_df = lake.fact.read().unionByName(
        lake.quarantine.read(), allowMissingColumns=True
    )
    assert row_multiset(all_orders_df.select(*Order._fields)) == row_multiset(
        shop.HISTORY
    )


def test_totals_are_updated_when_orders_change_date_or_customer(fact_lake, at_any_size):
    enable_totals(fact_lake)
    updates = [
        Order(order_id, 7, order_ts="2024-03-02T00:00:00Z")
        for order_id in ("12", "13", None)
    ]
    batch = [*updates, *[updates[2]] * 40, Order("2", order_ts="soon")]
    run_upsert(fact_lake, batch, "moves")
    assert_tables_match_history(fact_lake, shop.EXPORT + batch)
    assert None not in fact_lake.fact.stored_days()


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (files, "write_marker"),
        (DailyTable, "_overwrite_with_nothing"),
        (order_index.OrderIndex, "add"),
        (DailyTable, "adopt_files"),
        (upsert, "refresh_customer_totals"),
        (upsert, "report_run"),
        (catalog, "follow_upsert"),
    ],
)
def test_retry_after_crash_causes_no_data_loss_or_duplicates(fact_lake, owner, step):
    enable_totals(fact_lake)
    with patch.object(owner, step, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        run_upsert(fact_lake, shop.FIRST_INCREMENT, "first")

    assert run_upsert(fact_lake, shop.FIRST_INCREMENT, "first") == Run("first", 5, 3, 2)
    assert_tables_match_history(fact_lake, shop.EXPORT + shop.FIRST_INCREMENT)
    assert (
        fact_lake.quarantine.read().count(),
        fact_lake.quality_reports.read().count(),
    ) == (2, 1)


def test_partition_lost_during_overwrite_is_restored_before_next_batch(fact_lake):
    def delete_partition_and_crash(*_):
        for path in Path(fact_lake.fact.path).glob("*/month=1/day=2/part-*"):
            path.unlink()
        raise SimulatedCrash

    with patch.object(
        DailyTable, "replace_partitions", delete_partition_and_crash
    ), pytest.raises(SimulatedCrash):
        run_upsert(fact_lake, batch := [Order("new"), Order("4", qty=7)], "interrupted")
    run_upsert(fact_lake, shop.SECOND_INCREMENT, "next")
    shop.assert_fact_matches_orders(
        fact_lake.fact.read(), shop.EXPORT + batch + shop.SECOND_INCREMENT
    )
    assert fact_lake.quality_reports.read().count() == 2


def test_upsert_fails_on_partially_loaded_fact_table(fact_lake):
    partial_df = fact_lake.fact.read().filter("year = 2023").checkpoint()
    with patch.object(files, "write_marker", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        fact_lake.fact.replace(partial_df)
    with pytest.raises(RuntimeError, match="did not finish"):
        run_upsert(fact_lake, shop.FIRST_INCREMENT, "first")


def test_small_batch_skips_unaffected_partitions_and_appends_to_insert_only_ones(
    fact_lake,
):
    enable_totals(fact_lake)
    fact = fact_lake.fact
    customer_files = set(fact_lake.customer_totals.read().inputFiles())
    mtimes_before = get_data_file_mtimes(fact.folder_of(date(2024, 1, 1)))
    batch = [
        Order(order_id, order_ts="2024-01-01T20:00:00Z") for order_id in ("1", "new")
    ]
    with unreadable(fact.path, lambda name: "day=31/" in name or "day=1/" in name):
        run_upsert(fact_lake, batch, "small")

    assert_tables_match_history(fact_lake, shop.EXPORT + batch)
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(fact.folder_of(date(2024, 1, 1))).items()
    )
    assert (
        len(customer_files - set(fact_lake.customer_totals.read().inputFiles()))
        == 1
        < len(customer_files)
    )


def test_batch_reads_only_relevant_index_files(lake):
    orders = [Order(str(i)) for i in range(100_000, 300_000, 1_000)]
    with patch.object(order_index, "MAX_RECENT_FILES", 1):
        run_upsert(lake, orders, "history")
    index_df = lake.spark.read.parquet(f"{lake.order_index.path}/bucket=*")
    [(index_file,)] = (
        index_df.filter("order_id = '290000'").select("_metadata.file_path").collect()
    )
    updates = [Order(order_id, qty=2) for order_id in ("290000", "291000", "299999")]
    with unreadable(
        lake.order_index.path,
        lambda name: index_file.endswith(name) or "recent" in name,
    ):
        run_upsert(lake, updates, "updates")
    shop.assert_fact_matches_orders(lake.fact.read(), orders + updates)


def test_index_tracks_order_moved_to_earlier_date_by_stricter_policy(fact_lake):
    older = Order("13", order_ts="2024-01-05T00:00:00Z")
    newer = Order("13", order_ts=LATER_TIMESTAMP)
    strict_policy = DEFAULT_POLICY.extended("priced", price="unit_price > 0")
    upsert.upsert_orders(
        fact_lake,
        make_dataframe(fact_lake.spark, schemas.ORDER, [older]),
        "older",
        strict_policy,
    )
    run_upsert(fact_lake, [newer], "newer")
    shop.assert_fact_matches_orders(fact_lake.fact.read(), [*shop.EXPORT, newer])


@pytest.mark.parametrize("updates", [[], [Order("4", qty=7)]])
def test_crash_between_file_moves_causes_no_data_loss_or_duplicates(
    spark, fact_lake, updates
):
    batch = [
        *updates,
        *(Order(f"new {i}") for i in range(30)),
        Order("u", order_ts="?"),
    ]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }

    def crash_after_first_move(move, paths):
        for path in paths:
            move(path)
            raise SimulatedCrash

    with (
        session_settings(spark, small_files_conf),
        patch.object(files, "for_each", crash_after_first_move),
        pytest.raises(SimulatedCrash),
    ):
        run_upsert(fact_lake, batch, "first")
    assert fact_lake.fact.read().filter("order_id LIKE 'new %'").count() < 30
    run_upsert(fact_lake, batch, "first")
    shop.assert_fact_matches_orders(fact_lake.fact.read(), shop.EXPORT + batch)


def test_completed_upsert_is_not_republished_after_its_report_expires(raw_lake):
    first, second = Order("4", qty=2), Order("B")
    third = Order("C", order_ts="2024-05-05T00:00:00Z")
    load.load_batch(raw_lake)
    run_upsert(raw_lake, [first], "first")
    shop.write_jsonl(raw_lake.raw.increments, shop.FIRST_FILE, [first, second])
    load.rebuild(raw_lake)
    raw_lake.quality_reports = replace(
        raw_lake.quality_reports, path=raw_lake.path("no reports")
    )
    run_upsert(raw_lake, [third], "third")
    shop.assert_fact_matches_orders(
        raw_lake.fact.read(), [*shop.EXPORT, first, second, third]
    )


def test_commit_marker_from_previous_load_is_ignored(fact_lake):
    with patch.object(upsert, "_publish", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        run_upsert(fact_lake, [Order("4", qty=2)], "interrupted")
    fact_lake.fact.replace(fact_lake.fact.read().limit(0).checkpoint())
    run_upsert(fact_lake, [Order("only")], "next")
    shop.assert_fact_matches_orders(fact_lake.fact.read(), [Order("only")])


def test_batch_can_be_reapplied_after_full_load(raw_lake):
    for _ in range(2):
        load.load_batch(raw_lake)
        assert run_upsert(raw_lake, [Order("new")], "x") == Run("x", 1, 1, 0)
        shop.assert_fact_matches_orders(
            raw_lake.fact.read(), [*shop.EXPORT, Order("new")]
        )


def test_catalog_tables_are_up_to_date_after_each_job(spark, raw_lake):
    def assert_catalog_matches(history):
        shop.assert_fact_matches_orders(
            spark.table(f"{database}.curated_orders"), history
        )
        assert row_multiset(
            spark.table(f"{database}.quarantined_orders")
        ) == row_multiset(raw_lake.quarantine.read())

    load.load_batch(raw_lake)
    database = f"test_{uuid.uuid4().hex}"
    catalog.register(raw_lake, database, catalog.all_table_specs(raw_lake))
    history = shop.EXPORT
    assert_catalog_matches(history)
    dated_batch = [*shop.FIRST_INCREMENT, Order("12")]
    undated_batch = [Order("u", order_ts="soon")]
    for i, batch in enumerate([dated_batch, undated_batch]):
        run_upsert(raw_lake, batch, str(i))
        assert_catalog_matches(history := history + batch)
    load.rebuild(raw_lake)
    assert_catalog_matches(shop.EXPORT)


def test_quarantine_replay_repairs_only_unambiguous_orders_and_is_idempotent(fact_lake):
    later_ts = {"order_ts": LATER_TIMESTAMP}
    repairable = Order("1", None, None, **later_ts)
    conflicting = Order("2", 9, None, **later_ts)
    unmatched = Order("never valid", None, **later_ts)
    ambiguous = [
        Order("4", 8, order_ts="2020-01-01T00:00:00Z"),
        Order("4", None, **later_ts),
    ]
    missing_id = Order(None, None, **later_ts)
    run_upsert(
        fact_lake, [repairable, conflicting, unmatched, *ambiguous, missing_id], "bad"
    )
    rejected_rows = row_multiset(fact_lake.quarantine.read())

    replay.replay_quarantine(fact_lake)
    shop.assert_fact_matches_orders(
        fact_lake.fact.read(), [*shop.EXPORT, Order("1", **later_ts)]
    )
    assert rejected_rows <= row_multiset(fact_lake.quarantine.read())
    lake_mtimes = get_data_file_mtimes(fact_lake.root)
    replay.replay_quarantine(fact_lake)
    assert get_data_file_mtimes(fact_lake.root) == lake_mtimes


@pytest.mark.parametrize("rows_per_file", ["0", "90"])
def test_large_partition_is_published_mostly_by_file_moves_without_data_loss(
    spark, lake, rows_per_file
):
    orders = [Order(str(i)) for i in range(12_000)]
    update = Order("7", qty=2)
    run_upsert(lake, orders, "history")
    original_replace = DailyTable.replace_partitions
    copied_row_counts = []

    def spy_replace_partitions(table, df):
        copied_row_counts.append(df.count())
        original_replace(table, df)

    with (
        session_settings(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}),
        patch.object(upsert.skew, "fits_one_task", return_value=False),
        patch.object(DailyTable, "replace_partitions", spy_replace_partitions),
    ):
        run_upsert(lake, [update], "update")
    shop.assert_fact_matches_orders(lake.fact.read(), [*orders, update])
    assert 0 < sum(copied_row_counts) < len(orders) / 20
