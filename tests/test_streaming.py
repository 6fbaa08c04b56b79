"""Streaming tests on real files, covering restarts and replays. Malformed lines are synthetic."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from orderlake import schemas
from orderlake.plans import load, totals, upsert
from orderlake.sources.landing import land_batch
from orderlake.streaming import feeds, ingest, monitors
from tests import shop
from tests.compare import assert_same_rows, row_multiset, make_dataframe, rows
from tests.settings import session_settings
from tests.shop import FIRST_FILE, SECOND_FILE, Order


class StreamRunner:
    """Runs a streaming query repeatedly from the same checkpoint, as a scheduler would."""

    def __init__(self, lake, start, feed=feeds.increment_files):
        self.lake = lake
        self.start = start
        self.feed = feed
        self.checkpoint = lake.path("checkpoint")

    def run(self):
        stream_df = self.feed(self.lake.spark, self.lake.raw.increments)
        self.start(stream_df, self.lake, self.checkpoint).awaitTermination()

    def run_after(self, file_name, records):
        shop.write_jsonl(self.lake.raw.increments, file_name, records)
        self.run()

    def replay_last_batch(self):
        """Rerun the last micro-batch, simulating a crash between processing and committing it."""
        last_commit = max(Path(self.checkpoint, "commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        self.run()


def test_restart_upserts_only_new_files_and_replay_is_idempotent(fact_lake):
    runner = StreamRunner(fact_lake, ingest.upsert_stream)
    runner.run()
    runner.run_after(SECOND_FILE, [*shop.SECOND_INCREMENT, "cut off {"])
    runner.run_after(FIRST_FILE, shop.FIRST_INCREMENT)
    runner.replay_last_batch()

    shop.assert_fact_matches_orders(fact_lake.fact.read(), shop.HISTORY)
    reports_df = (
        fact_lake.quality_reports.read().orderBy("run_ts").drop("run_ts", "run_id")
    )
    assert rows(reports_df) == [(4, 2, 2), (6, 3, 3)]
    assert fact_lake.quarantine.read().count() == 5
    malformed_df = (
        fact_lake.quarantine.read().select(schemas.MALFORMED_RECORD.names).dropna()
    )
    assert rows(malformed_df) == [(SECOND_FILE, "cut off {")]


def test_replayed_batch_leaves_daily_and_customer_totals_unchanged(fact_lake):
    totals.enable_daily_totals(fact_lake)
    totals.enable_customer_totals(fact_lake)
    runner = StreamRunner(fact_lake, ingest.upsert_stream)
    with patch.object(upsert, "report_run", side_effect=OSError), pytest.raises(
        Exception
    ):
        runner.run_after(FIRST_FILE, shop.FIRST_INCREMENT)
    runner.run_after(SECOND_FILE, shop.SECOND_INCREMENT)
    runner.replay_last_batch()

    shop.assert_fact_matches_orders(fact_df := fact_lake.fact.read(), shop.HISTORY)
    assert_same_rows(
        fact_lake.daily_totals.read(), totals.aggregate_daily_totals(fact_df)
    )
    assert_same_rows(
        fact_lake.customer_totals.read(), totals.aggregate_customer_totals(fact_df)
    )


def test_stream_requires_rebuild_after_batch_load_overwrites_its_upserts(raw_lake):
    runner = StreamRunner(raw_lake, ingest.upsert_stream)
    runner.run_after(FIRST_FILE, shop.FIRST_INCREMENT)
    load.load_batch(raw_lake)
    with pytest.raises(RuntimeError, match="Run a rebuild"):
        runner.run()
    load.rebuild(raw_lake)
    runner.run_after(SECOND_FILE, shop.SECOND_INCREMENT)
    shop.assert_fact_matches_orders(raw_lake.fact.read(), shop.HISTORY)


def test_backlog_is_processed_in_bounded_batches(fact_lake):
    shop.write_both_increments(fact_lake.raw.increments)
    ingest.upsert_available_increments(
        fact_lake, fact_lake.path("checkpoint"), maxFilesPerTrigger=1
    )
    shop.assert_fact_matches_orders(fact_lake.fact.read(), shop.HISTORY)
    assert fact_lake.quality_reports.read().count() == 2


def test_each_line_is_accepted_or_rejected_once_with_its_line_number(spark, lake):
    runner = StreamRunner(lake, ingest.screen_lines, feeds.text_lines)
    valid_orders = [Order(str(i)) for i in range(1, 200)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        runner.run_after(FIRST_FILE, [*valid_orders, "", "cut off {"])
    runner.run_after(SECOND_FILE, [" ", '{"customer_id": 1, "qty": 1.5}', Order("3")])
    runner.replay_last_batch()

    accepted_df = lake.accepted_lines.read().select("file_name", "line_no", "order_id")
    first_file_rows = [(FIRST_FILE, line_no, str(line_no)) for line_no in range(1, 200)]
    assert row_multiset(accepted_df) == row_multiset(
        [*first_file_rows, (SECOND_FILE, 3, "3")]
    )
    assert row_multiset(lake.rejected_lines.read().drop("run_id")) == row_multiset(
        [
            (FIRST_FILE, 201, "cut off {", "malformed"),
            (
                SECOND_FILE,
                2,
                '{"customer_id": 1, "qty": 1.5}',
                "product_id,order_ts,qty",
            ),
        ]
    )


def test_deduplication_emits_each_record_only_in_its_first_batch(spark, lake):
    large_order = Order("1", qty=2**40)
    blank_order = Order("", status="")
    null_order = Order(None, status=None)
    runner = StreamRunner(lake, ingest.drop_redeliveries)
    runner.run_after(FIRST_FILE, [large_order, large_order, null_order])
    land_batch(
        make_dataframe(
            spark,
            schemas.INCREMENT,
            [null_order, blank_order, large_order, blank_order],
        ),
        lake.raw.increments,
    )
    runner.run()
    runner.replay_last_batch()

    deduplicated_df = lake.first_deliveries.read().selectExpr(
        *Order._fields, "int(right(run_id, 1))"
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        [(*large_order, 0), (*null_order, 0), (*blank_order, 1)]
    )


def test_hourly_intake_includes_late_rows_after_future_dated_rows(lake):
    future_order = Order("1", order_ts="2030-01-01T00:59:59Z", unit_price=None)
    late_order = Order("2", qty=2)
    runner = StreamRunner(lake, monitors.track_hourly_intake)
    runner.run_after(FIRST_FILE, [future_order, late_order])
    runner.run_after(
        SECOND_FILE, [late_order, Order("3", qty=0), Order("4", order_ts="soon")]
    )
    runner.replay_last_batch()
    assert rows(lake.hourly_intake.read().orderBy("hour_start")) == [
        (datetime(2024, 1, 2, 10, tzinfo=UTC), 2, 4, 40.0),
        (datetime(2030, 1, 1, tzinfo=UTC), 1, 1, None),
    ]


def test_state_intake_does_not_double_count_rows(spark, lake):
    customers_df = make_dataframe(spark, schemas.CUSTOMER, shop.CUSTOMERS[1:])
    runner = StreamRunner(
        lake,
        lambda stream_df, *args: monitors.track_state_intake(
            stream_df, customers_df, *args
        ),
    )
    runner.run_after(
        FIRST_FILE, [Order("1", 2), Order("2", 3, qty=2**40), Order("3", None)]
    )
    runner.run_after(SECOND_FILE, [Order("1", 2, qty=-3), Order("4", 99)])
    runner.replay_last_batch()
    assert row_multiset(lake.state_intake.read()) == row_multiset(
        [("NY", 2, -20.0), (None, 1, None)]
    )


def test_pending_orders_become_overdue_by_landing_time_and_clear_when_completed(lake):
    def get_overdue_ids():
        return {order_id for order_id, *_ in rows(monitors.overdue_orders(lake))}

    def make_order(order_id, day, status="pending "):
        return Order(order_id, order_ts=f"2024-03-0{day}T00:00:00Z", status=status)

    runner = StreamRunner(lake, monitors.track_pending_orders)
    initial_orders = [
        make_order("old", 1),
        make_order("young", 2),
        make_order(None, 1),
        Order("undated", order_ts="soon"),
    ]
    runner.run_after(
        "orders_20240303_000000.json",
        [*initial_orders, make_order("done", 2, "COMPLETED")],
    )
    assert get_overdue_ids() == {"old"}
    runner.run_after("orders_20240303_000001.json", ["only moves the clock"])
    assert get_overdue_ids() == {"old", "young"}
    runner.run_after(
        "orders_20240302_000000.json",
        [make_order("old", 2, "COMPLETED"), make_order("done", 1)],
    )
    runner.replay_last_batch()
    assert get_overdue_ids() == {"young"}


def test_stream_with_trigger_interval_stays_active(lake):
    orders_df = feeds.increment_files(lake.spark, lake.raw.increments)
    query = monitors.track_hourly_intake(
        orders_df, lake, lake.path("checkpoint"), "1 second"
    )
    try:
        land_batch(
            make_dataframe(lake.spark, schemas.ORDER, [Order("1")]), lake.raw.increments
        )
        query.processAllAvailable()
        assert query.isActive and lake.hourly_intake.read().count() == 1
    finally:
        query.stop()
