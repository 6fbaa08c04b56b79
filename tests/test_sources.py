"""Tests for reading raw inputs, landing batches, generating orders and registering tables."""

import json
import math
import uuid
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from orderlake import Lake, RawInputs, schemas
from orderlake.operators.cleaning import current_orders
from orderlake.plans.load import load_batch
from orderlake.sources import catalog, landing, raw, synthetic
from tests import shop
from tests.compare import row_multiset, get_data_file_mtimes, make_dataframe, rows
from tests.shop import Order

NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)
NOON_BATCH = "orders_20240401_120000.json"
NEXT_BATCH = "orders_20240401_120001.json"


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_csv_round_trip_preserves_nulls_empty_strings_spaces_and_newlines(
    spark, tmp_path
):
    customers = [
        *shop.CUSTOMERS,
        (None,) * 6,
        (6, "two\nlines", "\\", '"', " ", "null"),
    ]
    raw.write_raw(make_dataframe(spark, schemas.CUSTOMER, customers), str(tmp_path))
    result_df = raw.read_raw(spark, str(tmp_path), schemas.CUSTOMER, multiline=True)
    assert row_multiset(result_df) == row_multiset(customers)


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_does_not_parse_strings_as_null(spark, tmp_path, multiline):
    customers = [*shop.CUSTOMERS, (None,) * 6, (6, "\uffff", "\\", '"', " ", "#\0")]
    raw.write_raw(make_dataframe(spark, schemas.CUSTOMER, customers), str(tmp_path))
    assert row_multiset(
        raw.read_raw(spark, str(tmp_path), schemas.CUSTOMER, multiline)
    ) == row_multiset(customers)


def test_json_line_with_injected_end_of_line_marker_is_malformed(spark, tmp_path):
    injected_line = '{"order_id": "1"},{"orderlake:end-of-line":""}]} junk'
    shop.write_jsonl(str(tmp_path), NOON_BATCH, [injected_line])
    assert rows(raw.read_json_orders(spark, str(tmp_path)).select("malformed")) == [
        (True,)
    ]


def test_unparseable_csv_value_nulls_only_that_field(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "product_id,category,price\nx,toys,1.5\n2,books,n/a\n"
    )
    result_df = raw.read_raw(spark, str(tmp_path), schemas.PRODUCT)
    assert row_multiset(result_df) == row_multiset(
        [(None, "toys", 1.5), (2, "books", None)]
    )


def test_read_raw_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "products.csv").write_text("price,category,product_id\n1.5,toys,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        raw.read_raw(spark, str(tmp_path), schemas.PRODUCT).collect()

    spark.range(1).createOrReplaceTempView("not_products")
    with pytest.raises(ValueError, match="has no column product_id"):
        raw.read_raw(spark, "table:not_products", schemas.PRODUCT)


def test_missing_or_empty_increment_folder_returns_no_orders(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        orders_df = raw.read_json_orders(spark, str(folder))
        assert orders_df.columns == ["file_name", *schemas.ORDER.names, "malformed"]
        assert orders_df.isEmpty()
    with pytest.raises(FileNotFoundError):
        raw.read_batch(spark, str(tmp_path / "missing"))


def test_increment_landing_time_is_parsed_from_file_or_folder_name(spark, tmp_path):
    shop.write_jsonl(str(tmp_path), NEXT_BATCH, [Order("file")])
    shop.write_jsonl(str(tmp_path), "resent/a+b c.json", [Order("nameless")])
    landing.land_batch(
        make_dataframe(spark, schemas.ORDER, [Order("folder")]), str(tmp_path), NOON
    )

    landed_df = raw.read_increments(spark, str(tmp_path)).select(
        "order_id", "landed_at"
    )
    next_batch_ts = NOON + timedelta(seconds=1)
    assert dict(rows(landed_df)) == {
        "folder": NOON,
        "file": next_batch_ts,
        "nameless": None,
    }
    file_names_df = raw.read_json_orders(spark, str(tmp_path)).select("file_name")
    assert row_multiset(file_names_df) == row_multiset(
        [(NOON_BATCH,), (NEXT_BATCH,), ("a+b c.json",)]
    )


def test_landed_records_are_valid_json_with_seven_order_fields(spark, tmp_path):
    order = Order("", None, 2**62, None, 2**40, math.inf, 'é "a"\nb')
    orders_df = make_dataframe(
        spark, schemas.LANDED_INCREMENT, [(*order, NOON + timedelta(seconds=0.9))]
    )
    assert landing.land_batches(orders_df, str(tmp_path)) == [NOON_BATCH]

    [name] = get_data_file_mtimes(str(tmp_path))
    record = json.loads((tmp_path / name).read_text(encoding="utf-8"))
    assert record == order._replace(unit_price=None)._asdict()
    assert [path.name for path in tmp_path.iterdir()] == [NOON_BATCH]


def test_landing_existing_batch_name_overwrites_only_that_batch(spark, tmp_path):
    def land_orders(*order_offsets):
        records = [
            (*Order(order_id), NOON + timedelta(seconds=offset))
            for order_id, offset in order_offsets
        ]
        landing.land_batches(
            make_dataframe(spark, schemas.LANDED_INCREMENT, records), str(tmp_path)
        )

    shop.write_jsonl(str(tmp_path), NOON_BATCH, [Order("oldest")])
    land_orders(("old", 0), ("old", 0.5), ("other", 1))
    land_orders(("new", 0))
    landed_df = landing.read_batches(spark, str(tmp_path)).select(
        "batch_name", "order_id"
    )
    assert row_multiset(landed_df) == row_multiset(
        [(NOON_BATCH, "new"), (NEXT_BATCH, "other")]
    )


def test_generated_orders_cover_value_ranges_and_are_deterministic(spark):
    orders = rows(synthetic.generate_orders(spark, 6_000, NOON, first_id=10))
    order_ids, customer_ids, product_ids, timestamps, quantities, prices, statuses = (
        zip(*orders)
    )
    assert list(order_ids) == [f"INC-{number}" for number in range(10, 6_010)]
    assert set(customer_ids) == set(range(1, 101))
    assert set(product_ids) == set(range(101, 351))
    assert set(timestamps) == {"2024-04-01T12:00:00Z"}
    assert set(quantities) == {1, 2, 3, 4, 5}
    assert all(10 <= price <= 200 and price == round(price, 2) for price in prices)
    assert sorted(Counter(statuses).values()) == pytest.approx([2_000] * 3, rel=0.1)

    assert rows(synthetic.generate_orders(spark, 5, NOON, first_id=20)) == orders[10:15]
    assert (
        rows(synthetic.generate_orders(spark, 5, NOON, first_id=20, seed=1))
        != orders[10:15]
    )


def test_generated_orders_can_sample_foreign_keys_from_dimensions(spark):
    customers_df = make_dataframe(
        spark, schemas.CUSTOMER, [*shop.CUSTOMERS, (None,) * 6, (2**40, *[None] * 5)]
    )
    products_df = make_dataframe(spark, schemas.PRODUCT, shop.PRODUCTS)
    orders_df = synthetic.generate_orders_for(customers_df, products_df, 300, NOON)
    order_ids, customer_ids, product_ids, *_ = zip(*rows(orders_df))
    assert len(set(order_ids)) == len(order_ids) == 300
    assert set(customer_ids) == {1, 2, 3, 4, 5, 2**40}
    assert set(product_ids) == {101, 102, 103, 104}


def test_reregistering_syncs_added_and_removed_partitions(spark, fact_lake, database):
    def register_and_count_rows_by_day():
        table_names = catalog.register(
            fact_lake, database, catalog.all_table_specs(fact_lake)
        )
        counts = rows(catalog.row_counts(spark, database, table_names))
        return {
            year and date(year, month, day): count
            for _, year, month, day, count in counts
        }

    unchanged_counts = {
        None: 1,
        date(2024, 1, 1): 2,
        date(2024, 1, 2): 4,
        date(2024, 2, 29): 1,
    }
    assert register_and_count_rows_by_day() == unchanged_counts | {
        date(2023, 12, 31): 1
    }
    fact_lake.fact.replace(
        current_orders(make_dataframe(spark, schemas.ORDER, shop.HISTORY))
    )
    assert register_and_count_rows_by_day() == unchanged_counts | {date(2024, 3, 1): 3}


def test_registered_exports_can_be_loaded_by_table_name(
    spark, raw_lake, database, tmp_path
):
    catalog.register(raw_lake, database, catalog.raw_table_specs(raw_lake))
    other_lake = Lake(spark, str(tmp_path / "other"))
    table_refs = (
        f"table:{database}.raw_{name}" for name in ("orders", "customers", "products")
    )
    load_batch(other_lake, RawInputs(*table_refs, other_lake.raw.increments))
    shop.assert_fact_matches_orders(other_lake.fact.read(), shop.EXPORT)

    Path(other_lake.raw.orders).mkdir(parents=True)
    with pytest.raises(ValueError, match="already exists"):
        catalog.register(other_lake, database, catalog.raw_table_specs(other_lake))
