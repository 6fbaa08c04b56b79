"""Tests for casting, validating and deduplicating orders."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake import schemas
from orderlake.operators import cleaning
from orderlake.operators.conform import conform, cast_orders
from orderlake.operators.validate import (
    DEFAULT_POLICY,
    REFERENCE_POLICY,
    STRICT_POLICY,
    failing,
)
from orderlake.operators.versions import deduplicate_by_key
from tests import shop
from tests.compare import row_multiset, make_dataframe, plan_of, rows
from tests.shop import Order

orders_with_many_ties = st.builds(
    Order,
    st.sampled_from([None, "", "a", "b"]),
    st.sampled_from([None, 1, 1, 2]),
    st.sampled_from([1, 2]),
    st.sampled_from(
        ["", "soon", "later", "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"]
    ),
    st.sampled_from([None, 0, 1, 2, 2]),
    st.sampled_from([None, -1.0, 2.5]),
    st.sampled_from([None, "", "\uff5e", "\U0001f4e6"]),
)


@pytest.fixture(scope="module")
def export(spark):
    return make_dataframe(spark, schemas.ORDER, shop.EXPORT)


def test_classify_orders_assigns_expected_reject_reasons(export, at_any_size):
    classified_df = cleaning.classify_orders(export).select(
        *Order._fields, "reject_reason"
    )
    assert row_multiset(classified_df) == row_multiset(
        (*order, reason) for order, reason in shop.EXPORT_WITH_REJECT_REASONS
    )


@pytest.mark.parametrize(
    ("policy", "counts"),
    [
        (DEFAULT_POLICY, (20, 9, 11)),
        (REFERENCE_POLICY, (20, 9, 10)),
        (STRICT_POLICY, (20, 7, 13)),
    ],
)
def test_outcome_counts_depend_on_policy(export, policy, counts):
    assert rows(cleaning.outcome_counts(cleaning.classify_orders(export, policy))) == [
        counts
    ]


def test_policy_can_be_extended_with_custom_rules(export):
    rejected_df = failing(
        export, DEFAULT_POLICY.extended("priced", price="unit_price > 0")
    )
    assert rows(rejected_df.filter("order_id = '13'").select("reject_reason")) == [
        ("price",)
    ]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    orders=st.lists(orders_with_many_ties, min_size=10, max_size=40),
    hot_ids=st.sets(st.sampled_from([None, "", "a"])),
)
def test_deduplication_keeps_latest_version_regardless_of_hot_keys(
    spark, orders, hot_ids
):
    orders_df = make_dataframe(spark, schemas.ORDER, orders * 2, partitions=4)
    shop.assert_fact_matches_orders(cleaning.current_orders(orders_df), orders)

    classified_rows = rows(
        cleaning.classify_orders(orders_df, hot_ids=hot_ids).select(
            "outcome", *Order._fields
        )
    )
    valid_orders = [
        order for outcome, *order in classified_rows if outcome == cleaning.KEPT
    ]
    assert row_multiset(valid_orders) == row_multiset(shop.get_latest_versions(orders))
    assert row_multiset(order for _, *order in classified_rows) == row_multiset(
        orders * 2
    )


def test_materialized_outcomes_are_unchanged_when_all_keys_are_hot(export):
    valid_df, rejected_df, counts = cleaning.materialize_outcomes(
        export, DEFAULT_POLICY, {o[0] for o in shop.EXPORT}
    )
    classified_df = valid_df.union(rejected_df).select(*Order._fields, "reject_reason")
    assert row_multiset(classified_df) == row_multiset(
        (*order, reason) for order, reason in shop.EXPORT_WITH_REJECT_REASONS
    )
    shop.assert_fact_matches_orders(valid_df, shop.EXPORT)
    assert counts == {"total_raw": 20, "total_valid": 9, "total_invalid": 11}


def test_derived_time_columns_are_null_for_unparseable_timestamp(export):
    fact_df = cleaning.current_orders(export).filter("order_id IN ('1', '12')")
    assert row_multiset(fact_df.drop(*Order._fields)) == row_multiset(
        [
            (
                datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC),
                date(2023, 12, 31),
                20,
                2023,
                12,
                31,
            ),
            (None, None, 40, None, None, None),
        ]
    )


def test_cast_orders_conforms_mismatched_schema(spark):
    schema = (
        "note string, order_id int, customer_id string, order_ts timestamp, qty double"
    )
    timestamp = datetime(2024, 1, 2, 10, tzinfo=UTC)
    input_rows = [
        ("", 70, " 1", timestamp, 2.0, 1.5),
        ("", 71, "x", None, 2.5, math.inf),
    ]
    assert row_multiset(
        cast_orders(make_dataframe(spark, f"{schema}, unit_price float", input_rows))
    ) == row_multiset(
        [("70", 1, None, "2024-01-02T10:00:00Z", 2, 1.5, None), ("71", *[None] * 6)]
    )


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    naive_ts = datetime(2024, 1, 2, 10)
    input_df = make_dataframe(
        spark, "order_ts timestamp_ntz, landed_at timestamp_ntz", [(naive_ts, naive_ts)]
    )
    conformed_df = conform(input_df, schemas.LANDED_INCREMENT).select(
        "order_ts", "landed_at"
    )
    assert rows(conformed_df) == [
        ("2024-01-02T10:00:00Z", naive_ts.replace(tzinfo=UTC))
    ]


def test_dimension_deduplication_keeps_one_intact_row_per_key(spark):
    products = [
        (1, "b", 1.0),
        (1, "a", 9.0),
        (1, None, 99.0),
        (None, "a", None),
        (None, "a", 1.0),
    ]
    dimension_df = deduplicate_by_key(
        make_dataframe(spark, schemas.PRODUCT, products), "product_id"
    )
    assert row_multiset(dimension_df) == row_multiset([(1, "b", 1.0), (None, "a", 1.0)])


def test_deduplication_uses_partial_aggregation_before_single_shuffle(export):
    _, map_side_plan = plan_of(cleaning.current_orders(export)).split("Exchange")
    assert "partial_max" in map_side_plan
