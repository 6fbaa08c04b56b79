"""Synthetic shop data and a pure Python reference implementation of the cleaning rules."""

import json
import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from tests.compare import row_multiset


class Order(NamedTuple):
    order_id: str | None
    customer_id: int | None = 1
    product_id: int | None = 101
    order_ts: str | None = "2024-01-02T10:00:00Z"
    qty: int | None = 1
    unit_price: float | None = 10.0
    status: str | None = "PENDING"


# Each exported row with its expected batch load reject reason, or None if it is accepted.
EXPORT_WITH_REJECT_REASONS = [
    (Order("1", 1, 101, "2023-12-31T23:59:59Z", 2, 10.0, "COMPLETED"), None),
    (Order("2", 2, 102, "2024-01-01T00:00:00Z", 1, 25.5, "CANCELLED"), None),
    (Order("3", 1, 102, "2024-01-01T08:00:00Z", 1, 25.5), "duplicate"),
    (Order("3", 1, 102, "2024-01-02T08:00:00Z", 3, 25.5, "COMPLETED"), None),
    (Order("4", 3, 101, "2024-01-02T09:00:00Z"), None),
    (Order("4", 3, 101, "2024-01-03T09:00:00Z", 0, 10.0, "CANCELLED"), "qty"),
    (Order("5", None), "customer_id"),
    (Order("6", 2, None), "product_id"),
    (Order("7", 2, 101, None), "order_ts"),
    (Order("8", 2, 101, ""), "order_ts"),
    (Order("9", 2, qty=-1), "qty"),
    (Order("10", 2, qty=None), "qty"),
    (Order("11", None, qty=None), "customer_id,qty"),
    (Order("12", 2, 103, "2024-01-02 12:00:00", 1, 40.0, "COMPLETED"), None),
    (Order("13", 4, 104, "2024-02-29T12:00:00Z", 2, None, "COMPLETED"), None),
    (Order("14", 99, 103, "2024-01-02T13:00:00Z", 2, 40.0, "COMPLETED"), None),
    (Order("15", 3, 101, "2024-01-02T14:00:00Z", 1), "duplicate"),
    (Order("15", 3, 101, "2024-01-02T14:00:00Z", 4), None),
    (Order(None, 1, 101, "2024-01-01T15:00:00Z", 1), "duplicate"),
    (Order(None, 2, 101, "2024-01-01T16:00:00Z", 5), None),
]
EXPORT = [order for order, _ in EXPORT_WITH_REJECT_REASONS]

FIRST_FILE = "orders_20240301_100500.json"
SECOND_FILE = "orders_20240301_110500.json"
# A new order, an update that empties the 2023-12-31 partition, and a stale version.
FIRST_INCREMENT = [
    Order("INC-0", 1, 101, "2024-03-01T10:00:00Z"),
    Order("1", 1, 101, "2024-03-01T10:00:00Z", 3, 10.0, "COMPLETED"),
    Order("3", 1, 102, "2023-12-30T10:00:00Z", 9, 25.5),
]
# A reused id, an invalid update and a new order.
SECOND_INCREMENT = [
    Order("INC-0", 2, 103, "2024-03-01T11:00:00Z", 2, 40.0, "COMPLETED"),
    Order("2", 2, 102, "2024-03-01T11:00:00Z", 0, 25.5, "CANCELLED"),
    Order("INC-1", 3, 102, "2024-03-01T11:00:00Z", 2, 25.5),
]
HISTORY = EXPORT + FIRST_INCREMENT + SECOND_INCREMENT

CUSTOMERS = [
    (1, 'Ames, "Al"', "al@shop.example", "Fresno", "CA", "2023-01-05T00:00:00Z"),
    (1, 'Ames, "Al"', "a@shop.example", "Salem", "OR", "2023-06-05T00:00:00Z"),
    (2, " Bo ", "", "Albany", "NY", "2023-02-01"),
    (3, "Céline", None, None, None, "0000-00-00"),
    (4, "Dee", "n/a", "Waco", "TX", None),
    (5, "Eli", "eli@shop.example", "Kent", "WA", None),
]
PRODUCTS = [
    (101, "toys", 10.0),
    (101, "toys", 12.0),
    (102, "books", 25.5),
    (103, None, 40.0),
    (104, "toys", None),
]


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def is_valid(order: Order) -> bool:
    has_ids = None not in (order.customer_id, order.product_id)
    return has_ids and bool(order.order_ts) and (order.qty or 0) > 0


def get_latest_versions(orders: Iterable[Order]) -> list[Order]:
    """Return the latest valid version of each order, as expected in the fact table."""

    def version_sort_key(order: Order) -> list[tuple]:
        values = (
            parse_timestamp(order.order_ts),
            *order[1:3],
            *order[4:],
            order.order_ts,
        )
        return [(value is not None, value) for value in values]

    oldest_first = sorted(filter(is_valid, orders), key=version_sort_key)
    return list({order.order_id: order for order in oldest_first}.values())


def assert_fact_matches_orders(fact_df: DataFrame, orders: Iterable[Order]) -> None:
    assert row_multiset(fact_df.select(*Order._fields)) == row_multiset(
        get_latest_versions(orders)
    )


def write_jsonl(directory: str, filename: str, records: Iterable[Order | str]) -> str:
    """Write orders or raw lines to a JSON Lines file and return its path."""
    lines = [
        record if isinstance(record, str) else json.dumps(record._asdict())
        for record in records
    ]
    path = Path(directory, filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def write_both_increments(directory: str) -> None:
    write_jsonl(directory, FIRST_FILE, FIRST_INCREMENT)
    write_jsonl(directory, SECOND_FILE, SECOND_INCREMENT)
