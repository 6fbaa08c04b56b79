"""Generators for dirty test datasets. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from orderlake import schemas
from orderlake.dataset import TABLES
from tests.compare import make_arrow_table

DAYS = [
    "2023-12-24",
    "2023-12-31",
    "2024-01-11",
    "2024-02-29",
    "2024-03-25",
    "2024-04-05",
]
DIRTY_IDS = [None, "", "7 ", "007", "é", "e\u0301"]
DIRTY_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "soon",
        "2024-02-30T10:00:00Z",
        "2024-01-11T24:00:00Z",
        "2024-01-11",
    ),
    *("2024-01-11 10:00:00", "2024-01-11T23:30:00.25-05:00", " 2024-01-11T10:00:00Z"),
]
DIRTY_QUANTITIES = [
    None,
    "",
    "0",
    "-2",
    "two",
    "2.5",
    "4294967297",
    " 3 ",
    "+3",
    "03",
    "2\t",
]
DIRTY_PRICES = [
    None,
    "",
    "n/a",
    "9,50",
    "0",
    "-4.25",
    " 8.5 ",
    "1.5e1",
    "NaN",
    "1e999",
    "2d",
]
STATUSES = ["COMPLETED", "PENDING", "CANCELLED"]
DIRTY_STATUSES = [
    None,
    "",
    "pending ",
    "Cancelled",
    'a, "b"',
    "two\nlines",
    "\U0001f4e6",
    "\uff5e",
]
EMAILS = [
    None,
    "n/a",
    "",
    " A@x.example",
    *(f"{letter}@x.example" for letter in "abcdefghijÉé"),
]
FIRST_LANDING_TIME = datetime(2024, 4, 8, 12, tzinfo=UTC)


def write_dataset(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables of a dataset and return its path. Tables not given in `rows` are empty."""
    for name, schema in TABLES.items():
        table = make_arrow_table(schema, rows.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate dirty data with hot order, customer and product keys and a highly duplicated row."""
    rng = random.Random(seed)
    orders = [_generate_export_row(rng) for _ in range(600)]
    orders += [("hot", 1, 1, "2024-04-05T23:00:00Z", "2", "5.5", "PENDING")] * 150
    rng.shuffle(orders)
    increments = [_generate_increment(rng) for _ in range(200)]
    increments += rng.choices(increments, k=40)
    return {
        "raw_orders": [*orders, (None,) * 7],
        "order_increments": increments,
        "raw_customers": [*(_generate_customer(rng) for _ in range(45)), (None,) * 6]
        * 2,
        "raw_products": [*(_generate_product(rng) for _ in range(40)), (None,) * 3] * 2,
        "order_csv_lines": _add_line_numbers(
            ("export.csv", line) for line in _to_csv_lines(orders)
        ),
        "order_json_lines": _add_line_numbers(
            _to_json_line(rng, record) for record in increments
        ),
        "quality_reports": [_generate_quality_report(rng) for _ in range(40)],
    }


def _maybe_dirty(rng: random.Random, clean_value: object, dirty_values: list) -> object:
    return rng.choice(dirty_values) if rng.random() < 0.15 else clean_value


def _maybe_hot_key(rng: random.Random, hot_key: object, other_key: object) -> object:
    return hot_key if rng.random() < 1 / 3 else other_key


def _generate_export_row(rng: random.Random) -> tuple:
    return (
        _maybe_dirty(
            rng, _maybe_hot_key(rng, "hot", str(rng.randrange(300))), DIRTY_IDS
        ),
        _maybe_dirty(rng, _maybe_hot_key(rng, 1, rng.randrange(40)), [None, -5, 2**62]),
        _maybe_dirty(rng, _maybe_hot_key(rng, 1, rng.randrange(30)), [None, 999]),
        _maybe_dirty(
            rng,
            f"{rng.choice(DAYS)}T{rng.choice(['00', '09', '23'])}:00:00Z",
            DIRTY_TIMESTAMPS,
        ),
        _maybe_dirty(rng, str(rng.randint(1, 5)), DIRTY_QUANTITIES),
        _maybe_dirty(rng, str(rng.randrange(40, 80) / 4), DIRTY_PRICES),
        _maybe_dirty(rng, rng.choice(STATUSES), DIRTY_STATUSES),
    )


def _generate_increment(rng: random.Random) -> tuple:
    *ids_and_ts, _, _, status = _generate_export_row(rng)
    qty = _maybe_dirty(rng, rng.randint(1, 5), [None, 0, -1, 2**32 + 1])
    price = _maybe_dirty(
        rng, rng.randrange(40, 80) / 4, [None, 0.0, -3.0, math.nan, math.inf]
    )
    landed_at = FIRST_LANDING_TIME + timedelta(hours=rng.choice([0, 1, 5, 24, 24, 50]))
    return (
        *ids_and_ts,
        qty,
        price,
        status,
        landed_at + timedelta(seconds=rng.choice([0, 0.5])),
    )


def _generate_customer(rng: random.Random) -> tuple:
    return (
        _maybe_dirty(rng, rng.randrange(35), [None, 1]),
        rng.choice([None, "", "Ann", 'O"Neil, Pat', " Zoë"]),
        rng.choice(EMAILS),
        rng.choice([None, "Kent", "kent"]),
        rng.choice([None, "", "CA", "CA", "ca", "NY "]),
        rng.choice(
            [None, "0000-00-00", "2023-05-06", "2023-06-01T00:00:00Z", "2024-02-31"]
        ),
    )


def _generate_product(rng: random.Random) -> tuple:
    return (
        _maybe_dirty(rng, rng.randrange(28), [None, 1]),
        rng.choice([None, "", "toys", "toys", "Toys ", "books"]),
        _maybe_dirty(
            rng, rng.randrange(40, 80) / 4, [None, 0.0, -1.0, math.nan, math.inf]
        ),
    )


def _generate_quality_report(rng: random.Random) -> tuple:
    run_ts = FIRST_LANDING_TIME + timedelta(
        hours=rng.randrange(8), microseconds=rng.randrange(2)
    )
    return rng.choice([0, 10, 12]), rng.choice([5, 9]), rng.choice([1, 3]), run_ts


def _to_csv_lines(orders: list[tuple]) -> list[str]:
    header = ",".join(schemas.ORDER.names)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(orders)
    malformed_lines = [
        "",
        "  ",
        header,
        "1;2;3;4;5;6;7",
        "1,2,3",
        "1,2,3,4,5,6,7,8",
        '1,2,3,4,5,6,a"b',
    ]
    return ["\ufeff" + header, *buffer.getvalue().split("\n"), *malformed_lines]


def _to_json_line(rng: random.Random, increment: tuple) -> tuple[str, str]:
    *values, landed_at = increment
    record = dict(zip(schemas.ORDER.names, values))
    if not math.isfinite(record["unit_price"] or 0):
        record["unit_price"] = "n/a"
    schema_drift = [
        {"order_id": 7},
        {"qty": "2"},
        {"qty": 1.5},
        {"Qty": True},
        {"extra": {"qty": [1]}},
    ]
    line = json.dumps(record | _maybe_dirty(rng, {}, schema_drift))
    file_name = _maybe_dirty(
        rng, f"orders_{landed_at:%Y%m%d_%H%M%S}.json", ["orders_20240231_000000.json"]
    )
    return file_name, _maybe_dirty(
        rng, line, ["", " ", line[:30], line + line, f"[{line}]", "42", "retry"]
    )


def _add_line_numbers(lines) -> list[tuple]:
    return [
        (file_name, line_no, text)
        for line_no, (file_name, text) in enumerate(lines, start=1)
    ]
