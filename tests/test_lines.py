"""Tests for parsing CSV and JSON lines. The malformed lines are synthetic."""

import csv
import json
import random

from orderlake import schemas
from orderlake.sources.csv_lines import HEADER, parse_csv_orders
from orderlake.sources.json_lines import parse_json_orders, explode_top_level_fields
from tests.compare import row_multiset, make_dataframe, rows

MALFORMED = {"malformed": True}


def make_lines_df(spark, lines):
    return make_dataframe(spark, "line_text string", [(line,) for line in lines])


def parse_lines(spark, parser, lines):
    """Map each line that produces a row to its parsed fields, omitting null and false values."""
    columns = [*schemas.ORDER.names, "malformed"]
    return {
        line: {
            name: v
            for name, v in zip(columns, values)
            if v is not None and v is not False
        }
        for line, *values in rows(
            parser(make_lines_df(spark, lines)).select("line_text", *columns)
        )
    }


def test_csv_line_requires_exactly_seven_well_formed_fields(spark):
    long_field = 'a, "b" ' * 20_000
    expected = {
        '7 , 1,+2,t,"3",4.5e0,"a, ""b"""': dict(
            zip(schemas.ORDER.names, ["7 ", 1, 2, "t", 3, 4.5, 'a, "b"'])
        ),
        ',"",,"",,,': {},
        "x,1.0,9223372036854775808,,2147483648,NaN,\\": {
            "order_id": "x",
            "status": "\\",
        },
        '"""",,,,,,': {"order_id": '"'},
        ',,,,,,"' + long_field.replace('"', '""') + '"': {"status": long_field},
        "1,2,3,4,5,6": MALFORMED,
        "1,2,3,4,5,6,7,": MALFORMED,
        "1;2;3;4;5;6;7": MALFORMED,
        '1,2,3,4,5,6,"open': MALFORMED,
        '1,2,3,4,5,6,a"b': MALFORMED,
        '1,2,3,4,5,6, "a"': MALFORMED,
        "\t": MALFORMED,
    }
    skipped_lines = ["", "   ", HEADER, "\ufeff" + HEADER]
    assert parse_lines(spark, parse_csv_orders, [*expected, *skipped_lines]) == expected


def test_json_values_are_read_as_strings_before_casting(spark):
    expected = {
        ' {"qty": " 3", "order_id": 70, "unit_price": 1e1}\t': {
            "order_id": "70",
            "qty": 3,
            "unit_price": 10.0,
        },
        '{"qty": 1.0, "customer_id": 1e3, "product_id": true, "unit_price": 1e999}': {},
        '{"status": "", "QTY": 1}': {"status": ""},
        '{"order_ts": "a\\n\\u00e9\\""}': {"order_ts": 'a\né"'},
        '{"qty": 1, "extra": {"qty": 9}, "qty": 2, "status": "a", "status": null}': {
            "qty": 2
        },
        '{"order_id": "1.50", "error": "x", "items": []}': {"order_id": "1.50"},
        '{"order_id": 123456789012345678901234}': {
            "order_id": "123456789012345678901234"
        },
        "{}": {},
    }
    assert parse_lines(spark, parse_json_orders, [*expected, "", "  "]) == expected


def test_non_string_json_values_preserve_raw_text(spark):
    expected = {
        '{"order_id": 1.50, "note": "a,b:{", "status": "x"}': {
            "order_id": "1.50",
            "status": "x",
        },
        '{"order_id": 1, "order_id":\t7E2 , "order_ts": -0}': {
            "order_id": "7E2",
            "order_ts": "-0",
        },
        '{"status": { "a" : [1, "]"] }, "order_ts": null}': {
            "status": '{ "a" : [1, "]"] }'
        },
        '{"status": false, "order_ts": 1e999}': {
            "status": "false",
            "order_ts": "1e999",
        },
    }
    assert parse_lines(spark, parse_json_orders, expected) == expected


def test_json_line_requires_exactly_one_valid_object(spark):
    malformed_lines = [
        *(
            '{"qty": 1',
            '{"status": "cut',
            '{"qty": 1} x',
            '{"qty": 1}{"qty": 2}',
            '{"qty": 1},',
        ),
        *(
            '{"qty": 1}, {"qty": 2}',
            '[{"qty": 1}]',
            '{"qty": 1,}',
            "{'qty': 1}",
            "{qty: 1}",
        ),
        *(
            '{"qty": 01}',
            '{"unit_price": NaN}',
            '{"qty": 1}]}',
            '{"x": [1,], "qty": 1}',
        ),
        *('{"x": [', '{"x": "\\q"}', "null", "42", '"text"', "INFO retrying", "\t"),
    ]
    assert parse_lines(spark, parse_json_orders, malformed_lines) == dict.fromkeys(
        malformed_lines, MALFORMED
    )
    assert explode_top_level_fields(make_lines_df(spark, malformed_lines)).isEmpty()


def test_top_level_field_types_are_inferred_from_json_literals(spark):
    line = (
        '{"a": 1, "a": "1", "B": -0, "b": 1.0, "c": 1e999, "\\u00e9\\"": true, "": null,'
        ' "d": {"inner": 1}, "e": [], "f": "true", "g": "{", "h": 123456789012345678901234}'
    )
    expected_types = {
        "a": "string",
        "B": "integer",
        "b": "decimal",
        "c": "decimal",
        'é"': "boolean",
    }
    expected_types |= {
        "": "null",
        "d": "object",
        "e": "array",
        "f": "string",
        "g": "string",
        "h": "integer",
    }
    assert row_multiset(
        explode_top_level_fields(make_lines_df(spark, [line])).drop("line_text")
    ) == row_multiset(expected_types.items())


class RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def generate_mutations(line, alphabet, num_attempts=5_000):
    """Return distinct variants of a line with up to two characters inserted, deleted or replaced."""
    rng, mutations = random.Random(4), set()
    for _ in range(num_attempts):
        text = line
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


def parse_json_object(line):
    try:
        value = json.loads(line, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_json_type(value):
    if isinstance(value, RawJsonNumber):
        return "integer" if value.lstrip("-").isdigit() else "decimal"
    return {str: "string", bool: "boolean", dict: "object", list: "array"}.get(
        type(value), "null"
    )


def test_fuzzed_json_matches_stdlib_parser(spark):
    seed_line = (
        r'{"order_id":1.50,"x":{"a":[1,"}"]},"status":"a\"b","y":null,"qty":2,"z":true}'
    )
    lines = generate_mutations(seed_line, '{}[]",:\\ \t.-e0')
    expected_objects = {line: parse_json_object(line) for line in lines}

    orders_df = parse_json_orders(make_lines_df(spark, lines))
    assert row_multiset(
        orders_df.select("line_text", "malformed", "order_id", "status")
    ) == row_multiset(
        (line, fields is None, *map((fields or {}).get, ["order_id", "status"]))
        for line, fields in expected_objects.items()
    )
    assert row_multiset(
        explode_top_level_fields(make_lines_df(spark, lines))
    ) == row_multiset(
        (line, name, get_json_type(value))
        for line, fields in expected_objects.items()
        for name, value in (fields or {}).items()
    )


def test_fuzzed_csv_is_flagged_malformed_or_matches_stdlib_parser(spark):
    lines = generate_mutations('"a,""b",1,2,"",3,4.5,done', '",; \\')
    orders_df = parse_csv_orders(make_lines_df(spark, lines)).filter("NOT malformed")
    well_formed_rows = rows(
        orders_df.select("line_text", "order_id", "order_ts", "status")
    )
    assert 100 < len(well_formed_rows) < len(lines)
    for line, *values in well_formed_rows:
        order_id, _, _, order_ts, _, _, status = next(csv.reader([line], strict=True))
        assert values == [order_id or None, order_ts or None, status or None]
