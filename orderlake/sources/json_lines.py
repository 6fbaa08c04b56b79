"""Parse orders from JSON Lines and extract the observed field names and types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.sources.lines import (
    add_non_inlined_column,
    parse_order_fields,
    drop_blank_lines,
)

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error')"""
_END_SENTINEL = "orderlake:end-of-line"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

_TEXT_FIELDS = ("order_id", "order_ts", "status")
# Matches Spark's output when it reads an object, array, decimal, overflowing number or -0 as a
# string. This formatting may differ from the source text.
_REFORMATTED_VALUE_PATTERN = r'^(?:[\[{"]|-?\d++\.\d|0\z)'

# Split a valid object into alternating raw keys and values. Commas and colons outside strings and
# brackets are replaced with a delimiter, a control character that never occurs in valid JSON.
_RAW_TOKENS_SQL = rf"""
    aggregate(
        regexp_extract_all(
            regexp_extract(line_text, r'(?s)\{{(.*)\}}'),
            r'"{_STRING_BODY_PATTERN}"|[^"\[\]{{}},:]++|.',
            0),
        named_struct('depth', 0, 'text', ''),
        (so_far, token) -> named_struct(
            'depth', so_far.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
            'text', so_far.text || if(so_far.depth = 0 AND token IN (',', ':'), chr(1), token)),
        whole -> split(whole.text, chr(1)))"""

# Infer the JSON type of a value read as a string. JSON strings must already be prefixed with "s".
_JSON_TYPE_SQL = r"""
    CASE
        WHEN _value IS NULL THEN 'null'
        WHEN startswith(_value, 's') THEN 'string'
        WHEN startswith(_value, '{') THEN 'object'
        WHEN startswith(_value, '[') THEN 'array'
        WHEN _value IN ('true', 'false') THEN 'boolean'
        WHEN _value RLIKE r'^-?\d++\z' THEN 'integer'
        ELSE 'decimal'
    END"""


def parse_json_orders(
    lines: DataFrame, schema: StructType = schemas.ORDER
) -> DataFrame:
    """Parse `line_text`, adding the order columns cast to `schema` and a `malformed` flag.

    Blank lines are dropped. A line that is not exactly one JSON object is malformed and its order
    columns are null. Values are read as strings before casting, so quoted numbers are accepted,
    numeric ids keep their digits, and an invalid number nulls only that field. Unknown fields are
    ignored, and the last value is used for duplicate keys.
    """
    fields_ddl = ", ".join(
        f"`{name}` string" for name in [*schemas.ORDER.names, _END_SENTINEL]
    )
    parsed = _parse_json_object(
        drop_blank_lines(lines), "line_text", f"struct<{fields_ddl}>"
    )
    fields = {name: f"_object.{name}" for name in schemas.ORDER.names}
    fields |= {name: _raw_field_sql(name) for name in _TEXT_FIELDS}
    return parse_order_fields(
        parsed, lines.columns, fields, "_object IS NOT NULL", schema
    )


def explode_top_level_fields(lines: DataFrame) -> DataFrame:
    """Explode each valid JSON object line into one row per `field_name`, with its `json_type`."""
    # Prefix all strings, including keys, so "1" and 1 remain distinct when read as strings.
    prefixed_sql = (
        f"""regexp_replace(line_text, r'"({_STRING_BODY_PATTERN}"?)', '"s$1')"""
    )
    exploded = _parse_json_object(lines, prefixed_sql, "map<string, string>").select(
        *lines.columns,
        F.reverse(F.map_keys("_object")).alias("_names_backwards"),
        F.posexplode("_object").alias("_place", "_name", "_value"),
    )
    is_last_occurrence = (
        "size(_names_backwards) - array_position(_names_backwards, _name) = _place"
    )
    return exploded.filter(is_last_occurrence).selectExpr(
        *lines.columns,
        "substring(_name, 2) AS field_name",
        f"{_JSON_TYPE_SQL} AS json_type",
    )


def _parse_json_object(lines: DataFrame, json_sql: str, object_type: str) -> DataFrame:
    """Add `_object`: `json_sql` parsed as `object_type`, or null if not exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the JSON is wrapped
    in an array followed by a sentinel, which is the second element only if nothing lies between.
    The sentinel contains a hash of the line, so the line itself cannot forge it.
    """
    line_hash = "string(xxhash64(line_text))"
    wrapped = f"""'{{"items":[' || {json_sql} || ',{{"{_END_SENTINEL}":"' || {line_hash} || '"}}]}}'"""
    parsed = f"from_json({wrapped}, 'items array<{object_type}>, error string', {_STRICT_JSON_OPTIONS})"
    is_single_object = f"size(_parsed.items) = 2 AND get(_parsed.items, 1)['{_END_SENTINEL}'] = {line_hash}"
    valid_object = F.expr(
        f"if(_parsed.error IS NULL AND {is_single_object}, get(_parsed.items, 0), NULL)"
    )
    return (
        add_non_inlined_column(lines, "_parsed", parsed)
        .withColumn("_object", valid_object)
        .drop("_parsed")
    )


def _raw_field_sql(name: str) -> str:
    """Build SQL for a field's source text, re-parsing only values Spark may have reformatted."""
    position_from_end = (
        f"int(array_position(reverse(json_object_keys(line_text)), '{name}'))"
    )
    raw_token = f"element_at({_RAW_TOKENS_SQL}, 1 - 2 * {position_from_end})"
    non_string_token = (
        rf"""regexp_substr(btrim({raw_token}, ' \t\r\n'), r'(?s)^[^"].*')"""
    )
    value = f"_object.{name}"
    return f"if({value} RLIKE r'{_REFORMATTED_VALUE_PATTERN}', coalesce({non_string_token}, {value}), {value})"
