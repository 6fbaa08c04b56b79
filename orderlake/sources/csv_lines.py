"""Parse CSV lines into rows.

Spark's CSV reader tolerates stray quotes and missing fields. These expressions parse strictly,
so a malformed line is flagged rather than loaded with misaligned values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources.lines import (
    add_non_inlined_column,
    parse_order_fields,
    drop_blank_lines,
)

HEADER = ",".join(schemas.ORDER.names)
BYTE_ORDER_MARK = "\ufeff"

# A field is either quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_RAW_FIELDS_SQL = rf"""
    CASE
        WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
        WHEN line_text RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
            THEN regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),')
    END"""
_UNQUOTE_FIELD_SQL = """
    CASE
        WHEN {field} IN ({nulls}) THEN NULL
        WHEN startswith({field}, '"')
            THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def parse_csv_orders(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding the typed order columns and a `malformed` flag.

    Blank lines and headers are dropped wherever they occur. A line without exactly seven valid
    fields is malformed and its order columns are null. Empty fields and invalid numbers are null.
    """
    is_header = F.col("line_text").isin(HEADER, BYTE_ORDER_MARK + HEADER)
    records = drop_blank_lines(lines).filter(~is_header)
    fields = {
        name: _UNQUOTE_FIELD_SQL.format(
            field=f"get(_written, {index})", nulls="""'', '""'"""
        )
        for index, name in enumerate(schemas.ORDER.names)
    }
    tokenized = add_non_inlined_column(records, "_written", _RAW_FIELDS_SQL)
    return parse_order_fields(
        tokenized, lines.columns, fields, f"size(_written) = {len(fields)}"
    )


def split_csv_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split `line_text` into a `fields` struct of named strings and add a `malformed` flag.

    An unquoted empty field is null, and a quoted one is an empty string.
    """
    fields = [
        F.expr(
            _UNQUOTE_FIELD_SQL.format(field=f"get(_written, {index})", nulls="''")
        ).alias(name)
        for index, name in enumerate(names)
    ]
    malformed = ~F.array_size("_written").eqNullSafe(len(names))
    tokenized = add_non_inlined_column(lines, "_written", _RAW_FIELDS_SQL)
    return tokenized.withColumns(
        {"fields": F.struct(fields), "malformed": malformed}
    ).drop("_written")
