"""Columns that an export has beyond the declared ones.

Between reading and writing they travel in one struct, so no name of theirs can clash with a
column that a job works with. Tables store them flat again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas

EXTRAS_COLUMN = "_extra"
EMPTY_EXTRAS_SCHEMA = StructType()


def quoted(identifier: str) -> str:
    """A name of any spelling, ready for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def get_undeclared_columns(rows: DataFrame, schema: StructType) -> StructType:
    """The columns of a parsed export that `schema` lacks."""
    known = {*schema.names, *schemas.MALFORMED_RECORD.names}
    return StructType(
        [field for field in rows.schema.toNullable() if field.name not in known]
    )


def pack_extras(rows: DataFrame, extras: StructType) -> DataFrame:
    """Move the `extras`, if any, into the struct `EXTRA`. Those that the rows lack are null."""
    if not extras.fields:
        return rows
    values = {name: F.col(quoted(name)) for name in rows.columns}
    fields = [
        values.get(field.name, F.lit(None)).try_cast(field.dataType).alias(field.name)
        for field in extras
    ]
    others = [value for name, value in values.items() if name not in extras.names]
    return rows.select(*others, F.struct(fields).alias(EXTRAS_COLUMN))


def get_extras_schema(rows: DataFrame) -> StructType:
    """The fields that `pack_extras` has packed."""
    return (
        rows.schema[EXTRAS_COLUMN].dataType.toNullable()
        if EXTRAS_COLUMN in rows.columns
        else EMPTY_EXTRAS_SCHEMA
    )


def unpack_extras(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named columns, followed by the packed ones."""
    return rows.select(
        *names, *([f"{EXTRAS_COLUMN}.*"] if EXTRAS_COLUMN in rows.columns else [])
    )


def get_passthrough_columns(rows: DataFrame) -> list[str]:
    """Those columns of the rows that go along with an order: its extras and its evidence."""
    return [
        name
        for name in (EXTRAS_COLUMN, *schemas.MALFORMED_RECORD.names)
        if name in rows.columns
    ]


def get_extras_sort_keys(rows: DataFrame) -> list[Column]:
    """Sort keys for the packed columns in turn. Maps and variants compare as text."""
    keys = []
    for field in get_extras_schema(rows):
        value = F.col(EXTRAS_COLUMN)[field.name]
        kind = field.dataType.simpleString()
        keys.append(
            value.cast("string") if "map<" in kind or "variant" in kind else value
        )
    return keys
