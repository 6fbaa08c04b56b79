"""Conform inputs to a declared schema and add derived order columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from orderlake import schemas
from orderlake.functions.numbers import (
    finite_or_null,
    line_revenue,
    parse_decimal,
    parse_integer,
)
from orderlake.functions.times import (
    date_parts,
    format_timestamp,
    from_utc_ntz,
    parse_timestamp,
    utc_date,
)

RAW, INCREMENTAL = "raw", "incremental"


def cast_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Cast columns to their declared types. Missing columns and uncastable values become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast(field.name, source_types.get(field.name), field.dataType)
        for field in fields
        if source_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast(name: str, source_type: DataType | None, target_type: DataType) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    column = F.col(name)
    match source_type, target_type:
        case StringType(), IntegralType():
            return parse_integer(name, target_type.simpleString())
        case StringType(), DoubleType():
            return parse_decimal(name)
        case FractionalType(), IntegralType():
            return F.when(column % 1 == 0, column.try_cast(target_type))
        case TimestampType(), StringType():
            return format_timestamp(column)
        case TimestampNTZType(), StringType():
            return format_timestamp(from_utc_ntz(column))
        case TimestampNTZType(), TimestampType():
            return from_utc_ntz(column)
        case _:
            return column.try_cast(target_type)


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and select the columns of `schema` in order, followed by the columns in `keep`."""
    typed_df = cast_columns(df, schema)
    column_names = [*schema.names, *keep]
    return typed_df if df.columns == column_names else typed_df.select(column_names)


def cast_orders(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform to the order schema, nulling any non-int32 `qty` or non-finite `unit_price`."""
    orders = conform(df, schemas.ORDER, keep)
    if ("unit_price", "string") in df.dtypes:
        return orders
    return orders.withColumn("unit_price", finite_or_null(F.col("unit_price")))


def tag_source(df: DataFrame, source_name: str) -> DataFrame:
    """Add a `source` column identifying which input the rows came from."""
    return df.withColumn("source", F.lit(source_name))


def select_common_columns(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the columns common to both DataFrames, in the column order of `left`."""
    common_columns = [name for name in left.columns if name in right.columns]
    return left.select(common_columns), right.select(common_columns)


def union_orders(base_orders: DataFrame, incremental_orders: DataFrame) -> DataFrame:
    """Union base and incremental orders, cast to the order schema and tagged with `source`."""
    return tag_source(cast_orders(base_orders), RAW).unionByName(
        tag_source(cast_orders(incremental_orders), INCREMENTAL)
    )


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add `order_ts_parsed`, which is null where `order_ts` cannot be parsed."""
    return orders.withColumn("order_ts_parsed", parse_timestamp(F.col("order_ts")))


def add_fact_columns(orders: DataFrame) -> DataFrame:
    """Add the date, revenue and partition columns to orders that have `order_ts_parsed`.

    These are cheap to compute but increase row size, so callers add them after shuffling.
    """
    enriched = orders.withColumns(
        {"order_date": utc_date(F.col("order_ts_parsed")), "revenue": line_revenue()}
    )
    return enriched.withColumns(date_parts(F.col("order_date")))
