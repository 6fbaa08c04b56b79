"""A compact order schema for shuffles and intermediate tables.

A parseable `order_ts` has exactly one string representation, so its epoch seconds encode both the
string and the timestamp. The raw string is retained only when it cannot be parsed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import line_revenue
from orderlake.functions.times import format_timestamp, utc_date
from orderlake.operators.extras import quoted
from orderlake.operators.versions import SortKeys
from orderlake.sources.tables import PartitionedTable

SECOND_COLUMN = "_second"
# Shuffle data is compressed in row order. Placing these columns last lets the near-constant
# columns form one long repeated byte sequence.
_TRAILING_COLUMNS = (
    "order_ts",
    "status",
    "order_id",
    "qty",
    "product_id",
    "unit_price",
    "customer_id",
    SECOND_COLUMN,
)


def to_slim_orders(orders: DataFrame) -> DataFrame:
    """Drop the values that `from_slim_orders` can derive. Requires `order_ts_parsed`."""
    parsed_ts = F.col("order_ts_parsed")
    unparseable_ts = F.when(parsed_ts.isNull(), F.col("order_ts"))
    encoded = orders.withColumns(
        {"order_ts": unparseable_ts, SECOND_COLUMN: F.unix_seconds(parsed_ts)}
    )
    leading_cols = encoded.drop(
        "order_ts_parsed", "order_date", "revenue", *_TRAILING_COLUMNS
    ).columns
    return encoded.select(*map(quoted, leading_cols), *_TRAILING_COLUMNS)


def from_slim_orders(slim_orders: DataFrame) -> DataFrame:
    """Restore `order_ts`, `order_ts_parsed`, `order_date` and `revenue` on slim orders."""
    parsed_ts = F.timestamp_seconds(SECOND_COLUMN)
    derived_cols = {
        "order_ts": F.coalesce("order_ts", format_timestamp(parsed_ts)),
        "order_ts_parsed": parsed_ts,
        "order_date": utc_date(parsed_ts),
        "revenue": line_revenue(),
    }
    return slim_orders.withColumns(derived_cols).drop(SECOND_COLUMN)


def to_slim_sort_keys(sort_keys: SortKeys) -> SortKeys:
    """Map sort keys for the full order schema to their slim equivalents."""
    return [
        SECOND_COLUMN if isinstance(key, str) and key == "order_ts_parsed" else key
        for key in sort_keys
    ]


def cluster_orders(table: PartitionedTable, orders: DataFrame) -> DataFrame:
    """Cluster cleaned orders for `table` and sort partitions by time for the best compression."""
    clustered = table.clustered(to_slim_orders(orders))
    return from_slim_orders(
        clustered.sortWithinPartitions(*table.partition_by, SECOND_COLUMN)
    )
