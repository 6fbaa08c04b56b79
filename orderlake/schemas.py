"""Explicit schemas for every input and table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIMESTAMP = DateType(), TimestampType()


def _build_schema(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from `base`, overriding the types of existing columns and appending new ones."""
    base_types = {field.name: field.dataType for field in base or []}
    return StructType(
        [StructField(name, dtype) for name, dtype in {**base_types, **types}.items()]
    )


ORDER = _build_schema(
    order_id=_TEXT,
    customer_id=_LONG,
    product_id=_LONG,
    order_ts=_TEXT,
    qty=_INT,
    unit_price=_DOUBLE,
    status=_TEXT,
)
CUSTOMER = _build_schema(
    customer_id=_LONG,
    name=_TEXT,
    email=_TEXT,
    city=_TEXT,
    state=_TEXT,
    created_at=_TEXT,
)
PRODUCT = _build_schema(product_id=_LONG, category=_TEXT, price=_DOUBLE)

# Input schemas use permissive types to accept whatever upstream sources send.
RAW_ORDER = _build_schema(ORDER, qty=_TEXT, unit_price=_TEXT)
INCREMENT = _build_schema(ORDER, qty=_LONG)
LANDED_INCREMENT = _build_schema(INCREMENT, landed_at=_TIMESTAMP)
LINE = _build_schema(file_name=_TEXT, line_text=_TEXT)
NUMBERED_LINE = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)

# Outputs of a cleaning run.
FACT = _build_schema(
    ORDER,
    order_ts_parsed=_TIMESTAMP,
    order_date=_DATE,
    revenue=_DOUBLE,
    year=_INT,
    month=_INT,
    day=_INT,
)
REJECT = _build_schema(FACT, reject_reason=_TEXT)
# A malformed line parses to all nulls, so these columns preserve its source file and raw text.
MALFORMED_RECORD = _build_schema(malformed_file=_TEXT, malformed_text=_TEXT)
QUARANTINED_ORDER = StructType([*REJECT, *MALFORMED_RECORD])
STAGED_ORDER = _build_schema(FACT, staged_as=_TEXT)
QUALITY_REPORT = _build_schema(
    total_raw=_LONG, total_valid=_LONG, total_invalid=_LONG, run_ts=_TIMESTAMP
)

# Tables derived from the ones above.
COMPACT_INCREMENT = _build_schema(
    ORDER,
    file_name=_TEXT,
    delivery=_TEXT,
    file_version=_LONG,
    malformed=BooleanType(),
    malformed_text=_TEXT,
    landing_date=_DATE,
)
COMPACT_REJECT = _build_schema(
    ORDER, reject_reason=_TEXT, stored_copies=_LONG, run_count=_INT, true_copies=_LONG
)
WIDE_ORDER = _build_schema(
    order_id=_TEXT,
    customer_id=_LONG,
    product_id=_LONG,
    order_date=_DATE,
    qty=_INT,
    unit_price=_DOUBLE,
    status=_TEXT,
    revenue=_DOUBLE,
    customer_name=_TEXT,
    city=_TEXT,
    state=_TEXT,
    category=_TEXT,
    list_price=_DOUBLE,
    known_customer=BooleanType(),
    known_product=BooleanType(),
)
BUYER_SKETCH = _build_schema(order_date=_DATE, order_count=_LONG, buyers=BinaryType())
DAILY_TOTAL = _build_schema(order_date=_DATE, order_count=_LONG, daily_revenue=_DOUBLE)
CUSTOMER_TOTAL = _build_schema(
    customer_id=_LONG,
    order_count=_LONG,
    lifetime_value=_DOUBLE,
    last_order_ts=_TIMESTAMP,
)
CUSTOMER_DAY = StructType([StructField("order_date", _DATE), *CUSTOMER_TOTAL[1:]])
CUSTOMER_DAYS = _build_schema(days=ArrayType(CUSTOMER_DAY))
ORDER_DAY = _build_schema(order_id=_TEXT, order_date=_DATE, batch_no=_INT)

# Outputs of the streaming queries that consume the increments.
ACCEPTED_LINE = _build_schema(ORDER, file_name=_TEXT, line_no=_LONG)
REJECTED_LINE = _build_schema(NUMBERED_LINE, reject_reason=_TEXT)
HOURLY_INTAKE = _build_schema(
    hour_start=_TIMESTAMP, row_count=_LONG, units=_LONG, revenue=_DOUBLE
)
STATE_INTAKE = _build_schema(state=_TEXT, row_count=_LONG, rev=_DOUBLE)
PENDING_ORDER = _build_schema(
    order_id=_TEXT,
    customer_id=_LONG,
    pending_since=_TIMESTAMP,
    revenue=_DOUBLE,
    overdue=BooleanType(),
)
