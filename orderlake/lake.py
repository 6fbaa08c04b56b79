"""Data lake layout: table definitions and their paths under a root directory."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators.slim import cluster_orders
from orderlake.sources.bucketed import BucketedTable
from orderlake.sources.order_index import OrderIndex
from orderlake.sources.tables import (
    DAY_PARTITION_COLUMNS,
    DailyTable,
    PartitionedTable,
    RunLog,
    SnapshotTable,
    Table,
)


@dataclass(frozen=True)
class RawInputs:
    """Locations of the raw inputs. See `sources.raw` for the supported formats.

    `multiline` allows line breaks in quoted fields of the CSV exports. With
    `keep_extra_columns`, loads preserve export columns that are not in the declared schema.
    """

    orders: str
    customers: str
    products: str
    increments: str
    multiline: bool = False
    keep_extra_columns: bool = False


class Lake:
    """The tables under `root`, which may be any path that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root:
            raise ValueError("A lake needs a root folder.")
        self.spark = spark
        self.root = root.rstrip("/")
        path = self.path

        self.raw = RawInputs(
            orders=path("raw/orders"),
            customers=path("raw/customers"),
            products=path("raw/products"),
            increments=path("raw/orders_incremental"),
        )
        self.compact_increments = PartitionedTable(
            spark,
            path("raw/orders_compact.parquet"),
            schemas.COMPACT_INCREMENT,
            ("landing_date",),
        )

        self.staged_upsert = PartitionedTable(
            spark,
            path("staging/upsert"),
            schemas.STAGED_ORDER,
            ("staged_as", *DAY_PARTITION_COLUMNS),
        )
        self.staged_backfill = DailyTable(spark, path("staging/backfill"), schemas.FACT)
        self.staged_compaction = replace(
            self.compact_increments, path=path("staging/compaction")
        )
        self.accepted_lines = RunLog(
            spark, path("staging/accepted"), schemas.ACCEPTED_LINE
        )
        self.first_deliveries = RunLog(
            spark, path("staging/first_deliveries"), schemas.INCREMENT
        )

        self.fact = DailyTable(spark, path("curated/orders"), schemas.FACT)
        self.order_index = OrderIndex(self.fact, path("curated/order_index"))
        self.dim_customers = Table(
            spark, path("curated/dim_customers"), schemas.CUSTOMER
        )
        self.dim_products = Table(spark, path("curated/dim_products"), schemas.PRODUCT)
        self.wide_orders = Table(spark, path("curated/wide_orders"), schemas.WIDE_ORDER)
        self.buyer_sketches = Table(
            spark, path("curated/buyer_sketches"), schemas.BUYER_SKETCH
        )

        self.quarantine = RunLog(
            spark, path("quarantine/orders"), schemas.QUARANTINED_ORDER
        )
        self.malformed_customers = RunLog(
            spark, path("quarantine/customers"), schemas.MALFORMED_RECORD
        )
        self.malformed_products = RunLog(
            spark, path("quarantine/products"), schemas.MALFORMED_RECORD
        )
        self.rejected_lines = RunLog(
            spark, path("quarantine/lines"), schemas.REJECTED_LINE
        )
        self.compact_quarantine = SnapshotTable(
            spark, path("quarantine/orders_compact"), schemas.COMPACT_REJECT
        )
        self.quality_reports = RunLog(
            spark, path("quality_reports"), schemas.QUALITY_REPORT, "json"
        )

        self.daily_totals = SnapshotTable(
            spark, path("live/daily"), schemas.DAILY_TOTAL
        )
        self.customer_totals = BucketedTable(
            spark,
            path("live/customers"),
            schemas.CUSTOMER_TOTAL,
            workings=schemas.CUSTOMER_DAYS,
            key="customer_id",
        )
        self.hourly_intake = SnapshotTable(
            spark, path("live/hourly_intake"), schemas.HOURLY_INTAKE
        )
        self.state_intake = SnapshotTable(
            spark, path("live/state_intake"), schemas.STATE_INTAKE
        )
        self.pending_orders = SnapshotTable(
            spark, path("live/pending"), schemas.PENDING_ORDER
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def replace_fact(self, orders: DataFrame, has_increments: bool = False) -> None:
        """Overwrite the fact table with cleaned orders, deriving columns after the shuffle."""
        self.fact.replace_clustered(cluster_orders(self.fact, orders), has_increments)
