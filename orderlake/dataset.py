"""A raw zone stored as one Parquet table per input, used by the predefined queries.

Every subpackage has a `queries` module whose functions take a Spark session and a dataset
directory. Queries that write output create a new lake in the shared checkpoint directory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.checkpoints import materialize, new_temp_path
from orderlake.lake import Lake, RawInputs
from orderlake.operators.cleaning import current_orders, current_sales
from orderlake.operators.conform import union_orders, cast_orders
from orderlake.operators.skew import fits_broadcast
from orderlake.operators.versions import deduplicate_by_key
from orderlake.session import ensure_local_checkpoint_dir

TABLES: dict[str, StructType] = {
    "raw_orders": schemas.RAW_ORDER,
    "raw_customers": schemas.CUSTOMER,
    "raw_products": schemas.PRODUCT,
    "order_increments": schemas.LANDED_INCREMENT,
    "order_csv_lines": schemas.NUMBERED_LINE,
    "order_json_lines": schemas.NUMBERED_LINE,
    "quality_reports": schemas.QUALITY_REPORT,
}
_DIMENSIONS = {"customer_id": "raw_customers", "product_id": "raw_products"}


@dataclass(frozen=True)
class Dataset:
    """Reader for `TABLES`, each stored as a file or directory at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        ensure_local_checkpoint_dir(self.spark)

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.location(name))

    def inputs(self) -> RawInputs:
        """Return the dataset's table paths as inputs for the load jobs."""
        return RawInputs(
            orders=self.location("raw_orders"),
            customers=self.location("raw_customers"),
            products=self.location("raw_products"),
            increments=self.location("order_increments"),
        )

    def orders(self) -> DataFrame:
        """Return all rows of the order export, typed but not cleaned."""
        return cast_orders(self.read("raw_orders"))

    def increments(self) -> DataFrame:
        """Return all increment records with `landed_at`, typed but not cleaned."""
        return cast_orders(self.read("order_increments"), keep=["landed_at"])

    def pooled_orders(self) -> DataFrame:
        """Union the export and increments with a `source` column, typed but not cleaned."""
        return union_orders(self.read("raw_orders"), self.read("order_increments"))

    def fact(self) -> DataFrame:
        """Return the fact table that a batch load would build from the export."""
        return current_orders(self.orders())

    def sales(self) -> DataFrame:
        """Return the fact table without its two free-text columns."""
        return current_sales(self.orders())

    def sales_to_join(self, *columns: str) -> DataFrame:
        """Select columns from `sales` and prepare them with `ready_to_join`."""
        return self.ready_to_join(self.sales().select(*columns))

    def ready_to_join(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for a `lookup_join` with the dimensions whose join keys it contains.

        The join scans `df` twice if a dimension is too large to broadcast, so in that case `df`
        is materialized first.
        """
        dimensions = [
            self.read(table) for key, table in _DIMENSIONS.items() if key in df.columns
        ]
        return df if all(map(fits_broadcast, dimensions)) else materialize(df)

    def dim_customers(self) -> DataFrame:
        return deduplicate_by_key(self.read("raw_customers"), "customer_id")

    def dim_products(self) -> DataFrame:
        return deduplicate_by_key(self.read("raw_products"), "product_id")

    def new_lake(self) -> Lake:
        """Create an empty lake in the shared checkpoint directory."""
        return Lake(self.spark, new_temp_path(self.spark, "lake"))

    def new_lake_with_fact(self) -> Lake:
        """Create a lake containing only the fact table built from the export."""
        lake = self.new_lake()
        lake.replace_fact(self.fact())
        return lake
