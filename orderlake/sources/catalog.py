"""Register a lake's directories as external tables in a catalog database."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.lake import Lake
from orderlake.operators.extras import quoted
from orderlake.sources import files
from orderlake.sources.csv_exports import CSV_READ_OPTIONS
from orderlake.sources.tables import DAY_PARTITION_COLUMNS, Day

FACT_TABLE = "curated_orders"
_PATH_PROPERTY = "orderlake.path"
_DATABASE_MARKERS_PATH = "catalog/_databases"


@dataclass(frozen=True)
class TableSpec:
    """Metadata needed to register a directory as an external table."""

    path: str
    schema: StructType
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)


def raw_table_specs(lake: Lake, multiline: bool = False) -> dict[str, TableSpec]:
    """Return table specs for the CSV exports. See `read_csv_export` for `multiline`."""
    options = {**CSV_READ_OPTIONS, "multiLine": str(multiline).lower()}
    return {
        "raw_orders": TableSpec(
            lake.raw.orders, schemas.RAW_ORDER, "csv", options=options
        ),
        "raw_customers": TableSpec(
            lake.raw.customers, schemas.CUSTOMER, "csv", options=options
        ),
        "raw_products": TableSpec(
            lake.raw.products, schemas.PRODUCT, "csv", options=options
        ),
    }


def curated_table_specs(lake: Lake) -> dict[str, TableSpec]:
    """Return table specs for the star schema."""
    return {
        FACT_TABLE: TableSpec(
            lake.fact.path,
            lake.fact.stored_schema(),
            partition_by=DAY_PARTITION_COLUMNS,
        ),
        "dim_customers": TableSpec(
            lake.dim_customers.path, lake.dim_customers.stored_schema()
        ),
        "dim_products": TableSpec(
            lake.dim_products.path, lake.dim_products.stored_schema()
        ),
    }


def quality_table_specs(lake: Lake) -> dict[str, TableSpec]:
    """Return table specs for the quarantine and the quality reports."""
    logs = {
        "quarantined_orders": lake.quarantine,
        "quality_reports": lake.quality_reports,
    }
    return {
        name: TableSpec(log.path, log.stored_schema, log.format, ("run_id",))
        for name, log in logs.items()
    }


def all_table_specs(lake: Lake, multiline: bool = False) -> dict[str, TableSpec]:
    """Return the raw, curated and quality table specs."""
    return (
        raw_table_specs(lake, multiline)
        | curated_table_specs(lake)
        | quality_table_specs(lake)
    )


def register(lake: Lake, database: str, specs: Mapping[str, TableSpec]) -> list[str]:
    """Register external tables for the specs whose paths exist, and return their names.

    No data is copied. Re-registering adds new partitions and removes stale ones. Tables are never
    dropped: a name that already refers to other data raises an error. The database is recorded in
    the lake so that later jobs keep its tables in sync.
    """
    spark = lake.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :path",
        args={"path": files.qualified(spark, lake.path("catalog"))},
    )
    existing_names = [
        name for name, spec in specs.items() if files.exists(spark, spec.path)
    ]
    for name in existing_names:
        _register_table(spark, table_name(database, name), specs[name])
    if database not in _list_databases(lake):
        marker = lake.path(f"{_DATABASE_MARKERS_PATH}/{database.encode().hex()}.json")
        files.write_marker(spark, marker, {"database": database})
    return existing_names


def sync_catalog_after_load(lake: Lake) -> None:
    """Fully sync the registered curated and quality tables, since any partition may have changed."""
    for table, spec in _iter_registered_tables(
        lake, curated_table_specs(lake) | quality_table_specs(lake)
    ):
        _sync_table(lake.spark, table, spec)


def follow_upsert(lake: Lake, days: Collection[Day], run_id: str) -> None:
    """Like `sync_catalog_after_load`, but sync only the fact's `days` and the logs for `run_id`."""
    spark = lake.spark
    for table, _ in _iter_registered_tables(
        lake, {FACT_TABLE: curated_table_specs(lake)[FACT_TABLE]}
    ):
        for day in days:
            partition_spec = ", ".join(
                f"{name} = {getattr(day, name, 'NULL')}"
                for name in DAY_PARTITION_COLUMNS
            )
            _sync_partition(spark, table, partition_spec, lake.fact.folder_of(day))
        spark.catalog.refreshTable(table)
    for table, spec in _iter_registered_tables(lake, quality_table_specs(lake)):
        _sync_partition(
            spark, table, f"run_id = '{run_id}'", f"{spec.path}/run_id={run_id}"
        )
        spark.catalog.refreshTable(table)


def _sync_partition(
    spark: SparkSession, table: str, partition_spec: str, path: str
) -> None:
    action = "ADD IF NOT EXISTS" if files.exists(spark, path) else "DROP IF EXISTS"
    spark.sql(f"ALTER TABLE {table} {action} PARTITION ({partition_spec})")


def _list_databases(lake: Lake) -> list[str]:
    markers = files.glob_paths(lake.spark, lake.path(_DATABASE_MARKERS_PATH), "*.json")
    return [files.read_marker(lake.spark, marker)["database"] for marker in markers]


def _iter_registered_tables(
    lake: Lake, specs: Mapping[str, TableSpec]
) -> Iterator[tuple[str, TableSpec]]:
    """Yield `(table, spec)` for each table in the session catalog registered at its spec's path."""
    for database in _list_databases(lake):
        for name, spec in specs.items():
            table = table_name(database, name)
            if lake.spark.catalog.tableExists(table) and _matches_location(
                lake.spark, table, spec
            ):
                yield table, spec


def _register_table(spark: SparkSession, table: str, folder: TableSpec) -> None:
    path = files.qualified(spark, folder.path)
    options = {**folder.options, "path": path}
    partition_clause = (
        f"PARTITIONED BY ({', '.join(folder.partition_by)})"
        if folder.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({folder.schema.toDDL()}) USING {folder.format} "
        f"OPTIONS ({', '.join(f'{name} = :{name}' for name in options)}) {partition_clause} "
        f"TBLPROPERTIES ('{_PATH_PROPERTY}' = :path)",
        args=options,
    )
    if not _matches_location(spark, table, folder):
        raise ValueError(
            f"The table {table} already exists and does not stand for {path}."
        )
    _sync_table(spark, table, folder)


def _matches_location(spark: SparkSession, table: str, folder: TableSpec) -> bool:
    path = spark.sql(f"SHOW TBLPROPERTIES {table} ('{_PATH_PROPERTY}')").first().value
    return path == files.qualified(spark, folder.path)


def _sync_table(spark: SparkSession, table: str, folder: TableSpec) -> None:
    if folder.partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def row_counts(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """Count rows in each registered table via the catalog, per day for the fact table."""
    counts = [
        spark.table(table_name(database, name))
        .groupBy(*(DAY_PARTITION_COLUMNS if name == FACT_TABLE else ()))
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in names
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    return all_counts.select("table_name", *DAY_PARTITION_COLUMNS, "row_count")


def table_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified table name for use in SQL."""
    return f"{quoted(database)}.{quoted(name)}"
