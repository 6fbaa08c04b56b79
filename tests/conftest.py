import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake import Lake, build_session, schemas
from orderlake.operators.cleaning import current_orders
from orderlake.session import CHECKPOINT_DIR_KEY
from orderlake.sources.raw import write_raw
from tests import shop
from tests.compare import make_dataframe
from tests.settings import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
            # Use a large UTC offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run the test twice: with default settings, and on large-data code paths (`as_if_large`)."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "our lake"))


@pytest.fixture
def raw_lake(lake: Lake) -> Lake:
    """Return a lake with the sample orders, customers and products as CSV in its raw zone."""
    write_raw(
        make_dataframe(lake.spark, schemas.ORDER, shop.EXPORT, 1), lake.raw.orders
    )
    write_raw(
        make_dataframe(lake.spark, schemas.CUSTOMER, shop.CUSTOMERS, 1),
        lake.raw.customers,
    )
    write_raw(
        make_dataframe(lake.spark, schemas.PRODUCT, shop.PRODUCTS, 1), lake.raw.products
    )
    return lake


@pytest.fixture
def fact_lake(lake: Lake) -> Lake:
    """Return a lake with a fact table built from the sample order export."""
    lake.fact.replace(
        current_orders(make_dataframe(lake.spark, schemas.ORDER, shop.EXPORT))
    )
    return lake
