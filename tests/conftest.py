from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward, tiny
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_df,
    sample_dir,
    settings,
    write_tables,
)
from tillbook.schemas import HISTORY_SCHEMA, HORIZON_SCHEMA, STORES_SCHEMA
from tillbook.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(
        8, {"spark.driver.memory": "6g", "spark.sql.shuffle.partitions": "4"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_data_routes(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths used for large datasets."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the data directories, using the large-data code paths for ``awkward``."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("large_data_routes")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def history(spark: SparkSession) -> DataFrame:
    return make_df(spark, tiny.HISTORY, HISTORY_SCHEMA)


@pytest.fixture(scope="session")
def horizon(spark: SparkSession) -> DataFrame:
    return make_df(spark, tiny.HORIZON, HORIZON_SCHEMA)


@pytest.fixture(scope="session")
def stores(spark: SparkSession) -> DataFrame:
    return make_df(spark, tiny.STORES, STORES_SCHEMA)
