from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples, support
from tillwise.session import settings
from tillwise.sources import catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return support.start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to mimic large-data plans."""
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    return catalog.create_scratch_namespace(spark)


@pytest.fixture(scope="module")
def derby(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the JDBC URL of an empty database in Spark's bundled Derby, embedded in its JVM."""
    derby_dir = tmp_path_factory.mktemp("derby")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(derby_dir / "derby.log")
    )
    return f"jdbc:derby:memory:{derby_dir.name};create=true"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return support.sample_data("sf0.001")


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each data directory in turn. The edge-case dataset uses large-data query plans."""
    if request.param == "odd_data":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(request.param)
