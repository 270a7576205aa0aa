import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from termgrid.session import start_session
from tests import builders, messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session with a large UTC offset to expose time zone bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "ERROR",
        # Stop Python workers importing from the working directory, to simulate executors without the library.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Thousands of small jobs would otherwise fill JVM memory with UI history and compiled code.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "150",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
    }
    return start_session("local[*]", settings)


@pytest.fixture(scope="session")
def tables_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(tables_dir) -> str:
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(tables_dir) -> str:
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write small synthetic tables dominated by edge-case values and return their directory."""
    return builders.write_tables(tmp_path_factory.mktemp("messy"), messy.tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def week(spark) -> DataFrame:
    """Return a seven-row timetable, small enough to compute expected results by hand."""
    lectures = [
        builders.row(weekday=day, instructor=name)
        for name in ("Ann Ash", "Bo Birch")
        for day in "MW"
    ]
    lab = builders.row(
        "11:00-12:00",
        crn="40002",
        schtype="Laboratory",
        room="Hall UB2000",
        capacity=20,
        actual=18,
        instructor="TBA",
    )
    evening = builders.row(
        "18:40-21:30",
        crn="40003",
        code="MATH 1010U",
        title="Calculus",
        capacity=120,
        actual=110,
        instructor="Bo Birch",
    )
    online = builders.row(
        None,
        crn="40004",
        code="PHY 1010U",
        title="Physics",
        weekday="W",
        room="Virtual Room",
        instructor="Cy Cedar",
    )
    return builders.make_df(spark, "class_schedule", [*lectures, lab, evening, online])
