import os

import pytest

from biograft.runtime.session import session_builder
from tests.helpers import LARGE_DATA_CONF, ParquetTables, settings

# The tests run many jobs that are too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession whose time zone enters DST within the feeds' date range, which must not affect results."""
    session = (
        session_builder("biograft-tests")
        .master("local[4]")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """Provide the sample tables and, if available, a variant with nulls and duplicate keys."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not os.path.isdir(data_dir):
        pytest.skip("no odd copy of the tables")
    return ParquetTables(data_dir)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request, spark):
    """Run a test with the default config, then with broadcasts disabled and most keys treated as skewed."""
    with settings(spark, LARGE_DATA_CONF if request.param == "shuffle" else {}):
        yield request.param
