import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lastro.session import create_session
from lastro.sources.warehouse import Warehouse
from tests.support import workers
from tests.support.deliveries import write_raw_tables
from tests.support.messy import make_messy_deliveries

# The suite runs thousands of tiny queries, so favor fast JIT compilation over full optimization.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)

pytest.register_assert_rewrite("tests.support.comparing")
pytest_runtestloop = workers.pytest_runtestloop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Other processes keep the cores busy, so small results can be coalesced into few partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.retainedStages": "5000",
        # Dates must be in UTC regardless of the session time zone, so test with a non-UTC zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.warehouse.dir": str(base_dir / "sql"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), make_messy_deliveries(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def override(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing so small data spans all shuffle partitions, as large data would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def ahead(request):
    """Precompute results concurrently for the selected cases of a parametrized test.

    Jobs on small data spend most of their time in query planning, so this speeds up the suite considerably.
    """
    with ThreadPoolExecutor(4) as pool:

        def submit_cases(parameter: str, function) -> dict:
            cases = (
                item.callspec.params.get(parameter)
                for item in request.session.items
                if item.module is request.module and hasattr(item, "callspec")
            )
            return {
                case: pool.submit(function, case)
                for case in dict.fromkeys(cases)
                if case
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
