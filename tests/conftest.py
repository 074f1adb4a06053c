import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from airledger.session import build_session
from airledger.sources.folder import Folder
from tests import made_up
from tests.helpers import spark_settings

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a daylight saving time zone to verify that results are time zone independent.

    Failed tasks are retried once to mimic a cluster.
    """
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "4",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs span multiple tasks, as large ones do."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], AbstractContextManager]:
    """Provide a context manager, ``stop_at(name)``, that fails a job just before it commits that table."""
    original_move_to = Folder.move_to

    @contextmanager
    def fail_before_commit(table_name: str) -> Iterator[None]:
        def move_or_fail(folder: Folder, target: Folder) -> None:
            if f"/{table_name}/version=" in target.path:
                raise InterruptedError(table_name)
            original_move_to(folder, target)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move_to", move_or_fail)
            yield

    return fail_before_commit


def _get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data set {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture
def database_url(spark: SparkSession, tmp_path: Path) -> str:
    """Return a JDBC URL for Spark's bundled Derby, which is embedded and needs no server or port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_data_set(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_data_set(tmp_path_factory.mktemp("empty"), {})
