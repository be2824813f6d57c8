import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundgauge.session import build_session
from fundgauge.sources import folders
from tests.awkward_data import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset, so time-zone-dependent code fails tests.

    Failed tasks are retried, as they would be on a cluster.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_dirty_tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def with_stops(monkeypatch):
    """Retry a job until it succeeds, injecting one failure at each of a table's first few commits.

    The runner returns the successful run's result and the number of injected failures.
    """
    original_rename = folders.rename

    def run(job, changes=1, after_commit=False):
        injected_failures = set()

        def failing_rename(spark, source, target):
            table_dir = Path(target).parent
            commit_number = int(Path(target).name.split(".")[0])
            should_fail = (
                commit_number <= changes
                and (table_dir, commit_number) not in injected_failures
            )
            if after_commit or not should_fail:
                original_rename(spark, source, target)
            if should_fail:
                injected_failures.add((table_dir, commit_number))
                raise OSError("planned stop")

        with monkeypatch.context() as patch:
            patch.setattr(folders, "rename", failing_rename)
            while True:
                try:
                    return job(), len(injected_failures)
                except (OSError, StreamingQueryException) as error:
                    assert "planned stop" in str(error)

    return run
