import json
import os
from pathlib import Path

import pytest

from shelfwatch import Warehouse, build_session
from tests import awkward
from tests.support import FORCE_SHUFFLE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, so JIT compilation costs more than execution.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Tests read stage metrics, and Spark retains only 1,000 stages by default.
            "spark.ui.retainedStages": "100000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    with configured(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def untidy_folder(tmp_path):
    """Create a landing directory of synthetic JSON files, each containing its own relative path.

    The directory also holds unrelated files, one of which is too large to read.
    """
    landing_dir = tmp_path / "landing [new] 100%"
    for name in awkward.EDGE_CASE_FILE_NAMES:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(json.dumps([{"city": name}]))
    for name in ("old.bak", "_SUCCESS", "2025/none.csv"):
        (landing_dir / name).touch()
    os.truncate(landing_dir / "old.bak", 2**31 + 1)
    return landing_dir


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, sample_tables):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), sample_tables, awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, sample_tables):
    tables = {name: [] for name in awkward.TABLES} | {
        "state_population": awkward.populations()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), sample_tables, tables)
