import os
from pathlib import Path

import pytest

from quayside.session import build_session
from quayside.sources.tables import SCHEMAS
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "quayside-tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.build_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        awkward.write_table(folder, name, [])
    return str(folder)
