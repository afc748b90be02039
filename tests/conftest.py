import os
from pathlib import Path

import pytest
from slotlake.session import create_session
from slotlake.sources.reader import Sources
from slotlake.storage.warehouse import Warehouse
from tests.messy import generate_messy_telemetry
from tests.telemetry import Telemetry


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # A large, half-hour UTC offset with DST: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, dominated by planning and compilation time.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return generate_messy_telemetry(tmp_path_factory.mktemp("messy")).deliver()


@pytest.fixture
def telemetry(tmp_path) -> Telemetry:
    return Telemetry(tmp_path / "sources")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def compute(spark, telemetry):
    """Compute a model over the rows that the test has added to ``telemetry``."""

    def compute_model(model, *args, **kwargs):
        return model.compute(Sources(spark, telemetry.deliver()), *args, **kwargs)

    return compute_model
