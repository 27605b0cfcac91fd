import os
from pathlib import Path

import pytest

from coursecast.models.training import TrainingSet
from coursecast.session import build_session
from tests.made_up import make_edge_case_tables, make_signal_dataset, write_tables
from tests.support import LARGE_SCALE_CONF, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many different plans once each, so full JIT optimisation never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Path to the smallest generated sample course."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    """Path to a sample course with enough learners to detect hard steps and for models to find a signal."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def frame():
    return make_signal_dataset()


@pytest.fixture(scope="session")
def data(spark, frame):
    return TrainingSet.prepare(spark.createDataFrame(frame), num_folds=3)


@pytest.fixture
def large_scale(spark):
    """Force small inputs through the code paths used for large ones."""
    with spark_settings(spark, LARGE_SCALE_CONF):
        yield
