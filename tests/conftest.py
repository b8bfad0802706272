import os
from pathlib import Path

import pytest

from claimtally import build_session
from tests import datasets
from tests.helpers import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Test queries are too short to benefit from the optimising JIT compiler.
    jvm_settings = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    }
    session = build_session("claimtally-tests", local_cores=8, settings=jvm_settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request) -> str:
    """Resolve the dataset fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset(tmp_path_factory):
    """Return a factory that writes a dataset from rows, defaulting to one store, one category and one product."""
    defaults = {
        "stores": [datasets.store()],
        "categories": [("C1", "Phones")],
        "products": [datasets.product()],
    }
    return lambda **contents: datasets.write_dataset(
        tmp_path_factory.mktemp("dataset"), **defaults | contents
    )


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
