import random

import pytest

from claimtally.llm import routing
from claimtally.llm.frames import BROADCAST_ROWS_SETTING
from tests.helpers import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-scale code paths: no broadcasts, several Arrow batches per task, and multi-hop shard routing."""
    monkeypatch.setattr(routing, "_MAX_DESTINATIONS", 8)
    size_limits = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    with settings(
        spark,
        CLUSTER_LIKE_SETTINGS | size_limits | {"spark.sql.shuffle.partitions": "3"},
    ):
        yield
