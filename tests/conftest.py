from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchframe.session import build_session, session_options
from tests.support.awkward import make_edge_case_tables
from tests.support.builders import (
    frames_at_distances,
    document,
    lower_keys,
    replay_request,
    write_tables,
)
from tests.support.limits import TINY_LIMITS, lowered

_VALID_PARQUET_MAGIC = {"head_bytes": b"PAR1", "tail_bytes": b"PAR1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to check that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides session options for the duration of a test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(session_options(spark, options))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with lowered(spark, TINY_LIMITS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def split_dir(awkward_dir, as_if_large) -> str:
    return awkward_dir


@pytest.fixture
def season_dir(spark, tmp_path_factory) -> Iterator[str]:
    """A 200-match season with frames for six. The match list and replay frames both exceed the broadcast limit."""
    frames = lower_keys(frames_at_distances([1] * 300))
    tables = {
        "tracking_frames": [
            frame | {"opta_match_id": match_id}
            for match_id in range(1, 7)
            for frame in frames
        ],
        "match_documents": [
            {"file_name": f"{n}.json", "json_text": json.dumps(document())}
            for n in range(1, 201)
        ],
        "storage_files": [
            {
                "folder": "tracking",
                "file_name": "1.parquet",
                "size_bytes": 999,
                **_VALID_PARQUET_MAGIC,
            }
        ],
        "run_requests": [{"request_id": 1, "match_refs": ["1"]}],
        "replay_requests": [replay_request(focus_player_id="home-1")],
    }
    with lowered(spark, {"operators.lookup.BROADCAST_LIMIT_BYTES": 20_000}):
        yield write_tables(tmp_path_factory.mktemp("season"), tables)


@pytest.fixture(params=["sample", "split", "empty"])
def data_dir(request) -> str:
    """Parametrize over the data directories. 'split' is the edge-case data with limits lowered to simulate scale."""
    return request.getfixturevalue(f"{request.param}_dir")
