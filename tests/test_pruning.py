"""Partition pruning tests: a request for one match reads only that match's partition."""

import pytest

from pitchframe.marts.queries import align_tags_to_frames
from tests.support.builders import (
    frames_at_distances,
    frames_table,
    replay_request,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write frames partitioned by match. Match 2's file is deliberately corrupt, so reading it fails."""
    source_file = {"folder": "tracking", "file_name": "1.jsonl", "size_bytes": 9}
    tables = {
        "replay_requests": [replay_request(focus_player_id="home-1")],
        "run_requests": [{"request_id": 1, "match_refs": ["1"]}],
        "storage_files": [source_file],
        "tagged_events": [
            {"tag_id": 1, "opta_match_id": 1, "period": 1, "game_clock": 0.0}
        ],
        "match_documents": [],
    }
    root = tmp_path_factory.mktemp("pruned")
    write_tables(root, tables, only_these=True)
    frames_table(spark, frames_at_distances([1, 2])).write.partitionBy(
        "opta_match_id"
    ).parquet(f"{root}/tracking_frames.parquet")
    corrupt_partition = root / "tracking_frames.parquet" / "opta_match_id=2"
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.parquet").write_bytes(b"not to be read")
    return str(root)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (align_tags_to_frames, 1),
    ],
)
def test_other_match_partitions_are_pruned(spark, folder, set_conf, query, rows):
    set_conf({"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"})
    assert len(query(spark, folder).collect()) == rows
