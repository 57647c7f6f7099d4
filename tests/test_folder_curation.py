"""End-to-end tests for the folder curation job and the CLI, using synthetic files on disk."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pitchframe.cli import main
from pitchframe.monitoring.costs import fit_cost_model, find_unfinished_runs
from pitchframe.plans.curation import curate
from pitchframe.sources import files
from tests.support.builders import document, frame, player, table, write_feed

ROWS_BY_MATCH = {1: 4, 2: 2, 3: 6, 4: 2}


@pytest.fixture
def root(tmp_path) -> Path:
    """Matches 1 and 2 have valid Parquet, 3 has corrupt Parquet and a feed, 4 only a feed, 5 no readable source."""
    tracking_dir = tmp_path / "match feeds"
    write_feed(tracking_dir / "1.jsonl", [frame(9)])
    write_feed(tracking_dir / "3.jsonl", [frame(0), "feed paused", frame(1), frame(2)])
    write_feed(tracking_dir / "g4.ndjson", [frame(0)])
    write_feed(tracking_dir / "6_draft.jsonl", [frame(0)])
    pq.write_table(
        pa.Table.from_pylist([frame(500), frame(0)]), tracking_dir / "g1.parquet"
    )
    numeric_id_frame = frame(0, [player(opta_id=314)], [player(opta_id=527)])
    pq.write_table(pa.Table.from_pylist([numeric_id_frame]), tracking_dir / "2.parquet")
    (tracking_dir / "3.parquet").write_bytes(b"PAR1 cut off here")
    (tracking_dir / "5.parquet").touch()
    for match_id in (1, 2):
        write_feed(tmp_path / "metadata" / f"g{match_id}.json", [document()])
    return tmp_path


@pytest.fixture
def folders(root) -> dict[str, Path]:
    return {
        "tracking_dir": root / "match feeds",
        "metadata_dir": root / "metadata",
        "export_dir": root / "out",
    }


def count_rows_by_match(df) -> dict[int, int]:
    return dict(df.groupBy("opta_match_id").count().collect())


def test_command_line(spark, folders, capsys, monkeypatch):
    monkeypatch.setattr("pitchframe.cli.build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={path}"
                    for name, path in folders.items()
                ),
            ]
        )
        return capsys.readouterr().out

    assert "tracking_compacted_batch_001.parquet" in run_cli("curate", "1", "2")
    assert "NOR - SOU" in run_cli(
        "analyse", "--sql", "SELECT DISTINCT fixture FROM tracking"
    )
    assert "multi_match_total" in run_cli("log")
    assert "missing_metadata" not in run_cli("audit")
    run_cli("curate", "4")
    assert "missing_metadata" in run_cli("audit")
    with pytest.raises(SystemExit):
        run_cli("curate", "match one")
    assert "neither a match id" in capsys.readouterr().err
    replay_dir = run_cli(
        "replay", "1", "--clock-start", "0", "--focus-player-name", "a. norvek"
    ).strip()
    (part_file,) = Path(replay_dir).glob("part*")
    assert [
        replay_frame["frame_id"]
        for replay_frame in json.loads(part_file.read_text())["frames"]
    ] == [0, 500]
