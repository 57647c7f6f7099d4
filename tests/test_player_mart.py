from datetime import date

import pytest

from pitchframe.marts.season import PlayerMart
from pitchframe.sources.parquet import PartitionedTable
from tests.support.builders import (
    make_catalog,
    document,
    get_file_mtimes,
    frame,
    frames_table,
    player,
)


def test_load_is_idempotent_after_failure_or_rerun(spark, tmp_path, monkeypatch):
    old_name_doc = document(day=1, homePlayers=[{"name": "Old Name", "optaId": 314}])
    catalog = make_catalog(
        spark,
        {
            "1.json": document(),
            "2.json": old_name_doc,
            "3.json": document(day=29, homePlayers=[]),
        },
    )

    def make_frames(*match_ids: int):
        return frames_table(
            spark,
            {
                match_id: [frame(0, [player(speed=2.5 * match_id)], [])] * 2
                for match_id in match_ids
            },
        )

    def fail_append(*args):
        raise ConnectionError("made-up crash")

    mart = PlayerMart(spark, str(tmp_path))
    mart.load(make_frames(3), catalog)
    # Corrupt the existing files to verify that later loads never read them.
    for file in get_file_mtimes(tmp_path / "appearances"):
        file.write_bytes(b"unreadable")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "append", fail_append)
        mart.load(make_frames(1, 2), catalog)
    mart.load(make_frames(1, 2, 3), catalog)
    assert mart.read().collect() == [
        (314, "A. Norvek", 3, 3, 1, pytest.approx(0.6), 7.5, date(2019, 11, 29))
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    mart.load(make_frames(2), catalog)
    assert get_file_mtimes(tmp_path) == mtimes_before
