"""Tests that read files from disk. All malformed lines, documents and corrupt files are synthetic."""

import json
import subprocess
import sys
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pitchframe.sources.discovery import check_parquet_files
from pitchframe.sources.files import list_files, resolve_location
from pitchframe.sources.metadata import MatchCatalog, read_documents
from pitchframe.sources.parquet import PartitionedTable, replace_table
from pitchframe.sources.runlog import RunLog, query_log
from tests.support.builders import (
    make_catalog,
    collect_column,
    document,
    get_file_mtimes,
    write_feed,
)
from tests.support.compare import assert_same_rows

KEYS = '"period": 1, "frameIdx": 2'
LINES = {
    None: [
        f" {{{KEYS}}}\t",
        f'{{{KEYS}, "gameClock": 3, "ball": null, "homePlayers": [null, {{"optaId": -5}}]}}',
        f'{{{KEYS}, "camera": {{"lastTouch": 1, "optaId": 1.5}}, "note": "\\u00e9"}}',
    ],
    "blank": ["", " \t"],
    "not_an_object": [
        "503",
        "null",
        "feed paused",
        f"{{{KEYS}",
        f"[{{{KEYS}}}]",
        f"{{{KEYS}}} {{{KEYS}}}",
        f"{{{KEYS}}},{{{KEYS}}}",
        f"{{{KEYS},}}",
        "{'period': 1, 'frameIdx': 2}",
        f'{{{KEYS}, "gameClock": NaN}}',
    ],
    "missing_key": [
        "{}",
        '{"period": 1, "frameidx": 2}',
        '{"period": null, "frameIdx": "x"}',
    ],
    "wrong_type": [
        '{"period": 1.0, "frameIdx": 2}',
        '{"period": 1, "frameIdx": "2"}',
        '{"period": 1, "frameIdx": 2147483648}',
        *(
            f'{{{KEYS}, "{key}": {value}}}'
            for key in ("live", "lastTouch", "ball")
            for value in ("1", "[]")
        ),
        *(
            f'{{{KEYS}, "gameClock": {value}}}'
            for value in ('"1.5"', '""', '"NaN"', "true")
        ),
        f'{{{KEYS}, "last\\u0054ouch": 1}}',
        f'{{{KEYS}, "ball": {{"xyz": [1, "2"]}}}}',
        f'{{{KEYS}, "awayPlayers": {{}}}}',
        *(
            f'{{{KEYS}, "awayPlayers": [{entry}]}}'
            for entry in ("7", '{"playerId": 7}', '{"optaId": 7.5}')
        ),
        *(
            f'{{{KEYS}, "homePlayers": [{{"optaId": {value}}}]}}'
            for value in ("7.0", "7e0", "true", "{}")
        ),
    ],
}


def test_listing_detects_each_type_of_parquet_corruption(spark, tmp_path):
    pq.write_table(pa.table({"a": [1, 2, 3]}), tmp_path / "whole.parquet")
    valid = (tmp_path / "whole.parquet").read_bytes()
    garbled = valid[:-200] + b"\xff" * 192 + valid[-8:]
    corrupt = {
        "empty": b"",
        "cut": valid[:-9],
        "text": b"not parquet at all",
        "garbled": garbled,
        ".hidden": b"",
    }
    for name, content in corrupt.items():
        (tmp_path / f"{name}.parquet").write_bytes(content)

    files_df = list_files(spark, tmp_path.as_uri())
    assert collect_column(
        files_df.filter("parquet_rows IS NOT NULL"), "parquet_rows"
    ) == [3]
    assert {
        row.file_name.split(".")[0]: row.problem
        for row in check_parquet_files(files_df).collect()
    } == {
        "whole": None,
        "empty": "too_small",
        "cut": "bad_footer",
        "text": "bad_header",
        "garbled": "bad_footer",
    }


def test_pickled_location_opens_without_importing_pitchframe(spark, tmp_path):
    pickled = cloudpickle.dumps(resolve_location(spark, str(tmp_path)))
    script = "import pickle, sys; pickle.load(sys.stdin.buffer).open(); assert 'pitchframe' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_documents_are_selected_by_file_name_priority(spark, tmp_path):
    (tmp_path / "g1_Metadata.json").write_text(
        json.dumps(document(description="LATER"))
    )
    (tmp_path / "1_SecondSpectrum_Metadata.json").write_text(
        json.dumps(document(), indent=2)
    )
    assert collect_column(
        MatchCatalog(read_documents(spark, str(tmp_path))).matches(), "fixture"
    ) == ["NOR - SOU"]
    assert (
        MatchCatalog(read_documents(spark, str(tmp_path / "absent")))
        .matches()
        .isEmpty()
    )


def test_empty_document_does_not_fall_back_to_lower_priority_file(spark, tmp_path):
    (tmp_path / "2.json").touch()
    write_feed(tmp_path / "g2.json", [document()])
    (match,) = (
        MatchCatalog(read_documents(spark, str(tmp_path))).load().matches().collect()
    )
    assert (match.metadata_file, match.fixture, match.pitch_length) == (
        "2.json",
        None,
        105,
    )


def test_partition_reads_handle_special_characters_and_nulls(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "number int, name string", "name")
    df = spark.createDataFrame(
        list(enumerate(["plain", "a b+c%2F", "x/y=[z]*{}?", None, "left out"])),
        table.schema,
    )
    table.replace_partitions(df)
    assert_same_rows(
        table.read_partitions_of(df.filter("number < 4")), df.filter("number < 4")
    )


def test_parses_match_dates(spark):
    cases = [
        ({"year": "2024", "month": "02", "day": 29}, date(2024, 2, 29)),
        ({"month": 2, "day": 30}, None),
        ({"day": 4.5}, None),
        ({"year": 0}, None),
        ({"year": None}, date(2019, 11, 17)),
        ({"year": None, "description": "A - B : 17 November 2019"}, None),
        ({"year": None, "description": None}, None),
    ]
    catalog = make_catalog(
        spark,
        {
            f"{match}.json": document(**fields)
            for match, (fields, _) in enumerate(cases)
        },
    )
    assert collect_column(catalog.matches(), "match_date", "opta_match_id") == [
        expected for _, expected in cases
    ]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "opta_match_id bigint, key int, value string"
    )
    assert table.read().isEmpty()
    table.upsert(
        spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 3, "c")], table.schema),
        ["key"],
    )
    original_mtimes = get_file_mtimes(tmp_path / "table" / "opta_match_id=2")
    for _ in range(2):
        table.upsert(
            spark.createDataFrame([(1, 2, "B"), (3, 4, "d")], table.schema), ["key"]
        )
    assert collect_column(table.read(), "value", "key") == ["a", "B", "c", "d"]
    assert get_file_mtimes(tmp_path / "table" / "opta_match_id=2") == original_mtimes


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, opta_match_id bigint")
    table.replace_partitions(spark.range(3).selectExpr("id", "1L AS opta_match_id"))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), -id) AS id", "1L AS opta_match_id"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df)
    assert collect_column(table.read(), "id", "id") == [0, 1, 2]


def test_replace_table_accepts_empty_dataframe(spark, tmp_path):
    assert [
        replace_table(spark.range(num_rows), str(tmp_path), "t").count()
        for num_rows in (3, 2, 0)
    ] == [3, 2, 0]


def test_query_log_raises_before_first_write_and_preserves_schema(spark, tmp_path):
    path = str(tmp_path / "log")
    with pytest.raises(FileNotFoundError):
        query_log(spark, path)
    log = RunLog(spark, path, teams=["away"])
    log.add("pipeline", "first", 1.23456, file_path="C:\\feeds")
    log.add(
        "match",
        "second",
        2,
        spark.createDataFrame([(7, 0.25)], "opta_match_id bigint, share double"),
    )
    log.flush()

    log_df = query_log(spark, path).select(
        "task", "duration_seconds", "duration_text", "file_path", "teams"
    )
    assert log_df.collect() == [
        ("first", 1.2346, "1.23s", "C:\\feeds", "away"),
        ("second", 0.5, "0.50s (share)", None, "away"),
    ]
    assert query_log(
        spark, path, "SELECT task, rows FROM performance_logs WHERE false"
    ).columns == ["task", "rows"]
    lines = [
        line
        for file in tmp_path.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [len(json.loads(line)) for line in lines] == [19, 19]


def test_query_log_reads_single_file(spark, tmp_path):
    write_feed(
        tmp_path / "log.jsonl",
        [{"logged_at_utc": "1970-01-01T00:00:01+00:00", "task": "save"}],
    )
    sql = "SELECT unix_seconds(logged_at_utc) AS second FROM performance_logs"
    assert collect_column(
        query_log(spark, str(tmp_path / "log.jsonl"), sql), "second"
    ) == [1]
