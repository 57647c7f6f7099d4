"""Builders for small test inputs. All names, ids and values are synthetic."""

from __future__ import annotations

import json
from dataclasses import asdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchframe.replay.single import ReplayRequest
from pitchframe.schemas import DOCUMENT_SCHEMA, FRAME_SCHEMA, LINE_SCHEMA
from pitchframe.sources.metadata import MatchCatalog
from pitchframe.sources.tables import TABLE_SCHEMAS


def player(
    player_id="home-1", x=0.0, y=0.0, speed=1.0, opta_id="314", number=7
) -> dict:
    return {
        "optaId": opta_id,
        "playerId": player_id,
        "number": number,
        "xyz": [x, y, 0.0],
        "speed": speed,
    }


def frame(
    index, home=None, away=None, ball=(0.0, 0.0), ball_speed=0.0, **overrides
) -> dict:
    """Build a frame in the raw feed format. By default each team has one player, far from the ball."""
    return {
        "period": 1,
        "frameIdx": index,
        "gameClock": index / 25,
        "wallClock": 1_000_000 + 40 * index,
        "live": True,
        "lastTouch": "home",
        "ball": {"xyz": [*ball, 0.0], "speed": ball_speed},
        "homePlayers": [player(x=-20.0)] if home is None else home,
        "awayPlayers": (
            [player("away-1", x=20.0, opta_id="527")] if away is None else away
        ),
    } | overrides


def frames_at_distances(distances, ball_speeds=None, indexes=None) -> list[dict]:
    """Build frames with one home player at the given distances from the ball."""
    return [
        frame(index, [player(x=float(distance))], ball_speed=float(speed))
        for index, distance, speed in zip(
            indexes or range(len(distances)),
            distances,
            ball_speeds or [0] * len(distances),
            strict=True,
        )
    ]


def document(**overrides) -> dict:
    return {
        "description": "NOR - SOU : 2019-11-17",
        "year": 2019,
        "month": 11,
        "day": 17,
        "pitchLength": 102.0,
        "pitchWidth": 67.0,
        "homePlayers": [{"name": "A. Norvek", "position": "RB", "optaId": "314"}],
        "awayPlayers": [{"name": "T. Soulith", "position": "ST", "optaId": 527}],
    } | overrides


def replay_request(**overrides) -> dict:
    """Build a replay request for the start of match 1."""
    return asdict(ReplayRequest(1, **overrides))


def lower_keys(value):
    if isinstance(value, dict):
        return {key.lower(): lower_keys(item) for key, item in value.items()}
    return [lower_keys(item) for item in value] if isinstance(value, list) else value


def table(spark: SparkSession, rows: list[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema.

    Using Arrow avoids a Python worker in every later action. Coalescing makes Spark run real
    tasks on the rows instead of evaluating expressions during query planning.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        4
    )


def frames_table(
    spark: SparkSession, match_frames: list[dict] | dict[int, list[dict]]
) -> DataFrame:
    """Create a DataFrame in the stored frame schema from a list (match 1) or a dict keyed by match id."""
    by_match = match_frames if isinstance(match_frames, dict) else {1: match_frames}
    rows = [
        lower_keys(item) | {"opta_match_id": match_id}
        for match_id, frames in by_match.items()
        for item in frames
    ]
    return table(spark, rows, FRAME_SCHEMA)


def lines_table(spark: SparkSession, files: dict[str, list[dict | str]]) -> DataFrame:
    rows = [
        (name, line_no, as_text(line))
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return table(spark, rows, LINE_SCHEMA)


def make_catalog(
    spark: SparkSession, documents: dict[str, dict | str] | None = None
) -> MatchCatalog:
    rows = [(name, as_text(content)) for name, content in (documents or {}).items()]
    return MatchCatalog(table(spark, rows, DOCUMENT_SCHEMA))


def as_text(content: dict | str) -> str:
    return content if isinstance(content, str) else json.dumps(content)


def write_feed(path: Path, lines: list[dict | str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(as_text(line) + "\n" for line in lines), encoding="utf-8")


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], only_these: bool = False
) -> str:
    """Write tables as Parquet. Unspecified tables are written empty, or skipped if `only_these` is set."""
    for name in tables if only_these else TABLE_SCHEMAS:
        arrow_schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect the values of one column, optionally sorted by the `order_by` columns."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }
