"""Match metadata: one JSON document per match, with pitch size, fixture, date and squads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.file_names import metadata_match_id, metadata_priority
from pitchframe.functions.sql import aggregate, float_literal, once, with_columns
from pitchframe.functions.text import (
    CORRUPT_RECORD_COLUMN,
    parse_double,
    is_single_json_object,
    parse_strict_json,
    strip_whitespace,
    parse_bigint,
)
from pitchframe.operators.lookup import Lookup
from pitchframe.schemas import DOCUMENT_SCHEMA, MATCH, TEAMS
from pitchframe.session import materialize_with_metric
from pitchframe.settings import Pitch
from pitchframe.sources.files import SCANNED_FILE_NAME, exists, list_names
from pitchframe.sources.parquet import empty_dataframe

# Read every field as a string so that one type mismatch does not invalidate the whole document.
_DOCUMENT_KEYS = (
    "description",
    "year",
    "month",
    "day",
    "pitchLength",
    "pitchWidth",
    "homePlayers",
    "awayPlayers",
)
_DOCUMENT_JSON_SCHEMA = ", ".join(f"{key} string" for key in _DOCUMENT_KEYS)
_SQUAD_ENTRY_SCHEMA = "optaId string, name string, position string"

# Memory overhead per parsed document and per squad entry, on top of the text size.
_DOCUMENT_OVERHEAD_BYTES = 128
_ENTRY_OVERHEAD_BYTES = 64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files in `folder`, one row per file. Return an empty DataFrame if it does not exist.

    Spark's reader skips empty files, so they are added from the listing to prevent fallback to another document.
    """
    if not exists(spark, folder):
        return empty_dataframe(spark, DOCUMENT_SCHEMA)
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    empty_files_df = (
        list_names(spark, folder).filter("size_bytes = 0").selectExpr("file_name", "''")
    )
    return files_df.selectExpr(
        f"{SCANNED_FILE_NAME} AS file_name", "value AS json_text"
    ).union(empty_files_df)


class MatchCatalog:
    """Match and player metadata parsed from JSON documents.

    Each match uses the document with the highest-priority file name. If that document is corrupt,
    it is treated as empty, with no fallback to another one.
    """

    def __init__(self, documents_df: DataFrame) -> None:
        keyed_df = documents_df.selectExpr(
            f"{metadata_match_id()} AS {MATCH}", "file_name", "json_text"
        )
        self._documents = keyed_df.filter(f"{MATCH} IS NOT NULL")
        self._is_loaded = False

    def load(self) -> MatchCatalog:
        """Eagerly parse and checkpoint the documents to avoid reparsing them in every action."""
        text_bytes = "coalesce(octet_length(fixture), 0) + octet_length(STRING(squad))"
        size = f"{text_bytes} + {_DOCUMENT_OVERHEAD_BYTES}L + size(squad) * {_ENTRY_OVERHEAD_BYTES}L"
        self._described, size_bytes = materialize_with_metric(
            self._described, F.expr(f"coalesce(sum({size}), 0)")
        )
        self.lookup = Lookup(self._described.drop("metadata_file"), size_bytes)
        self._is_loaded = True
        return self

    def covering(self, df: DataFrame) -> MatchCatalog:
        """Return this catalog if it is small, otherwise a copy filtered to the matches in `df`.

        A fixture list contains far more matches than a job has frames for, so the filtered catalog can
        usually be broadcast even when the full one cannot.
        """
        if self.lookup.is_small:
            return self
        match_ids = Lookup.measure(df.select(MATCH).distinct())
        filtered_catalog = MatchCatalog(
            match_ids.join_to(self._documents, [MATCH], "left_semi")
        )
        if self._is_loaded:
            filtered_catalog._described = match_ids.join_to(
                self._described, [MATCH], "left_semi"
            )
        return filtered_catalog.load()

    def matches(self, default_pitch: Pitch = Pitch()) -> DataFrame:
        """Return one row per match that has a metadata document."""
        return _with_default_pitch(self._described, default_pitch).drop("squad")

    def players(self) -> DataFrame:
        """Return one row per match and numeric player id, keeping the last entry for duplicate ids."""
        players_df = self._described.selectExpr(
            MATCH, "explode(squad) AS (opta_player_id, player)"
        )
        return players_df.selectExpr(MATCH, "opta_player_id", "player.*")

    def describe(
        self,
        df: DataFrame,
        default_pitch: Pitch = Pitch(),
        cells: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Enrich each row with its match's pitch size, fixture, date and `squad`.

        `squad` is one map per match, read by `with_player_details`, so this is a single join that
        preserves the row count. If the catalog is too large to broadcast, `cells` and
        `num_partitions` control how the join is distributed (see `Lookup.join_to`).
        """
        return _with_default_pitch(
            self.lookup.join_to(df, [MATCH], "left", cells, num_partitions),
            default_pitch,
        )

    @cached_property
    def lookup(self) -> Lookup:
        """Lookup table keyed by match, with an upper bound on its size estimated without parsing the JSON."""
        entry_count = "octet_length(json_text) - octet_length(replace(json_text, '{'))"
        size = f"octet_length(json_text) + {_DOCUMENT_OVERHEAD_BYTES}L + ({entry_count}) * {_ENTRY_OVERHEAD_BYTES}L"
        (size_bytes,) = self._documents.selectExpr(f"coalesce(sum({size}), 0)").first()
        return Lookup(self._described.drop("metadata_file"), size_bytes)

    @cached_property
    def _described(self) -> DataFrame:
        document = f"IF({is_single_json_object('json_text')}, {parse_strict_json('json_text', _DOCUMENT_JSON_SCHEMA)}, NULL)"
        column_exprs = {
            "metadata_file": "file_name",
            "fixture": _parse_fixture(),
            "match_date": _parse_date("written_date"),
            "pitch_length": f"FLOAT({parse_double('doc.pitchLength')})",
            "pitch_width": f"FLOAT({parse_double('doc.pitchWidth')})",
            "squad": _last_entry_per_id("entries"),
        }
        parsed_df = (
            self._documents.repartition(MATCH)
            .selectExpr(MATCH, "file_name", f"{once(document)} AS doc")
            .selectExpr(
                MATCH,
                "file_name",
                f"IF(doc.{CORRUPT_RECORD_COLUMN} IS NULL, doc, NULL) AS doc",
            )
            .selectExpr(
                "*",
                f"{_extract_date_string()} AS written_date",
                f"{_squad_entries()} AS entries",
            )
        )
        metadata_df = with_columns(
            parsed_df,
            preference=f"struct({metadata_priority()}, file_name)",
            **column_exprs,
        )
        return aggregate(
            metadata_df,
            [MATCH],
            **{name: f"min_by({name}, preference)" for name in column_exprs},
        )


def with_player_details(df: DataFrame) -> DataFrame:
    """Add player name and position to rows already enriched by `MatchCatalog.describe`."""
    player = "try_element_at(squad, opta_player_id)"
    return df.selectExpr(
        "*",
        f"{player}.player_name AS player_name",
        f"{player}.player_position AS player_position",
    )


def _with_default_pitch(df: DataFrame, default_pitch: Pitch) -> DataFrame:
    return with_columns(
        df,
        pitch_length=f"coalesce(pitch_length, {float_literal(default_pitch.length_m)})",
        pitch_width=f"coalesce(pitch_width, {float_literal(default_pitch.width_m)})",
    )


def _parse_fixture() -> str:
    """Return SQL that extracts the fixture from a description formatted as 'HOME - AWAY : year-month-day'."""
    teams = strip_whitespace("substring_index(doc.description, ':', 1)")
    return f"IF({strip_whitespace('doc.description')} <> '', {teams}, NULL)"


def _extract_date_string() -> str:
    """Return SQL for the date string, using the year, month and day fields if all are set, else the description."""
    description_date = (
        r"regexp_extract(doc.description, r'(?U)\A[^:]*:\s*+(\S*+)\s*+\z')"
    )
    return (
        f"coalesce(doc.year || '-' || doc.month || '-' || doc.day, {description_date})"
    )


def _parse_date(date_string: str) -> str:
    """Return SQL that parses a year-month-day string to a date, or null if the date is invalid."""
    year, month, day = (
        f"try_cast(split_part({date_string}, '-', {part}) AS INT)" for part in (1, 2, 3)
    )
    date = f"try_cast(format_string('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE)"
    return rf"IF({date_string} RLIKE r'\A[0-9]+-[0-9]+-[0-9]+\z' AND {year} BETWEEN 1 AND 9999, {date}, NULL)"


def _squad_entries() -> str:
    """Return SQL for the entries of both squads, sorted by numeric id and then by document order."""
    raw_entries = " || ".join(
        f"""transform(coalesce(from_json(doc.{team}Players, 'array<string>'), array()),
                      text -> struct('{team}' AS team, from_json(text, '{_SQUAD_ENTRY_SCHEMA}') AS given))"""
        for team in TEAMS
    )
    player = "struct(e.team AS team, e.given.name AS player_name, e.given.position AS player_position)"
    entry = f"struct({parse_bigint('trim(e.given.optaId)')} AS id, place AS place, {player} AS player)"
    return f"sort_array(transform({raw_entries}, (e, place) -> {entry}))"


def _last_entry_per_id(entries: str) -> str:
    deduplicated = f"filter({entries}, (entry, i) -> entry.id IS NOT NULL AND NOT entry.id <=> get({entries}, i + 1).id)"
    return f"map_from_entries(transform({deduplicated}, entry -> (entry.id, entry.player)))"
