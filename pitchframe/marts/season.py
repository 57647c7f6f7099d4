"""Season totals with one row per player, updated incrementally as matches are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.functions.measures import is_sprinting
from pitchframe.functions.sql import aggregate, with_columns
from pitchframe.operators.blocks import stretch
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.players import deduplicate_player_rows
from pitchframe.schemas import FRAMES_PER_SECOND, MATCH
from pitchframe.sources.metadata import MatchCatalog, with_player_details
from pitchframe.sources.parquet import PartitionedTable, prune_by_keys

PLAYER_ID_COLUMN = "opta_player_id"

# `named_in` is the latest match with a non-null player name. Storing it makes all the totals mergeable.
_TOTALS_SCHEMA = (
    f"{PLAYER_ID_COLUMN} bigint, player_name string, matches bigint, frames bigint, sprint_frames bigint, distance_m double, "
    f"top_speed_mps double, last_match_date date, named_in struct<match_date:date,{MATCH}:bigint>, load int, shard int"
)


class PlayerMart:
    """A persisted table of season totals, loaded incrementally from complete matches.

    Each load stages its own totals, merges them into the players' season totals, then records its matches
    as loaded. Earlier loads are never read or rewritten. Each player row stores the last load applied to it,
    so the next call can complete an interrupted load without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str, num_shards: int = 8) -> None:
        self._shard = f"INT(pmod(xxhash64({PLAYER_ID_COLUMN}), {num_shards:d}))"
        self._appearances = PartitionedTable(
            spark, f"{folder}/appearances", f"{_TOTALS_SCHEMA}, {MATCH} bigint", "load"
        )
        self._seasons = PartitionedTable(
            spark, f"{folder}/seasons", _TOTALS_SCHEMA, "shard"
        )
        self._loaded = PartitionedTable(
            spark, f"{folder}/loaded", f"{MATCH} bigint, load int", "load"
        )

    def read(self) -> DataFrame:
        return self._seasons.read().drop("named_in", "load", "shard")

    def load(self, frames: DataFrame, catalog: MatchCatalog) -> None:
        """Add the matches in `frames` that haven't been loaded yet."""
        (load_id,) = (
            self._loaded.read().selectExpr("coalesce(max(load), 0) + 1").first()
        )
        if self._finish(load_id):
            load_id += 1
        new_matches = Lookup.measure(
            frames.select(MATCH)
            .distinct()
            .join(self._loaded.read(), MATCH, "left_anti")
        )
        if not new_matches.is_empty:
            new_frames = new_matches.join_spread(
                prune_by_keys(frames, new_matches.table),
                [MATCH],
                stretch("frameidx"),
                "left_semi",
            )
            appearances = with_columns(
                _appearances(new_frames, catalog), load=str(load_id), shard=self._shard
            )
            self._appearances.replace_partitions(appearances)
            self._finish(load_id)

    def _finish(self, load_id: int) -> bool:
        """Merge a load's staged appearances into the season totals. Return False if it has none."""
        if not self._appearances.exists(load_id):
            return False
        appearances = self._appearances.read_partitions([load_id])
        existing_totals = self._seasons.read_partitions_of(appearances)
        pending_totals = appearances.join(
            existing_totals.filter(f"load = {load_id}").select(PLAYER_ID_COLUMN),
            PLAYER_ID_COLUMN,
            "left_anti",
        ).drop(MATCH)
        self._seasons.replace_partitions(
            self._seasons.gathered(
                _merge_totals(existing_totals.unionByName(pending_totals))
            )
        )
        self._loaded.append(
            appearances.select(MATCH, "load").distinct().repartition("load")
        )
        return True


def _appearances(frames: DataFrame, catalog: MatchCatalog) -> DataFrame:
    """Aggregate totals per player and match."""
    totals = aggregate(
        deduplicate_player_rows(frames).filter(f"{PLAYER_ID_COLUMN} IS NOT NULL"),
        [PLAYER_ID_COLUMN, MATCH],
        matches="1L",
        frames="count(*)",
        sprint_frames=f"count_if({is_sprinting()})",
        distance_m=f"sum(player_speed) / {FRAMES_PER_SECOND}",
        top_speed_mps="max(player_speed)",
    )
    named_in_expr = (
        f"IF(player_name IS NULL, NULL, struct(match_date, {MATCH})) AS named_in"
    )
    enriched_totals = with_player_details(catalog.describe(totals))
    return enriched_totals.selectExpr(
        *totals.columns, "player_name", "match_date AS last_match_date", named_in_expr
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return aggregate(
        totals,
        [PLAYER_ID_COLUMN, "shard"],
        player_name="max_by(player_name, named_in)",
        **{
            name: f"sum({name})"
            for name in ("matches", "frames", "sprint_frames", "distance_m")
        },
        **{
            name: f"max({name})"
            for name in ("top_speed_mps", "last_match_date", "named_in", "load")
        },
    )
