"""Column names, keys and types that the jobs share."""

TEAMS = ("home", "away")

MATCH = "opta_match_id"
PERIOD_KEY = (MATCH, "period")
FRAME_KEY = (*PERIOD_KEY, "frame_id")
RAW_FRAME_KEY = (*PERIOD_KEY, "frameidx")

# A track is everything recorded about one player in one period.
TRACK_KEY = (*PERIOD_KEY, "team", "player_key")
UNKNOWN_PLAYER = "__unknown_player__"

FRAMES_PER_SECOND = 25
PLAYERS_PER_TEAM = 11

_FEED_PLAYERS = "array<struct<optaId:string,playerId:string,number:int,xyz:array<double>,speed:double>>"

# One camera frame, spelled as in the provider's feed.
FEED_FIELDS = {
    "period": "int",
    "frameIdx": "int",
    "gameClock": "double",
    "wallClock": "bigint",
    "live": "boolean",
    "lastTouch": "string",
    "ball": "struct<xyz:array<double>,speed:double>",
    "homePlayers": _FEED_PLAYERS,
    "awayPlayers": _FEED_PLAYERS,
}

# The same frame as jobs pass it around and store it.
FRAME_FIELDS = {name.lower(): kind.lower() for name, kind in FEED_FIELDS.items()}
FRAME_PAYLOAD = tuple(name for name in FRAME_FIELDS if name not in RAW_FRAME_KEY)

# Every column of the curated table, in table order.
CURATED_FIELDS = {
    MATCH: "bigint",
    "fixture": "string",
    "match_date": "date",
    "team": "string",
    "period": "tinyint",
    "frame_id": "int",
    "game_clock": "float",
    "min_split": "smallint",
    "wall_clock": "bigint",
    "live": "boolean",
    "last_touch": "string",
    "opta_player_id": "bigint",
    "player_id": "string",
    "player_name": "string",
    "player_position": "string",
    "player_number": "smallint",
    "player_x": "float",
    "player_y": "float",
    "player_z": "float",
    "player_speed": "float",
    "player_speed_band": "string",
    "ball_x": "float",
    "ball_y": "float",
    "ball_z": "float",
    "ball_speed": "float",
    "pitch_length": "float",
    "pitch_width": "float",
    "pitch_zone": "string",
    "ball_zone": "string",
    "frame_bucket": "int",
    "player_ball_distance": "float",
    "has_ball_possession": "boolean",
    "event_type": "string",
}

# Only the denormalized model has these.
DESCRIPTIVE_COLUMNS = ("fixture", "match_date", "player_name", "player_position")

# Derived columns, each of which the settings can switch off.
HELPER_COLUMNS = (
    "min_split",
    "player_speed_band",
    "pitch_zone",
    "ball_zone",
    "frame_bucket",
    "player_ball_distance",
    "has_ball_possession",
    "event_type",
)

CLUSTER_KEY = (*PERIOD_KEY, "team", "frame_bucket", "pitch_zone", "ball_zone")
WAREHOUSE_ORDER = (*CLUSTER_KEY, "frame_id", "player_id")

# One finished task in the performance log.
LOG_FIELDS = {
    "logged_at_utc": "timestamp",
    "run_id": "string",
    "run_mode": "string",
    MATCH: "bigint",
    "task_scope": "string",
    "task": "string",
    "duration_seconds": "double",
    "duration_text": "string",
    "rows": "bigint",
    "status": "string",
    "source_status": "string",
    "file_path": "string",
    "source_file_path": "string",
    "output_file_path": "string",
    "batch_index": "int",
    "match_count": "int",
    "match_ids_csv": "string",
    "teams": "string",
    "save": "boolean",
}


def quote_identifier(name: str) -> str:
    """A column name as SQL needs it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: dict[str, str]) -> str:
    """A schema string for the given names and types."""
    return ", ".join(
        f"{quote_identifier(name)} {kind}" for name, kind in fields.items()
    )


FRAME_SCHEMA = to_ddl({MATCH: "bigint", **FRAME_FIELDS})
# With the place in the source, which orders differing versions of one frame.
ORDERED_FRAME_SCHEMA = f"{FRAME_SCHEMA}, line_no bigint"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
BAD_LINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"
DOCUMENT_SCHEMA = "file_name string, json_text string"
LISTING_SCHEMA = (
    "folder string, file_name string, size_bytes bigint, modified_at timestamp, "
    "head_bytes binary, tail_bytes binary"
)
LOG_SCHEMA = to_ddl(LOG_FIELDS)
REPLAY_REQUEST_SCHEMA = (
    "replay_id bigint, opta_match_id bigint, period int, clock_start double, clock_end double, "
    "frame_start int, frame_end int, max_frames int, step int, fps int, only_live boolean, "
    "ball_tail int, focus_tail int, focus_opta_player_id bigint, focus_player_id string, "
    "focus_player_name string"
)
