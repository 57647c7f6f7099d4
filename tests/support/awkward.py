"""Synthetic tables for a small data directory that consists mostly of edge cases.

Distances and speeds are sampled from the rules' threshold values. Frames are duplicated, missing or
span block boundaries, players are duplicated or lack ids, and strings are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support.builders import document, frame, lower_keys, player

MATCHES = (7, 8, 12, 9_100_000_001)
FIRST_FRAMES = (-25, 470, 8170)
FRAMES_PER_SEGMENT = 60
NAMES = ("A. Norvek ", "Élan Straße", "élan strasse", "", None, "Z. Ulm")
NOON = datetime(2024, 2, 28, 12, tzinfo=UTC)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    frames = [
        lower_keys(record) | {"opta_match_id": match_id}
        for match_id in MATCHES
        for record in _make_frames(rng)
    ]
    rng.shuffle(frames)
    return {
        "tracking_frames": frames,
        "feed_lines": _make_feed_lines(rng),
        "match_documents": _documents(rng),
        "storage_files": _make_storage_files(rng),
        "performance_logs": _make_logs(rng),
        "run_requests": _make_run_requests(rng),
        "replay_requests": _make_replay_requests(rng),
        "tagged_events": _make_tags(rng),
        "legacy_rows": _make_legacy_rows(rng),
        "threshold_profiles": _make_profiles(),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases, chance: float = 0.04):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _make_frames(rng: Random, start_frames=FIRST_FRAMES) -> list[dict]:
    frames = []
    for period, start in (
        (period, start) for period in (1, 2) for start in start_frames
    ):
        carrier, ball, clock_offset = 0, (0.0, 0.0), 0.0
        for index in range(start, start + FRAMES_PER_SEGMENT):
            carrier = _maybe_edge_case(rng, carrier, *range(8), chance=0.15)
            boundary_xy = (
                rng.choice((-40, -36, -17.5, 0, 17.5, 20, 36)),
                rng.choice((-25, -11.5, 0, 11, 20.16)),
            )
            ball = _maybe_edge_case(
                rng, ball, tuple(map(float, boundary_xy)), (0.0, 0.0), chance=0.15
            )
            clock_offset -= _maybe_edge_case(rng, 0, 0.04, 0.3)
            lineups = [
                _make_lineup(rng, range(side, side + 4), carrier, ball)
                for side in (0, 4)
            ]
            record = frame(
                index,
                ball=ball,
                ball_speed=rng.choice((0.0, 5.19, 5.2, 5.2, 20.0, None)),
                period=period,
            )
            record |= {
                "gameClock": _maybe_edge_case(
                    rng, round(index / 25 + clock_offset, 2), None, chance=0.01
                ),
                "wallClock": _maybe_edge_case(
                    rng,
                    record["wallClock"] + round(1000 * clock_offset),
                    None,
                    chance=0.01,
                ),
                "live": _maybe_edge_case(rng, True, False, None, chance=0.1),
                "lastTouch": _maybe_edge_case(
                    rng, "home" if carrier < 4 else "away", None, "", "HOME"
                ),
                "ball": _maybe_edge_case(
                    rng, record["ball"], None, {"xyz": [1.0], "speed": 9.0}, chance=0.02
                ),
                "homePlayers": lineups[0],
                "awayPlayers": lineups[1],
            }
            frames += [record] * _maybe_edge_case(rng, 1, 0, 0, 2, 2, 3, chance=0.12)
    return frames + [rng.choice(frames)] * 40


def _make_lineup(
    rng: Random, shirts: range, carrier: int, ball: tuple[float, float]
) -> list | None:
    lineup = []
    for shirt in [
        *shirts,
        *_maybe_edge_case(rng, [], [shirts[0]], [shirts[carrier % 4]], chance=0.08),
    ]:
        near_offsets = (0.1, 0.8, 0.82, 0.85, 1.0, 1.5, 1.75)
        x_offset = rng.choice(
            near_offsets
            if shirt in (carrier, carrier + 5)
            else (1.5, 1.76, 5.0, 10.0, 25.0, 30.0)
        )
        y_offset = _maybe_edge_case(rng, 0, 8, 18)
        record = player(
            f"p{shirt}",
            ball[0] + x_offset,
            ball[1] + y_offset,
            opta_id=str(100 + shirt),
            number=shirt,
        )
        record["speed"] = rng.choice(
            (7.5, 8.0, 9.1) * 6 * (shirt % 2) + (0.2, 2.0, 4.0, 5.5, 7.0, None)
        )
        record["playerId"] = None if shirt % 4 == 3 else record["playerId"]
        bad_ids = (
            {"optaId": " 100"},
            {"optaId": "+101"},
            {"optaId": "x"},
            {"optaId": "9" * 20},
            {"playerId": ""},
        )
        null_ids = {"optaId": None, "playerId": None, "number": None}
        record |= _maybe_edge_case(
            rng,
            {},
            *bad_ids,
            null_ids,
            {"xyz": None},
            {"xyz": [3.0]},
            {"xyz": [None, 2.0]},
        )
        lineup += _maybe_edge_case(rng, [record], [], [None], chance=0.02)
    rng.shuffle(lineup)
    return _maybe_edge_case(rng, lineup, None, [], chance=0.02)


def _make_feed_lines(rng: Random) -> list[dict]:
    rows = []
    for name in (
        "7.ndjson",
        "g7.jsonl",
        "007.jsonl",
        "g8.jsonl",
        "21.ndjson",
        "22_draft.jsonl",
        "23.jsonl",
    ):
        frames = _make_frames(rng, (470,))
        frames += rng.sample(_make_frames(rng, (470,)), 15)
        for line_no, record in enumerate(frames, 1):
            text = json.dumps(
                record | _maybe_edge_case(rng, {}, {"note": {"playerId": 5}})
            )
            text = _maybe_edge_case(
                rng, text, text.replace('"optaId": "104"', '"optaId":104'), chance=0.5
            )
            bad_fields = (
                {"period": None},
                {"gameClock": "1.5"},
                {"frameIdx": 2.5},
                {"lastTouch": 1},
                {"ball": []},
            )
            bad_lines = ["", " \t", "503", text[:90], text + text, f"[{text}]"] + [
                json.dumps(record | field) for field in bad_fields
            ]
            rows.append(
                {
                    "file_name": name,
                    "line_no": line_no,
                    "line_text": _maybe_edge_case(rng, text, *bad_lines, chance=0.1),
                }
            )
    return rows + [{"file_name": "12.jsonl", "line_no": 1, "line_text": "feed paused"}]


def _documents(rng: Random) -> list[dict]:
    def make_squad(first_id: int) -> list:
        ids = [
            first_id,
            f" {first_id + 1} ",
            str(first_id + 2),
            "x",
            None,
            first_id + 3,
            100,
        ]
        positions = ("GK", "CB", "ST", "SUB", None)
        return [
            {
                "optaId": id_,
                "name": rng.choice(NAMES),
                "position": rng.choice(positions),
            }
            for id_ in ids
        ]

    contents = {
        "g7.json": document(
            homePlayers=[*make_squad(100), None, 4],
            awayPlayers=make_squad(104),
            pitchLength=105,
        ),
        "7_Metadata.json": document(description="IGNORED"),
        "8.json": json.dumps(document())[:-20],
        "g8.json": document(),
        "g12_Metadata.json": document(
            description=" : 2024-02-29 ",
            year=None,
            pitchWidth="?",
            homePlayers=make_squad(100),
        ),
        "21.json": document(
            year="2023",
            month="2",
            day="29",
            homePlayers=None,
            awayPlayers=make_squad(104),
        ),
        "021.json": document(description="  ", pitchLength=None),
        "30.json": document(description="A - B : 2024-1-2 : late", day=None),
        "31.json": "[]",
        "32.json": json.dumps(document()) + "}",
        "33.json": document(month=13, description="no colon "),
        "34_metadata.json": document(),
        "N.json": document(),
    }
    return [
        {
            "file_name": name,
            "json_text": (
                content if isinstance(content, str) else json.dumps(content, indent=1)
            ),
        }
        for name, content in contents.items()
    ]


def _make_storage_files(rng: Random) -> list[dict]:
    def make_entry(folder: str, name: str, **overrides) -> dict:
        size = rng.choice((12, 50, 100, 100, 150, 300, 301)) * 1_000_000
        magic_bytes = {"head_bytes": b"PAR1", "tail_bytes": b"PAR1"}
        return (
            {
                "folder": folder,
                "file_name": name,
                "size_bytes": size,
                "modified_at": NOON,
            }
            | magic_bytes
            | overrides
        )

    def make_maybe_corrupt_entry(folder: str, name: str) -> dict:
        corruptions = (
            {"size_bytes": 0},
            {"size_bytes": 11},
            {"head_bytes": None},
            {"tail_bytes": b"\0\0\0\0"},
        )
        return make_entry(
            folder, name, **_maybe_edge_case(rng, {}, *corruptions, chance=0.15)
        )

    intact_files = (
        "g7.parquet",
        "8.parquet",
        "12.parquet",
        "g9100000001.parquet",
        "23.parquet",
        "G5.parquet",
        "5.json",
    )
    feed_files = (
        "7.ndjson",
        "g7.jsonl",
        "007.jsonl",
        "g8.jsonl",
        "12.jsonl",
        "21.ndjson",
        "22_draft.jsonl",
        "23.jsonl",
    )
    return [
        *(make_entry("tracking", name) for name in intact_files + feed_files),
        make_entry(
            "tracking", "7.parquet", size_bytes=0, head_bytes=None, tail_bytes=None
        ),
        make_entry("tracking", "21.parquet", tail_bytes=b"cut!"),
        *(
            make_maybe_corrupt_entry("tracking", f"{match_id}.parquet")
            for match_id in range(40, 70)
        ),
        *(
            make_maybe_corrupt_entry("full", f"{match_id}_processed.parquet")
            for match_id in [*range(120), "007"]
        ),
        *(
            make_entry("mixed", name)
            for name in (
                "tracking_compacted.parquet",
                "1_processed.parquet",
                "x.parquet",
            )
        ),
        make_entry("other", "x.parquet"),
        make_entry("bare", "notes.txt"),
    ]


def _make_logs(rng: Random) -> list[dict]:
    tasks = (
        "resolve_tracking_source",
        "extract_rows",
        "save",
        "compact_batch",
        "match_total",
        "Save",
    )
    rows = [
        {
            "logged_at_utc": NOON
            + timedelta(hours=6 * rng.randrange(12), microseconds=rng.choice((-1, 0))),
            "run_id": f"run-{rng.randrange(25)}",
            "run_mode": _maybe_edge_case(
                rng, "multi_match", "single_match", chance=0.2
            ),
            "task_scope": rng.choice(("match", "match", "batch")),
            "task": _maybe_edge_case(rng, rng.choice(tasks), "multi_match_total"),
            "duration_seconds": rng.choice(
                (0.0, 0.0001, 0.0002, 0.1, 0.2, 0.3, 812.3456)
            ),
            "duration_text": "0.10s",
            "status": "success",
            "source_status": rng.choice((None, "reused_parquet")),
            "opta_match_id": rng.choice((None, -1, *MATCHES, 2**62 + 1)),
            "rows": rng.choice((None, 0, 1_500_000, 2_970_000)),
            "file_path": rng.choice(
                (None, "", 'D:\\new\\"feeds"\\7.jsonl', "/lake/é\n")
            ),
            "match_ids_csv": rng.choice((None, "", "7,8", "1,,x, 2,3," + "4" * 19)),
            "save": rng.choice((None, True, False)),
        }
        for _ in range(250)
    ]
    constant_duration_rows = [
        rows[0] | {"task": "steady", "rows": count} for count in (1, 2, 3)
    ]
    return (
        rows
        + rows[:30]
        + constant_duration_rows
        + [rows[0] | {"task": "once", "rows": 5}]
    )


def _make_run_requests(rng: Random) -> list[dict]:
    def make_match_ref() -> str | None:
        valid_ref = rng.choice(("7", " 007 ", "g8.parquet", "a/b/12.json", "41"))
        return _maybe_edge_case(
            rng,
            valid_ref,
            None,
            "",
            "G7",
            "7.jsonl.json",
            "7/",
            "999",
            "gg7",
            "\t7",
            "1" * 19,
            chance=0.15,
        )

    return [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "match_refs": [make_match_ref() for _ in range(rng.randrange(4))],
            "teams": _maybe_edge_case(
                rng, ["away", "away"], [], [None], ["home", "HOME"], chance=0.2
            ),
            "output_model": _maybe_edge_case(
                rng, rng.choice((None, "normalized")), "", "Normalized", chance=0.1
            ),
        }
        for request_id in range(60)
    ] + [{"request_id": 60, "requested_at": NOON, "match_refs": ["8"]}]


def _make_replay_requests(rng: Random) -> list[dict]:
    def make_request(replay_id: int) -> dict:
        start_frame = rng.choice(FIRST_FRAMES) + rng.randrange(-5, 40)
        start = start_frame / 25
        end = start_frame / 25 + rng.choice((-1, 0, 0.5, 2))
        window = rng.choice(
            (
                (None, None),
                (None, None),
                (start, end),
                (start, end),
                (start, None),
                (None, 21.0),
            )
        )
        return {
            "replay_id": replay_id,
            "opta_match_id": _maybe_edge_case(rng, rng.choice((7, *MATCHES)), 404),
            "period": rng.choice((1, 2)),
            "clock_start": window[0],
            "clock_end": window[1],
            "frame_start": start_frame,
            "frame_end": rng.choice(
                (
                    None,
                    None,
                    start_frame + 30,
                    start_frame + 520,
                    start_frame - 1,
                    start_frame,
                )
            ),
            "max_frames": rng.choice((0, 12, 250)),
            "step": rng.choice((-1, 1, 1, 2, 5)),
            "fps": rng.choice((0, 2, 2, 12, 25)),
            "only_live": rng.random() < 0.4,
            "ball_tail": rng.choice((0, 3, 2**31 - 1)),
            "focus_tail": rng.choice((-2, 2, 9)),
            "focus_opta_player_id": _maybe_edge_case(
                rng, None, 100, 107, 999, chance=0.3
            ),
            "focus_player_id": _maybe_edge_case(
                rng, None, "", "p0", "p5", "nobody", chance=0.4
            ),
            "focus_player_name": _maybe_edge_case(
                rng, None, "", " a. NORVEK", "ÉLAN STRASSE", " ", "?", chance=0.6
            ),
        }

    return [make_request(replay_id) for replay_id in range(90)]


def _make_tags(rng: Random) -> list[dict]:
    def make_tag(tag_id: int) -> dict:
        shirt = rng.randrange(8)
        clock = (rng.choice(FIRST_FRAMES) + rng.randrange(-30, 150) / 2) / 25
        return {
            "tag_id": tag_id,
            "opta_match_id": rng.choice(MATCHES),
            "period": rng.choice((1, 2)),
            "game_clock": _maybe_edge_case(rng, clock, None),
            "team": _maybe_edge_case(
                rng, "home" if shirt < 4 else "away", None, "HOME"
            ),
            "opta_player_id": _maybe_edge_case(rng, 100 + shirt, None),
            "action_type": rng.choice(
                ("pass", "pass", "shot", "clearance", "foul", None)
            ),
            "tagged_at": NOON,
        }

    tags = [make_tag(tag_id) for tag_id in range(300)]
    return (
        tags + tags[:20] + [tag | {"tag_id": -tag["tag_id"] - 1} for tag in tags[:60]]
    )


def _make_legacy_rows(rng: Random) -> list[dict]:
    rows = [
        {
            "opta_match_id": match_id,
            "team": team,
            "period": 1,
            "frame_id": index,
            "game_clock": _maybe_edge_case(rng, index / 25, None),
            "opta_id": _maybe_edge_case(rng, 100 if team == "home" else 104, None),
            "player_x": _maybe_edge_case(rng, 1.0, None, 40.0, chance=0.1),
            "player_y": 0.0,
            "player_speed": 3.0,
            "ball_x": 0.1,
            "ball_y": 0.0,
        }
        for match_id in (7, 55)
        for team in ("home", "away")
        for index in range(480, 520)
    ]
    return rows + rows[:3]


def _make_profiles() -> list[dict]:
    base_rule = {
        "start_distance_min": 0.8,
        "start_distance_max": 0.85,
        "min_speed": 5.2,
    }
    return [
        {"profile_name": "defaults"},
        {
            "profile_name": "it's blank",
            "possession_min_frames": 0,
            "event_rules": [{"name": " "}, {}, None],
        },
        {
            "profile_name": "ties",
            "possession_distance_m": 0.85,
            "possession_min_frames": 2,
            "persist_frames": 12,
            "event_rules": [
                base_rule | {"name": " Slow ", "frame_sequence": 9},
                base_rule | {"name": "STOß"},
                base_rule | {"name": "last"},
            ],
        },
        {
            "profile_name": "overlapping",
            "possession_distance_m": 10.0,
            "possession_min_frames": 7,
            "closest_frame": 1.75,
            "persist_frames": 0,
            "event_rules": [
                {"name": "any", "frame_sequence": 0},
                {"name": "hard", "min_speed": 20.0},
            ],
        },
    ]
