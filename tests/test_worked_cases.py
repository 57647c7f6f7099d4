"""Tests for queries on small synthetic scenarios with hand-calculated expected results."""

from datetime import UTC, datetime
from math import hypot

import pytest
from pytest import approx

from pitchframe.analysis import queries as analysis
from pitchframe.marts import queries as marts
from pitchframe.monitoring import queries as monitoring
from pitchframe.plans import queries as plans
from tests.support.builders import (
    frames_at_distances,
    as_text,
    document,
    frame,
    lower_keys,
    player,
    write_tables,
)


@pytest.fixture
def scene(spark, tmp_path):
    """Provide a factory that writes match 1 frames and other tables, then returns a query runner with sorted output."""

    def create_scenario(frames: list[dict], **tables: list[dict]):
        frame_records = [
            {"opta_match_id": 1} | lower_keys(raw_frame) for raw_frame in frames
        ]
        data_dir = write_tables(tmp_path, {"tracking_frames": frame_records, **tables})

        def run_query(query, columns: str, where: str = "true") -> list[tuple]:
            df = query(spark, data_dir).filter(where).select(*columns.split())
            return [tuple(row) for row in df.orderBy(*df.columns).collect()]

        return run_query

    return create_scenario


def metadata(**overrides) -> list[dict]:
    return [{"file_name": "1.json", "json_text": as_text(document(**overrides))}]


def test_analysis_queries_on_single_frame(scene):
    """The ball is on the centre spot. The players are 5, 15, 10 and 30 m from it; the last has no name."""
    home = [player("h1", 3, 4, speed=2), player("h2", -9, 12, speed=4, opta_id="315")]
    away = [
        player("a1", 6, 8, speed=6, opta_id="527"),
        player("a2", 18, -24, speed=1, opta_id="528"),
    ]
    squad = [{"name": "A. Norvek", "optaId": 314}, {"name": "B. Ostrel", "optaId": 315}]
    run_query = scene(
        [frame(0, home, away)], match_documents=metadata(homePlayers=squad)
    )

    assert run_query(analysis.dataset_coverage, "row_count min_match max_match") == [
        (4, 1, 1)
    ]
    assert run_query(
        analysis.nearest_distance_per_team, "team nearest_player_to_ball_m"
    ) == [("away", 10), ("home", 5)]
    shape_cols = "team team_width_m team_depth_m team_centroid_x_m team_centroid_y_m"
    assert run_query(analysis.team_shape_by_bucket, shape_cols) == [
        ("away", 12, 32, 12, -8),
        ("home", 12, 8, -3, 8),
    ]
    assert run_query(analysis.inter_team_compactness, "centroid_distance_m") == [
        (approx(hypot(15, 16)),)
    ]
    occupancy_cols = "team ball_zone player_rows avg_player_ball_distance_m players_in_possession_radius"
    assert run_query(analysis.ball_zone_occupancy, occupancy_cols) == [
        ("away", "mid_center", 2, 20, 0),
        ("home", "mid_center", 2, 10, 0),
    ]
    support_cols = "player_name avg_distance_to_ball_m avg_player_speed_mps frames_within_5m frames_within_10m"
    assert run_query(analysis.player_support_profile, support_cols) == [
        (None, 30, 1, 0, 0),
        ("A. Norvek", 5, 2, 1, 1),
        ("B. Ostrel", 15, 4, 0, 0),
        ("T. Soulith", 10, 6, 0, 1),
    ]
    lane_cols = "player_name off_ball_frames avg_lane_offset_m same_lane_frames adjacent_lane_frames"
    assert run_query(analysis.off_ball_support, lane_cols) == [
        ("A. Norvek", 1, 4, 1, 0),
        ("B. Ostrel", 1, 12, 0, 1),
    ]
    assert run_query(analysis.off_ball_preview, "preview_rank player_name") == [
        (1, "B. Ostrel"),
        (2, "A. Norvek"),
    ]
    (overload,) = run_query(analysis.overloads_and_counterpress, "*")
    assert overload[5:] == ("home", 1, 1, 1, 0, 0, 12, 8, 12, 32, 3, 3.5)


def test_pitch_control_leaves_tied_cells_unassigned(scene):
    """The grid has x from -20 to 20 and y of -9, 0 and 9. The column at x = 10 is equidistant from both players."""
    run_query = scene(
        [frame(0, [player(x=-10)], [player("a1", x=30)])],
        match_documents=metadata(pitchLength=100, pitchWidth=60),
    )
    margins = [
        hypot(x + 10, y) - hypot(x - 30, y)
        for x in (-20, -10, 0, 10, 20)
        for y in (-9, 0, 9)
    ]
    control_cols = "home_controlled_cells away_controlled_cells avg_home_advantage_m"
    assert run_query(analysis.pitch_control_grid, control_cols) == [
        (9, 3, approx(sum(margins) / 15))
    ]


def test_queries_handle_duplicate_dead_ball_and_missing_frames(scene):
    sprint_frame = frame(1, [player(x=3, speed=8)])
    dead_ball_frame = frame(2, [player(x=3, y=4, speed=8)], live=False)
    run_query = scene(
        [
            frame(0, [player()]),
            sprint_frame,
            sprint_frame,
            dead_ball_frame,
            frame(4, [player(x=10)]),
        ]
    )

    movement_cols = (
        "frame_id time_delta live_time_delta step_m distance_so_far_m is_sprint"
    )
    assert run_query(marts.player_movement, movement_cols, "team = 'home'") == [
        (0, None, None, None, 0, False),
        (1, 0.04, 0.04, 3, 3, True),
        (2, 0.04, 0, 4, 7, True),
        (4, None, None, None, 7, False),
    ]
    speed_band_cols = "player_speed_band min_split frames seconds distance_m time_share"
    assert run_query(marts.speed_band_splits, speed_band_cols, "team = 'home'") == [
        ("sprinting", 5, 1, 0.04, 0.32, 1 / 3),
        ("walking_low_speed", 5, 2, 0.08, 0.08, 2 / 3),
    ]
    assert run_query(plans.frame_quality_report, "*") == [
        (1, 1, 5, 4, 1, 1, 1, 0, 0, 4)
    ]
    assert run_query(
        plans.warehouse_sort_index,
        "team pitch_zone row_count max_frame_id first_position last_row_group",
    ) == [
        ("away", "def_halfspace_center", 5, 4, 0, 0),
        ("home", "mid_center", 5, 4, 5, 0),
    ]


def test_sprints_require_five_frames_above_seven_metres_per_second(scene):
    speeds = [8] * 5 + [7] * 3 + [7.5, 9, 7.5, 7.5, 7.5] + [None] + [8] * 4
    run_query = scene(
        [frame(index, [player(speed=speed)]) for index, speed in enumerate(speeds)]
    )
    assert run_query(
        marts.sprint_efforts,
        "start_frame end_frame top_speed_mps distance_m recovery_frames",
    ) == [
        (0, 4, 8, approx(1.6), None),
        (8, 12, 9, approx(1.56), 3),
    ]


def test_single_pass_under_pressure(scene):
    """h1 holds the ball for five frames, then h2, 10 m away. a1 stands midway, and a2 is 2 m from h1."""
    home = [player("h1"), player("h2", 6, 8)]
    away = [player("a1", 3, 4), player("a2", 0, -2)]
    frames = [frame(i, home, away) for i in range(5)] + [
        frame(i, home, away, (6, 8)) for i in range(10, 15)
    ]
    profiles = [
        {"profile_name": "usual"},
        {"profile_name": "wide", "possession_distance_m": 2.0},
    ]
    run_query = scene(frames, threshold_profiles=profiles)

    pressure = run_query(
        marts.pressure_on_carrier,
        "player_key nearest_opponent nearest_opponent_m pressing_players",
    )
    assert pressure == [("h1", "a2", 2, 2)] * 5 + [("h2", "a1", 5, 1)] * 5
    assert run_query(
        marts.pass_network, "team passer receiver passes avg_length_m"
    ) == [("home", "h1", "h2", 1, 10)]
    # The passer's centrality converges to the fixed point s = 0.15 / 2 + 0.85 * (1 - s) / 2.
    assert run_query(
        marts.pass_network_centrality,
        "player_key centrality passes_made passes_received",
    ) == [
        ("h1", approx(20 / 57), 1, 0),
        ("h2", approx(37 / 57), 0, 1),
    ]
    sweep = run_query(
        marts.sweep_possession_thresholds,
        "profile_name possession_rows runs agreeing_rows contested_frames",
    )
    assert sweep == [("usual", 10, 2, 10, 0), ("wide", 15, 3, 10, 5)]


def test_zone_transitions_and_progression_value(scene):
    """From the half space the ball goes back once, into the box once, and is lost once."""
    frames = [frame(index, ball=(x, 0)) for index, x in enumerate([0, 25, 0, 25, 45])]
    run_query = scene(
        [*frames, frame(10, ball=(25, 0)), frame(11, ball=(25, 0), lastTouch="away")]
    )
    assert run_query(marts.ball_zone_transitions, "from_zone to_zone moves share") == [
        ("att_halfspace_center", "att_box_center", 1, 1 / 3),
        ("att_halfspace_center", "lost", 1, 1 / 3),
        ("att_halfspace_center", "mid_center", 1, 1 / 3),
        ("mid_center", "att_halfspace_center", 2, 1),
    ]
    assert run_query(marts.zone_progression_value, "ball_zone reach_chance moves") == [
        ("att_box_center", 1, 0),
        ("att_halfspace_center", approx(0.5), 3),
        ("mid_center", approx(0.5), 2),
    ]


def test_aligns_tags_to_frames_and_scores_event_profiles(scene):
    """A kick at frame 0. One tag is between frames, one (another player's) just within tolerance, one outside it."""
    base_tag = {"opta_match_id": 1, "period": 1, "team": "home", "action_type": "pass"}
    tags = [
        base_tag | {"tag_id": tag_id, "game_clock": clock, "opta_player_id": player_id}
        for tag_id, clock, player_id in [
            (1, 0.02, 314),
            (1, 0.02, 314),
            (2, 0.58, 999),
            (3, 9.0, 314),
        ]
    ]
    profiles = [
        {"profile_name": "kicks", "event_rules": [{"name": "kick"}]},
        {"profile_name": "none"},
    ]
    run_query = scene(
        frames_at_distances([0.1, 2, 2]),
        tagged_events=tags,
        threshold_profiles=profiles,
    )

    aligned = run_query(
        marts.align_tags_to_frames, "tag_id frame_id offset_ms ball_x player_x"
    )
    assert aligned == [
        (1, 0, -20, 0, 0.1),
        (2, 2, -500, 0, None),
        (3, None, None, None, None),
    ]
    assert run_query(marts.score_event_profiles, "*") == [
        ("kicks", 1, 1, 2, 1, 1, 0.5),
        ("none", 0, 0, 2, 0, None, 0),
    ]


def test_monitoring_reports_for_finished_and_unfinished_runs(scene):
    columns = (
        "run_id",
        "task_scope",
        "task",
        "opta_match_id",
        "duration_seconds",
        "rows",
        "match_ids_csv",
    )
    records = [
        ("done", "match", "sort", 1, 0.5),
        ("done", "match", "save", 1, 3.0, 1_000_000),
        ("done", "match", "match_total", 1, 3.5),
        ("done", "batch", "compact_batch", None, 4.0, 1_000, "1,x,22"),
        ("done", "pipeline", "multi_match_total", None, 8.0),
        ("stopped", "match", "load_match_metadata", 2, 5.0),
        ("stopped", "match", "save", 2, 5.0, 2_000_000),
    ]
    timestamps = [
        {"logged_at_utc": datetime(2020, 5, 1, hour, tzinfo=UTC)}
        for hour in range(len(records))
    ]
    run_query = scene(
        [],
        performance_logs=[
            ts | dict(zip(columns, record)) for ts, record in zip(timestamps, records)
        ],
    )

    slowest_tasks = run_query(
        monitoring.log_slowest_tasks, "opta_match_id slow_rank duration_seconds"
    )
    assert slowest_tasks == [(1, 1, 3.5), (1, 2, 3), (1, 3, 0.5), (2, 1, 5), (2, 1, 5)]
    assert run_query(monitoring.log_cost_per_task, "*", "task = 'save'") == [
        ("save", 2, 4, 5)
    ]
    assert run_query(monitoring.log_cost_per_match, "*") == [(1, 3.5), (2, 10)]
    assert run_query(monitoring.log_run_bottlenecks, "*") == [
        ("done", 0, 0.5, 7, "save"),
        ("stopped", 5, 0, 5, "source"),
    ]
    assert run_query(
        monitoring.log_compaction_costs, "match_ids rows_per_second cost_rank"
    ) == [([1, 22], 250, 1)]
    unfinished_runs = run_query(
        monitoring.log_unfinished_runs, "run_id last_task finished_matches open_matches"
    )
    assert unfinished_runs == [("stopped", "save", 0, [2])]
    assert run_query(monitoring.fit_task_cost_model, "*") == [
        ("compact_batch", 1, None, None, None),
        ("save", 2, approx(2), approx(1), approx(1)),
    ]
