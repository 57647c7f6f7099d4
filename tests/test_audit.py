"""Tests for the curated table's data quality checks, using synthetic frames and hand-computed failure counts."""

import pytest

from pitchframe import ANALYST, curate
from pitchframe.plans.audit import audit
from pitchframe.session import materialize
from tests.support.builders import make_catalog, document, frame, frames_table, player


@pytest.fixture
def failures(spark):
    """Audit frames against match 1's metadata, giving (checked rows, failed rows, failed frames) per failed check."""

    def run_audit(
        match_frames: list[dict] | dict[int, list[dict]],
    ) -> dict[str, tuple[int, int, int]]:
        catalog = make_catalog(spark, {"1.json": document()}).load()
        results = audit(
            materialize(curate(frames_table(spark, match_frames), catalog, ANALYST)),
            catalog,
        ).collect()
        assert len(results) == 7
        return {
            result.test_name: tuple(result[2:])
            for result in results
            if result.failed_rows
        }

    return run_audit


def test_rows_on_pitch_boundary_or_with_nulls_pass(failures):
    on_corner = player(x=-51.0, y=33.5)
    null_position = player() | {"xyz": None}
    assert (
        failures(
            [
                frame(0, [on_corner]),
                frame(1, [null_position], lastTouch=None),
                frame(0, period=2),
            ]
        )
        == {}
    )


def test_all_duplicates_of_identified_player_fail_grain_check(failures):
    unidentified = player(None, opta_id=None, number=None)
    frames = [frame(-1)] * 3 + [
        frame(15),
        frame(16, [player(), player()]),
        frame(17, [unidentified, unidentified]),
    ]
    assert failures(frames) == {
        "repeated_grain": (14, 8, 2),
        "unidentified_player": (14, 2, 1),
    }


def test_row_can_fail_multiple_checks(failures):
    home = [
        player("stranger", x=51.5, opta_id="999"),
        player("guest", y=-34.0, opta_id="527"),
    ]
    assert failures([frame(0, home, lastTouch="HOME"), frame(1, lastTouch="")]) == {
        "unlisted_player": (5, 1, 1),
        "wrong_team": (5, 1, 1),
        "off_pitch": (5, 2, 1),
        "bad_last_touch": (5, 5, 2),
    }


def test_missing_metadata_flags_all_players_as_unlisted(failures):
    assert failures({2: [frame(0)]}) == {
        "missing_metadata": (2, 2, 1),
        "unlisted_player": (2, 2, 1),
    }
