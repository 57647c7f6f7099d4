import re
from dataclasses import replace

import pytest
import yaml

from pitchframe.schemas import HELPER_COLUMNS
from pitchframe.settings import (
    KICK_EVENTS,
    SHIPPED_SETTINGS_FILE,
    EventRule,
    EventRules,
    Possession,
    Settings,
    load_settings,
)
from pitchframe.sources.files import resolve_location


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(**sections):
        path = tmp_path / "settings.yaml"
        path.write_text(yaml.safe_dump(sections, sort_keys=False))
        return path

    return write_settings


def test_missing_file_or_keys_fall_back_to_base_settings(tmp_path, settings_file):
    base = Settings(
        frame_bucket_size=7, possession=Possession(2.0, 3), events=KICK_EVENTS
    )
    assert load_settings(tmp_path / "absent.yaml", base) == base
    merged = load_settings(
        settings_file(settings={"ball_possession": {"min_frames": "9"}, "zones": None}),
        base,
    )
    assert merged == replace(base, possession=Possession(2.0, 9))


def test_loads_bundled_settings():
    settings = load_settings(SHIPPED_SETTINGS_FILE)
    assert (settings.model, settings.save, settings.events) == (
        "denormalized",
        True,
        KICK_EVENTS,
    )
    assert settings.helpers == {
        "pitch_zone",
        "ball_zone",
        "frame_bucket",
        "player_ball_distance",
    }


@pytest.mark.parametrize(
    ("word", "is_on"),
    [
        *((word, True) for word in ("YES", " On", "true", "1", 1, None)),
        *((word, False) for word in ("No", "OFF", 0)),
    ],
)
def test_parses_boolean_flags(settings_file, word, is_on):
    settings = load_settings(
        settings_file(settings={"Process_Columns": {"min_split": word}})
    )
    assert ("min_split" in settings.helpers) == is_on


def test_inline_and_nested_rules_accept_key_aliases(settings_file):
    rules = {
        "Pass/Shot": {"SPEED": 5.2, "leaving_distance_m": 1.2},
        "x": {"name": "finish", "speed_m_s": 11},
    }
    inline = load_settings(
        settings_file(
            settings={"pattern": {"hold_frames": 3, "column_name": "kick", **rules}}
        )
    )
    nested = load_settings(
        settings_file(settings={"patterns": {"label_frames": 3, "events": rules}})
    )
    assert inline.events == nested.events
    assert inline.name_of("event_type") == "kick"
    assert inline.events.ranked() == [
        EventRule("finish", start_distance_max=0.2, min_speed=11),
        EventRule(
            "pass/shot", start_distance_max=0.2, leaving_distance=1.2, min_speed=5.2
        ),
    ]


def test_rules_rank_by_speed_then_distance_then_shortest_sequence_then_declaration_order():
    rules = (
        EventRule("fourth"),
        EventRule("fifth"),
        EventRule(" "),
        EventRule("third", frame_sequence=0),
        EventRule("second", leaving_distance=2),
        EventRule("first", leaving_distance=1, min_speed=1),
    )
    assert [rule.name for rule in EventRules(rules).ranked()] == [
        "first",
        "second",
        "third",
        "fourth",
        "fifth",
    ]


def test_sort_key_reflects_enabled_helpers_and_column_renames():
    no_helpers = Settings().without(*HELPER_COLUMNS)
    assert no_helpers.sort_columns == [
        "opta_match_id",
        "period",
        "team",
        "frame_id",
        "player_id",
    ]
    renamed = Settings(names={"pitch_zone": "area"}).without("ball_zone")
    assert renamed.cluster_columns == [
        "opta_match_id",
        "period",
        "team",
        "frame_bucket",
        "area",
    ]


@pytest.mark.parametrize(
    "faulty",
    [
        {"model": "wide"},
        {"frame_bucket_size": 0},
        {"output_name": "../up"},
        {"save": "perhaps"},
        {"zones": {"pitch_zone_column": "Team"}},
    ],
)
def test_invalid_settings_are_rejected(settings_file, faulty):
    with pytest.raises(ValueError):
        load_settings(settings_file(settings=faulty))


def test_resolve_location_applies_per_bucket_and_per_account_hadoop_options(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.assumed.role.arn", "general")
    session.conf.set("fs.s3a.bucket.special.assumed.role.arn", "special")
    session.conf.set(
        "fs.azure.sas.fixed.token.example.dfs.core.windows.net", "not-a-token"
    )
    assert [
        resolve_location(session, f"s3a://{name}/x").credentials["role_arn"]
        for name in ("other", "special")
    ] == [
        "general",
        "special",
    ]
    assert resolve_location(
        session, "abfss://box@example.dfs.core.windows.net/x"
    ).credentials == {"sas_token": "not-a-token"}
