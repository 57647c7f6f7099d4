import sys
from itertools import product

import numpy as np
import pytest

from pitchframe.functions.file_names import (
    compacted_file_name,
    parse_match_id,
    typed_match_id,
)
from pitchframe.functions.measures import (
    SPEED_BAND_LABELS,
    frame_bucket,
    min_split,
    speed_band,
)
from pitchframe.functions.sql import text_literal
from pitchframe.functions.text import casefold_key, strip_whitespace, parse_bigint
from pitchframe.functions.zones import HOME_ZONES, mirrored, zone
from tests.support.builders import table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, schema: str, values: list) -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row[0]
            for row in table(spark, rows, schema).selectExpr(expression).collect()
        ]

    return evaluate_expression


def test_frame_bucket_rounds_down(evaluate):
    assert evaluate(
        frame_bucket(500), "frame_id int", [-501, -1, 0, 499, 500, None]
    ) == [-2, -1, 0, 0, 1, None]


def test_min_split(evaluate):
    clocks = [-0.1, 10.0, 299.999999, 300.0, 320.0, 1e300, None]
    assert evaluate(min_split(), "game_clock double", clocks) == [
        0,
        5,
        5,
        10,
        10,
        None,
        None,
    ]


def test_speed_band_upper_bounds_are_inclusive(evaluate):
    bounds = [0.2, 2.0, 4.0, 5.5, 7.0]
    actual = evaluate(
        speed_band(),
        "player_speed double",
        [*bounds, *(bound + 1e-9 for bound in bounds), None],
    )
    assert actual == [*SPEED_BAND_LABELS[:-1], *SPEED_BAND_LABELS[1:], None]


def expected_zone(x, y, length, width) -> str:
    if x is None or y is None:
        return "def_center"
    box_x, third_x = (float(length / 2 - np.float32(depth)) for depth in (16.5, 35))
    conditions = {
        "att_box": x >= box_x,
        "att_wide": x >= third_x,
        "mid_wide": x >= -third_x,
        "def_box": x <= -box_x,
    }
    band = next((name for name, is_met in conditions.items() if is_met), "def_wide")
    boundary_y = float(
        width / 2 - np.float32(13.84) if band.endswith("box") else width / 6
    )
    if abs(y) > boundary_y:
        return band + ("_left" if y < 0 else "_right")
    return {"att_wide": "att_halfspace", "mid_wide": "mid", "def_wide": "def"}.get(
        band, band
    ) + "_center"


@pytest.mark.parametrize("size", [(105, 68), (103.317, 66.4271)])
def test_zones_at_and_near_every_boundary(evaluate, size):
    length, width = map(np.float32, size)

    def sample_around(*bounds):
        return [None, 0.0] + [
            sign * float(bound) + offset
            for bound in bounds
            for sign in (1, -1)
            for offset in (-1e-9, 0, 1e-9)
        ]

    xs = sample_around(length / 2 - np.float32(16.5), length / 2 - 35, 70)
    ys = sample_around(width / 2 - np.float32(13.84), width / 6, 50)
    rows = [(x, y, float(length), float(width), "away") for x, y in product(xs, ys)]
    schema = "x double, y double, pitch_length float, pitch_width float, team string"
    expected = [expected_zone(x, y, length, width) for x, y in product(xs, ys)]

    assert set(expected) == set(HOME_ZONES)
    assert evaluate(zone("x", "y", team=None), schema, rows) == expected
    assert evaluate(zone("x", "y"), schema, rows) == [
        mirrored(label) for label in expected
    ]


def test_mirroring_swaps_ends_and_sides():
    labels = ("att_box_left", "mid_wide_right", "att_halfspace_center", "def_center")
    assert [*map(mirrored, labels)] == [
        "def_box_right",
        "mid_wide_left",
        "def_halfspace_center",
        "att_center",
    ]


def test_casefold_key_is_consistent_with_python_casefold(evaluate):
    letters = [
        letter
        for letter in map(chr, range(sys.maxunicode + 1))
        if letter.upper() != letter.lower()
    ]
    texts = sorted(
        {
            form
            for letter in letters
            for form in (letter, letter.casefold(), letter.upper())
        }
        | {"ΟΣ", "οσ"}
    )
    pairs = set(
        zip(
            evaluate(casefold_key("text"), "text string", texts),
            map(str.casefold, texts),
        )
    )
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({folded for _, folded in pairs})
    )


def test_strip_whitespace_removes_only_leading_and_trailing_whitespace(evaluate):
    assert evaluate(
        strip_whitespace("text"),
        "text string",
        ["\t a  b\N{NO-BREAK SPACE}\n", "  ", None],
    ) == ["a  b", "", None]


def test_parse_bigint_is_strict(evaluate):
    texts = ["7", "+7", "-07", str(2**63 - 1), str(2**63), " 7", "7\n", "7.0", "", None]
    assert (
        evaluate(parse_bigint("text"), "text string", texts)
        == [7, 7, -7, 2**63 - 1] + [None] * 6
    )


def test_match_id_parsing_is_consistent_between_spark_and_python(evaluate):
    valid = [
        "123",
        " 0123 ",
        "g123.parquet",
        "s3://example/feeds/123.jsonl",
        "123.json",
    ]
    invalid = [
        "",
        "G123",
        "123.JSONL",
        "123.jsonl.gz",
        "123/",
        "123\n",
        "12 3",
        "1" * 19,
    ]
    assert (
        evaluate(typed_match_id("text"), "text string", valid + invalid)
        == [123] * 5 + [None] * 8
    )
    assert {parse_match_id(value) for value in [123, *valid]} == {123}
    for text in invalid:
        with pytest.raises(ValueError):
            parse_match_id(text)


def test_compacted_file_name(evaluate):
    names = evaluate(
        compacted_file_name("out", "i", "n"),
        "i int, n int",
        [(1, 1), (1, 2), (2, 1), (1234, 1)],
    )
    assert names == [
        "out.parquet",
        "out_batch_001.parquet",
        "out_batch_002.parquet",
        "out_batch_1234.parquet",
    ]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", '"; --', "${env:HOME}", "é\n"]
)
def test_text_literal_round_trips_through_sql(evaluate, text):
    assert evaluate(text_literal(text), "unused int", [0]) == [text]
