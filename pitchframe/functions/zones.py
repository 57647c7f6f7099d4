"""Pitch zones: five bands along the length of the pitch, each split into three lanes across its width."""

from __future__ import annotations

from pitchframe.functions.sql import float_literal
from pitchframe.settings import ZoneGeometry

# Zones from the home team's perspective. Rows run from attack to defence; columns are left, centre, right.
ZONE_GRID = (
    ("att_box_left", "att_box_center", "att_box_right"),
    ("att_wide_left", "att_halfspace_center", "att_wide_right"),
    ("mid_wide_left", "mid_center", "mid_wide_right"),
    ("def_wide_left", "def_center", "def_wide_right"),
    ("def_box_left", "def_box_center", "def_box_right"),
)
HOME_ZONES = tuple(label for band in ZONE_GRID for label in band)
DEFAULT_ZONE = "def_center"

_OPPOSITES = {"att": "def", "def": "att", "left": "right", "right": "left"}


def mirrored(label: str) -> str:
    """Return the zone label from the opposing team's perspective."""
    return "_".join(_OPPOSITES.get(word, word) for word in label.split("_"))


def zone(
    x: str, y: str, geometry: ZoneGeometry = ZoneGeometry(), team: str | None = "team"
) -> str:
    """Return a point's zone relative to the attacking direction of the row's `team`. Never null.

    With `team=None`, every row uses the home team's perspective. Requires the float columns
    `pitch_length` and `pitch_width`; zone boundaries are computed in single precision.
    """
    box_line = (
        f"FLOAT(pitch_length / 2) - {float_literal(geometry.penalty_box_depth_m)}"
    )
    third_line = (
        f"FLOAT(pitch_length / 2) - {float_literal(geometry.wide_channel_depth_m)}"
    )
    box_edge = (
        f"FLOAT(pitch_width / 2) - {float_literal(geometry.penalty_box_side_inset_m)}"
    )
    centre_edge = f"FLOAT(pitch_width / {float_literal(geometry.central_band_divisor)})"

    band = f"""CASE WHEN {x} >= {box_line} THEN 0 WHEN {x} >= {third_line} THEN 1
                    WHEN -{x} <= {third_line} THEN 2 WHEN -{x} < {box_line} THEN 3
                    WHEN {x} IS NOT NULL THEN 4 END"""
    lane_edge = f"IF({band} % 4 = 0, {box_edge}, {centre_edge})"
    lane = f"INT(-{y} <= {lane_edge}) * (1 + INT({y} > {lane_edge}))"
    zone_index = f"coalesce(3 * {band} + {lane}, {HOME_ZONES.index(DEFAULT_ZONE)})"

    team_offset = f"IF({team} = 'away', {len(HOME_ZONES)}, 0)" if team else "0"
    labels = HOME_ZONES + tuple(map(mirrored, HOME_ZONES))
    return f"get(array{labels!r}, {zone_index} + {team_offset})"
