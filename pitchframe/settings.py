"""Curation settings: immutable defaults with overrides from a YAML file."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any, TypeVar

import yaml

from pitchframe.schemas import (
    CLUSTER_KEY,
    CURATED_FIELDS,
    DESCRIPTIVE_COLUMNS,
    HELPER_COLUMNS,
    WAREHOUSE_ORDER,
)

MODELS = ("normalized", "denormalized")

SHIPPED_SETTINGS_FILE = Path(__file__).parent / "conf" / "shipped.yaml"
CLUB_SETTINGS_FILE = Path(__file__).parent / "conf" / "club.yaml"


@dataclass(frozen=True)
class Pitch:
    """Default pitch dimensions, used when match metadata does not provide them."""

    length_m: float = 105.0
    width_m: float = 68.0


@dataclass(frozen=True)
class ZoneGeometry:
    """Zone boundaries, measured from the goal lines and touchlines."""

    penalty_box_depth_m: float = 16.5
    wide_channel_depth_m: float = 35.0
    penalty_box_side_inset_m: float = 13.84
    central_band_divisor: float = 6.0


@dataclass(frozen=True)
class SpeedBands:
    """The inclusive upper bound of each speed band, slowest first."""

    standing_max_m_s: float = 0.2
    walking_max_m_s: float = 2.0
    jogging_max_m_s: float = 4.0
    running_max_m_s: float = 5.5
    high_speed_running_max_m_s: float = 7.0


@dataclass(frozen=True)
class Possession:
    """Possession thresholds: a player must be within `distance_m` of the ball for `min_frames` consecutive frames."""

    distance_m: float = 1.75
    min_frames: int = 5


@dataclass(frozen=True)
class EventRule:
    """Rule matching a touch within a distance range, followed by the ball leaving within `frame_sequence` frames."""

    name: str
    frame_sequence: int = 5
    start_distance_min: float = 0.0
    start_distance_max: float | None = None
    leaving_distance: float = 1.5
    min_speed: float = 0.0


@dataclass(frozen=True)
class EventRules:
    """Event rules that share one label column, and the number of frames a label persists."""

    rules: tuple[EventRule, ...] = ()
    closest_frame: float = 0.2
    persist_frames: int = 1

    def ranked(self) -> list[EventRule]:
        """Return the named rules with defaults applied, in priority order (highest `min_speed` first)."""
        normalized_rules = [
            replace(
                rule,
                name=rule.name.strip().casefold(),
                frame_sequence=max(rule.frame_sequence, 1),
                start_distance_max=(
                    self.closest_frame
                    if rule.start_distance_max is None
                    else rule.start_distance_max
                ),
            )
            for rule in self.rules
            if rule.name.strip()
        ]
        return sorted(
            normalized_rules,
            key=lambda rule: (
                -rule.min_speed,
                -rule.leaving_distance,
                rule.frame_sequence,
            ),
        )


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet write options.

    Each batch is one file. The exception is a partially filled last batch, which the next run will
    rewrite: it is split into up to `max_parts_per_batch` consecutive parts to keep small runs fast.
    """

    row_group_size: int = 250_000
    compression: str = "zstd"
    target_compacted_file_size_mb: float = 300
    max_parts_per_batch: int = 8

    @property
    def target_bytes(self) -> int:
        return round(self.target_compacted_file_size_mb * 1_000_000)


@dataclass(frozen=True)
class Settings:
    """Configuration for the curated table.

    `helpers` holds the enabled helper columns. `names` maps canonical helper column names to
    their output names where the two differ.
    """

    model: str = "normalized"
    save: bool = False
    output_name: str = "tracking_compacted"
    frame_bucket_size: int = 500
    pitch: Pitch = Pitch()
    zones: ZoneGeometry = ZoneGeometry()
    speed_bands: SpeedBands = SpeedBands()
    possession: Possession = Possession()
    events: EventRules = EventRules()
    parquet: ParquetLayout = ParquetLayout()
    helpers: frozenset[str] = frozenset(HELPER_COLUMNS)
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.model not in MODELS:
            raise ValueError(f"Unknown model {self.model!r}; choose from {MODELS}.")
        if self.frame_bucket_size < 1:
            raise ValueError("frame_bucket_size must be at least 1.")
        if not re.fullmatch(r"\w[\w.-]*", self.output_name, re.ASCII):
            raise ValueError(
                f"output_name must be a plain file name, not {self.output_name!r}."
            )
        if unknown := (self.helpers | set(self.names)) - set(HELPER_COLUMNS):
            raise ValueError(f"Unknown helper columns: {sorted(unknown)}.")
        if len({self.name_of(column).lower() for column in self.columns}) < len(
            self.columns
        ):
            raise ValueError("Two columns would be stored under the same name.")

    def name_of(self, column: str) -> str:
        """Return the output name of a canonical column."""
        return self.names.get(column, column)

    def without(self, *helpers: str) -> Settings:
        """Return a copy with the given helper columns disabled."""
        return replace(self, helpers=self.helpers - set(helpers))

    @property
    def columns(self) -> list[str]:
        """The canonical names of the curated columns, in table order."""
        excluded = set(HELPER_COLUMNS) - self.helpers
        if self.model == "normalized":
            excluded.update(DESCRIPTIVE_COLUMNS)
        return [column for column in CURATED_FIELDS if column not in excluded]

    @property
    def stored_fields(self) -> dict[str, str]:
        """The output names and types of the curated columns."""
        return {self.name_of(column): CURATED_FIELDS[column] for column in self.columns}

    @property
    def sort_columns(self) -> list[str]:
        """The output columns used to sort warehouse files."""
        return [
            self.name_of(column) for column in WAREHOUSE_ORDER if column in self.columns
        ]

    @property
    def cluster_columns(self) -> list[str]:
        """The leading sort columns, to be used as the clustering key of a warehouse table."""
        return [
            self.name_of(column) for column in CLUSTER_KEY if column in self.columns
        ]


KICK_RULE = EventRule(
    "pass/shot/clearance",
    frame_sequence=8,
    start_distance_min=0.8,
    start_distance_max=0.85,
    min_speed=5.2,
)
KICK_EVENTS = EventRules((KICK_RULE,), closest_frame=0.85, persist_frames=5)

# Presets for the two standard fact tables, with all helper columns enabled.
LEAN = Settings(events=KICK_EVENTS)
ANALYST = replace(LEAN, model="denormalized")

# Cheaper variants of the analyst table that skip event detection, or both event and possession detection.
WITH_POSSESSION = ANALYST.without("event_type")
ROW_HELPERS_ONLY = WITH_POSSESSION.without("has_ball_possession")

# Alternative keys accepted in a settings file, mapped to their canonical names.
_ALIASES = {
    "process_columns": "derived_columns",
    "pattern": "patterns",
    "closest_frame_m": "closest_frame",
    "hold_frames": "persist_frames",
    "label_frames": "persist_frames",
    "start_distance_min_m": "start_distance_min",
    "start_distance_max_m": "start_distance_max",
    "leaving_distance_m": "leaving_distance",
    "speed": "min_speed",
    "speed_m_s": "min_speed",
}

# The settings section and key that override each helper column's name.
_NAME_KEYS = {
    "player_speed_band": ("speed_bands", "column_name"),
    "pitch_zone": ("zones", "pitch_zone_column"),
    "ball_zone": ("zones", "ball_zone_column"),
    "player_ball_distance": ("player_ball_distance", "column_name"),
    "has_ball_possession": ("ball_possession", "column_name"),
    "event_type": ("patterns", "column_name"),
}

# Accepted boolean strings (case-insensitive).
_TRUE_VALUES = ("true", "yes", "y", "on", "1")
_FALSE_VALUES = ("false", "no", "n", "off", "0")

_Section = TypeVar("_Section")


def _parse_bool(value: Any) -> bool:
    normalized = str(value).strip().lower()
    if normalized not in _TRUE_VALUES + _FALSE_VALUES:
        raise ValueError(f"{value!r} is neither on nor off.")
    return normalized in _TRUE_VALUES


_PARSERS_BY_TYPE = {
    "bool": _parse_bool,
    "int": int,
    "float": float,
    "float | None": float,
    "str": str,
}


def _normalize_section(section: Any) -> dict[str, Any]:
    """Lowercase the keys of a YAML mapping, resolve aliases and drop null values."""
    pairs = section.items() if isinstance(section, Mapping) else ()
    lowercased = (
        (str(key).lower(), value) for key, value in pairs if value is not None
    )
    return {_ALIASES.get(key, key): value for key, value in lowercased}


def apply_overrides(base: _Section, section: Any) -> _Section:
    """Return a copy of the dataclass `base` with scalar fields overridden by `section`. Nulls are ignored."""
    overrides = _normalize_section(section)
    scalar_fields = (
        f for f in fields(base) if f.type in _PARSERS_BY_TYPE and f.name in overrides
    )
    return replace(
        base,
        **{f.name: _PARSERS_BY_TYPE[f.type](overrides[f.name]) for f in scalar_fields},
    )


def _parse_event_rules(base: EventRules, section: Any) -> EventRules:
    """Parse rules from the mappings under `events`, falling back to the mappings in the section itself."""
    if not isinstance(section, Mapping):
        return base
    events = _normalize_section(section).get("events")
    configs = (events if isinstance(events, Mapping) else section).items()
    rules = [
        apply_overrides(EventRule(str(name)), config)
        for name, config in configs
        if isinstance(config, Mapping)
    ]
    return replace(apply_overrides(base, section), rules=tuple(rules))


def read_settings_file(path: str | Path) -> dict[str, Any]:
    """Read a YAML settings file and return its top-level sections."""
    return yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}


def load_settings(path: str | Path, base: Settings = Settings()) -> Settings:
    """Override `base` with the `settings` section of a YAML file. Return `base` if the file is missing."""
    if not Path(path).exists():
        return base
    config = _normalize_section(read_settings_file(path).get("settings"))
    flags = _normalize_section(config.get("derived_columns"))
    names = {
        column: _normalize_section(config.get(section)).get(key)
        for column, (section, key) in _NAME_KEYS.items()
    }
    return replace(
        apply_overrides(base, config),
        pitch=apply_overrides(base.pitch, config.get("pitch_defaults")),
        zones=apply_overrides(base.zones, config.get("zones")),
        speed_bands=apply_overrides(base.speed_bands, config.get("speed_bands")),
        possession=apply_overrides(base.possession, config.get("ball_possession")),
        events=_parse_event_rules(base.events, config.get("patterns")),
        parquet=apply_overrides(base.parquet, config.get("parquet")),
        helpers=frozenset(
            name
            for name in HELPER_COLUMNS
            if _parse_bool(flags.get(name, name in base.helpers))
        ),
        names={
            **base.names,
            **{column: str(name) for column, name in names.items() if name},
        },
    )
