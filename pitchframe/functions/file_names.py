"""Naming conventions for source, metadata and export files."""

from __future__ import annotations

import re

_MATCH_ID = "([0-9]{1,18})"
_MATCH_INPUT_PATTERN = (
    rf"(?s)\A *(?:.*/)?g?{_MATCH_ID}(?:\.(?:jsonl|ndjson|parquet|json))? *(?!.)"
)

# Metadata file name patterns, highest priority first. N is a placeholder for the match id.
METADATA_NAME_PATTERNS = (
    "N.json",
    "gN.json",
    "N_SecondSpectrum_Metadata.json",
    "gN_SecondSpectrum_Metadata.json",
    "N_Metadata.json",
    "gN_Metadata.json",
)


def _extract_match_id(text: str, pattern: str) -> str:
    return f"BIGINT(nullif(regexp_extract({text}, r'{pattern}'), ''))"


def source_match_id(file_name: str = "file_name") -> str:
    """The match of a source file such as `g123.parquet`; null for any other name."""
    return _extract_match_id(file_name, rf"\Ag?{_MATCH_ID}\.(?:parquet|jsonl|ndjson)\z")


def feed_match_id(file_name: str = "file_name") -> str:
    """Extract the match id from a JSON Lines file name such as `123.jsonl`; null for any other name."""
    return _extract_match_id(file_name, rf"\Ag?{_MATCH_ID}\.(?:jsonl|ndjson)\z")


def feed_priority(file_name: str = "file_name") -> str:
    """Return a sort key that orders a match's JSON Lines files from highest to lowest priority."""
    return f"struct(endswith({file_name}, '.ndjson'), {file_name})"


def processed_match_id(file_name: str = "file_name") -> str:
    """The match of a per-match export such as `123_processed.parquet`; null for any other name."""
    return _extract_match_id(file_name, rf"\A{_MATCH_ID}_processed\.parquet\z")


def metadata_priority(file_name: str = "file_name") -> str:
    """Return the 1-based index of the matching pattern in `METADATA_NAME_PATTERNS`, or 0 if none matches."""
    return f"array_position(array{METADATA_NAME_PATTERNS!r}, regexp_replace({file_name}, '{_MATCH_ID}', 'N'))"


def metadata_match_id(file_name: str = "file_name") -> str:
    """Extract the match id from a metadata file name; null for any other name."""
    return f"IF({metadata_priority(file_name)} > 0, {_extract_match_id(file_name, _MATCH_ID)}, NULL)"


def typed_match_id(text: str) -> str:
    """Extract the match id from a user-supplied id, file name or path; null if there is none."""
    return _extract_match_id(text, _MATCH_INPUT_PATTERN)


def parse_match_id(value: object) -> int:
    """Parse a Python value using the `typed_match_id` rules. Raise ValueError if it has no match id."""
    regex_match = re.match(_MATCH_INPUT_PATTERN, str(value))
    if not regex_match:
        raise ValueError(
            f"{value!r} is neither a match id nor the name of a match file."
        )
    return int(regex_match[1])


def compacted_file_name(base_name: str, batch_index: str, match_count: str) -> str:
    """Build a compacted output's file name. The batch suffix is omitted only for a first batch with one match."""
    suffix = f"IF({batch_index} = 1 AND {match_count} = 1, '', format_string('_batch_%03d', {batch_index}))"
    return f"'{base_name}' || {suffix} || '.parquet'"
