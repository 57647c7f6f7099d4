"""Lossless fixed-point encoding of lineups to reduce shuffle size.

Positions and speeds make up most of the shuffled data. Tracking systems report them to two decimal places,
so they fit in two bytes instead of eight as integer hundredths. An array is encoded only if it round-trips
bit for bit. All other arrays are shuffled unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.sql import with_columns
from pitchframe.operators.players import is_packed

# Negative zero compares equal to zero, so detect it by the sign of its reciprocal.
_FITS_IN_HUNDREDTHS = (
    "v -> abs(v) <= 327.67D AND rint(v * 100) / 100 = v AND (v <> 0 OR pow(v, -1) > 0)"
)

# SQL per array column: (encodability check, flattened values, decode template).
_ARRAY_ENCODINGS = {
    "positions": (
        f"array_size(positions) > 0 AND forall(positions, xyz -> array_size(xyz) = 3 AND forall(xyz, {_FITS_IN_HUNDREDTHS}))",
        "flatten(positions)",
        """transform(sequence(0, array_size({0}) - 1, 3),
                     i -> array({0}[i] / 100D, {0}[i + 1] / 100D, {0}[i + 2] / 100D))""",
    ),
    "speeds": (
        f"forall(speeds, {_FITS_IN_HUNDREDTHS})",
        "speeds",
        "transform({0}, v -> v / 100D)",
    ),
}


def to_hundredths(lineups: DataFrame) -> DataFrame:
    """Move encodable arrays into columns of integer hundredths. Player rows are returned unchanged."""
    encodings = {
        name: sql
        for name, sql in _ARRAY_ENCODINGS.items()
        if is_packed(lineups) and name in lineups.columns
    }
    encoded_cols = {
        _encoded_column_name(
            name
        ): f"IF({is_encodable}, transform({values}, v -> SMALLINT(rint(v * 100))), NULL)"
        for name, (is_encodable, values, _) in encodings.items()
    }
    fallback_cols = {
        name: f"IF({_encoded_column_name(name)} IS NULL, {name}, NULL)"
        for name in encodings
    }
    return with_columns(with_columns(lineups, **encoded_cols), **fallback_cols)


def from_hundredths(lineups: DataFrame) -> DataFrame:
    """Decode the columns encoded by `to_hundredths`."""
    decoded_cols = {
        name: f"coalesce({name}, {decode_template.format(_encoded_column_name(name))})"
        for name, (_, _, decode_template) in _ARRAY_ENCODINGS.items()
        if _encoded_column_name(name) in lineups.columns
    }
    return with_columns(lineups, **decoded_cols).drop(
        *map(_encoded_column_name, decoded_cols)
    )


def _encoded_column_name(name: str) -> str:
    return f"{name}_in_hundredths"
