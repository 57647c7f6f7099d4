"""SQL expressions for normalizing and parsing strings and JSON."""

from __future__ import annotations

# Field where `parse_strict_json` stores the raw text of records that don't match the schema.
CORRUPT_RECORD_COLUMN = "_malformed"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return rf"regexp_replace({text}, r'(?U)\A\s++|(?<!\s)\s++\z', '')"


def casefold_key(text: str) -> str:
    """Build a key that is equal for two strings if and only if their full Unicode case foldings are equal.

    Lowercasing then uppercasing matches case folding (for example, ß equals SS), except that it would
    also equate the dotless i with i. That letter is replaced with a Unicode noncharacter between the
    two calls, which also stops the Spark optimizer from collapsing them into one.
    """
    return f"upper(replace(lower({text}), '\N{LATIN SMALL LETTER DOTLESS I}', '{chr(0xFFFF)}'))"


def parse_bigint(text: str) -> str:
    """Parse an optional sign followed by digits as a BIGINT; null for any other input or on overflow."""
    return rf"IF({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS BIGINT), NULL)"


def parse_double(text: str) -> str:
    """Parse a numeric string as a DOUBLE; null for any other input."""
    return rf"IF({text} RLIKE r'\A[-+0-9.eE ]+\z', try_cast({text} AS DOUBLE), NULL)"


def parse_strict_json(text: str, schema: str) -> str:
    """Parse JSON into a struct, rejecting the single quotes, NaN and Infinity that Spark allows by default."""
    options = f"'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}'"
    return (
        f"from_json({text}, '{schema}, {CORRUPT_RECORD_COLUMN} string', map({options}))"
    )


def is_single_json_object(text: str) -> str:
    """Check whether `text` is a single JSON object with no trailing content.

    `from_json` stops after the first value, so on its own it would accept two concatenated objects.
    Wrapping the text in an array turns trailing content into a parse error or a second element.
    """
    return rf"(btrim({text}, ' \t\r\n') LIKE '{{%}}' AND json_array_length('[' || {text} || ']') <=> 1)"
