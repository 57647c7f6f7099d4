"""Helpers for writing DataFrame transformations with SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_literal(value: str) -> str:
    """Quote a string as a SQL literal. Also escapes `$` to prevent Spark's `${name}` variable substitution."""
    return (
        "'"
        + value.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def float_literal(value: float) -> str:
    """Format a threshold as a 32-bit FLOAT literal.

    Measures are stored as floats. Comparing them with a double threshold would promote them to
    double, so a stored 0.85 would no longer satisfy `<= 0.85`.
    """
    return f"FLOAT(DOUBLE('{float(value)!r}'))"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns from SQL expressions, dropping any existing columns with the same names."""
    if not columns:
        return rows
    replaced_columns = ", ".join(name for name in rows.columns if name in columns)
    star_expr = f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
    return rows.selectExpr(
        star_expr, *[f"{sql} AS {name}" for name, sql in columns.items()]
    )


def aggregate(rows: DataFrame, keys: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group by the key columns and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
    )


def once(expr: str) -> str:
    """Wrap `expr` so it is evaluated once per row, regardless of downstream references.

    Predicate pushdown inlines an expression into every filter on its result, which is expensive for JSON
    parsing. Spark does not inline through a generator, so the value is exploded from a one-element array.
    """
    return f"explode(array({expr}))"
