"""Join a large table to a lookup table that is usually small but grows with the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.session import materialize_with_metric

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a measured upper bound on its size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, table: DataFrame) -> Lookup:
        """Materialize a table of scalar columns and measure its size in the same pass."""
        string_lengths = [
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in table.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join(
            [f"{ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L", *string_lengths]
        )
        materialized_df, size_bytes = materialize_with_metric(
            table, F.expr(f"coalesce(sum({row_bytes}), 0)")
        )
        return cls(materialized_df, size_bytes)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def narrowed(self, subset_df: DataFrame) -> Lookup:
        """Return a lookup over a subset of this table's rows or columns, reusing its size bound."""
        return Lookup(subset_df, self.size_bytes)

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        salted_keys: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Join `df` (the left side) to this table, using a broadcast join if it is small, else a shuffle join.

        Pass `salted_keys` if `df` may be skewed on the join keys. It holds the join keys plus
        additional columns of `df` that act as a salt. The table is then replicated for each
        salt value present, and the shuffle uses the salted key.

        Also pass `num_partitions` if `df` is already partitioned by id on the last column of `salted_keys`.
        The table is then co-partitioned with it, so `df` is not reshuffled.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        if salted_keys is None:
            return df.join(self.table, list(join_keys), how)
        replicated_df = salted_keys.distinct().join(self.table, list(join_keys))
        if num_partitions:
            replicated_df = replicated_df.repartitionById(
                num_partitions, salted_keys.columns[-1]
            )
        return df.join(replicated_df.hint("shuffle_hash"), salted_keys.columns, how)

    def join_spread(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        salt_expr: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run `join_to`, salting the join keys of `df` with the non-null SQL expression `salt_expr`."""
        salted_df = df.selectExpr("*", f"{salt_expr} AS piece")
        return self.join_to(
            salted_df, join_keys, how, salted_df.select(*join_keys, "piece")
        ).drop("piece")
