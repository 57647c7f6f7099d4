"""Partitioned Parquet tables and their read, overwrite, append and upsert operations.

All writes use Spark's commit protocol: files are written to a staging directory and moved into
place once all tasks have succeeded, so a lost executor or failed job never exposes partial output.
An overwrite replaces only the partitions being written.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchframe.operators.lookup import Lookup
from pitchframe.schemas import MATCH, quote_identifier
from pitchframe.session import get_shuffle_partitions
from pitchframe.settings import ParquetLayout
from pitchframe.sources.files import find_existing_names, exists, list_subfolders

# Maximum number of partitions to select by explicit value, which avoids opening the others.
MAX_NAMED_PARTITIONS = 10_000

# Data files end in .parquet. Exclude *tmp.parquet files, which an interrupted copy may leave behind.
_IS_DATA_FILE = (
    "endswith(file_name, '.parquet') AND NOT endswith(file_name, 'tmp.parquet')"
)
_DATA_FILE_GLOB = "*{[^p],[^m]p,[^t]mp}.parquet"

# Characters that Spark escapes in partition directory names, and its placeholder for null values.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parquet_writer(
    df: DataFrame, layout: ParquetLayout = ParquetLayout()
) -> DataFrameWriter:
    """Return a writer with the layout's compression and row group size. Statistics are always written."""
    options = {
        "compression": layout.compression,
        "parquet.block.row.count.limit": layout.row_group_size,
    }
    return df.write.format("parquet").options(**options)


def save_new(
    df: DataFrame, path: str, layout: ParquetLayout = ParquetLayout()
) -> DataFrame:
    """Write `df` to a path that must not exist yet, then read it back."""
    parquet_writer(df, layout).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prune_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str] = (MATCH,)
) -> DataFrame:
    """Pre-filter `df` by the integer join keys in `keys_df` before an exact join. Some unmatched rows may remain.

    A join alone would require a full scan. Filters on literal values are pushed down, so the scan skips
    partitions and row groups. If there are too many values to list, filter on the first key's range instead.
    """
    key_rows = (
        keys_df.select(*keys)
        .dropna()
        .distinct()
        .limit(MAX_NAMED_PARTITIONS + 1)
        .collect()
    )
    if len(key_rows) > MAX_NAMED_PARTITIONS:
        min_key, max_key = keys_df.selectExpr(
            f"min({keys[0]})", f"max({keys[0]})"
        ).first()
        return df.filter(f"{keys[0]} BETWEEN {min_key} AND {max_key}")
    in_lists = {
        key: ", ".join(map(str, sorted({row[key] for row in key_rows}))) for key in keys
    }
    return df.filter(
        " AND ".join(
            f"{key} IN ({values or 'NULL'})" for key, values in in_lists.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with partition-level reads and overwrites, partitioned by match by default."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str = MATCH
    layout: ParquetLayout = ParquetLayout()

    def partition_path(self, value: object) -> str:
        return f"{self.path}/{self._folder_name(value)}"

    def exists(self, partition: object = None) -> bool:
        """Return whether the table, or the given partition, exists."""
        return exists(
            self.spark,
            self.path if partition is None else self.partition_path(partition),
        )

    def read(self, with_file: bool = False) -> DataFrame:
        """Read the table, returning no rows if it does not exist. `with_file` adds a `file_path` column."""
        return self._read([self.path] if self.exists() else [], with_file)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing the others."""
        folders = find_existing_names(
            self.spark, self.path, [self._folder_name(value) for value in values]
        )
        return self._read([f"{self.path}/{folder}" for folder in folders])

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in `df`."""
        if not self.exists():
            return self.read()
        partitions_df = df.select(self.partition_by).distinct()
        partition_rows = partitions_df.limit(MAX_NAMED_PARTITIONS + 1).collect()
        if len(partition_rows) > MAX_NAMED_PARTITIONS:
            return (
                Lookup.measure(partitions_df)
                .join_to(self.read(), [self.partition_by], "left_semi")
                .select(*self._names)
            )
        return self.read_partitions(value for (value,) in partition_rows)

    def files(
        self, partitions_df: DataFrame | None = None, footers: bool = True
    ) -> DataFrame:
        """List data files, including corrupt ones, in all partitions or only those in `partitions_df`.

        Partition values must be numbers or strings that Spark does not escape.
        """
        folders_df = (
            None
            if partitions_df is None
            else partitions_df.selectExpr(
                f"'{self.partition_by}=' || {self.partition_by}"
            ).distinct()
        )
        value_expr = rf"try_cast(regexp_extract(folder, r'\A{self.partition_by}=(.+)') AS {self._partition_type})"
        files_df = list_subfolders(self.spark, self.path, folders_df, footers).filter(
            _IS_DATA_FILE
        )
        return files_df.selectExpr("*", f"{value_expr} AS {self.partition_by}").filter(
            f"{self.partition_by} IS NOT NULL"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched.

        This does not repartition. Use `gathered` first unless `df` is already clustered by partition.
        """
        writer = parquet_writer(df, self.layout).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition_by).mode("overwrite").save(self.path)

    def add_partition(self, partition: object, df: DataFrame) -> None:
        """Write `df` to a partition that has no readers yet, preserving row order. Safe to retry."""
        parquet_writer(df, self.layout).mode("overwrite").save(
            self.partition_path(partition)
        )

    def replace_with_no_rows(self, partition: object) -> None:
        """Overwrite one partition with an empty DataFrame."""
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition_by)
        parquet_writer(empty_df, self.layout).mode("overwrite").save(
            self.partition_path(partition)
        )

    def empty_partitions_of(self, df: DataFrame) -> None:
        """Truncate the existing partitions listed in `df`. Intended for a small number of partitions."""
        for (partition,) in df.select(self.partition_by).toLocalIterator():
            if self.exists(partition):
                self.replace_with_no_rows(partition)

    def append(self, df: DataFrame) -> None:
        parquet_writer(df, self.layout).partitionBy(self.partition_by).mode(
            "append"
        ).save(self.path)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], split_expr: str | None = None
    ) -> None:
        """Insert new rows and replace existing rows with matching keys. Idempotent.

        `updates_df` is read three times, so it should be materialized. See `gathered` for `split_expr`.
        """
        unchanged_df = self.read_partitions_of(updates_df).join(
            updates_df, list(keys), "left_anti"
        )
        self.replace_partitions(
            self.gathered(unchanged_df.unionByName(updates_df), split_expr)
        )

    def gathered(self, df: DataFrame, split_expr: str | None = None) -> DataFrame:
        """Repartition by the partition column to avoid small files, while still splitting large partitions.

        By default, tasks are sized by bytes, so a single task could end up writing many tiny partitions.
        In that case, pass `split_expr`, a SQL expression that subdivides any partition that is large.
        """
        if split_expr is None:
            return df.hint("rebalance", self.partition_by)
        return df.repartition(
            get_shuffle_partitions(self.spark), self.partition_by, F.expr(split_expr)
        )

    def _folder_name(self, value: object) -> str:
        escaped = (
            _NULL_PARTITION
            if value is None
            else re.sub(
                _PARTITION_ESCAPE_PATTERN,
                lambda match: f"%{ord(match[0]):02X}",
                str(value),
            )
        )
        return f"{self.partition_by}={escaped}"

    def _read(self, paths: list[str], with_file: bool = False) -> DataFrame:
        if paths:
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            df = reader.parquet(*paths, pathGlobFilter=_DATA_FILE_GLOB)
        else:
            df = empty_dataframe(self.spark, self.schema).selectExpr(
                "*", "struct('' AS file_path) AS _metadata"
            )
        return df.selectExpr(
            *self._names, *(["_metadata.file_path"] if with_file else [])
        )

    @property
    def _names(self) -> list[str]:
        return [quote_identifier(name) for name in self._fields.names]

    @cached_property
    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @cached_property
    def _partition_type(self) -> str:
        return self._fields[self.partition_by].dataType.simpleString()


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table at `<folder>/table_name=<name>` with `df`, then read it back."""
    observation = Observation()
    output_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
        "table_name", F.lit(name)
    )
    tables = PartitionedTable(df.sparkSession, folder, output_df.schema, "table_name")
    tables.replace_partitions(output_df)
    if not observation.get["rows"]:
        tables.replace_with_no_rows(name)
    return df.sparkSession.read.schema(df.schema).parquet(tables.partition_path(name))
