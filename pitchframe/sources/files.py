"""List files and inspect Parquet footers on the executors.

Spark's built-in file sources skip empty files and can only read whole files. Detecting partial
output from an interrupted run requires listing empty files and reading just the header and footer
of the rest. This module does so with Arrow file systems, using the session's credentials.
"""

from __future__ import annotations

import json
import os
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# SQL expression for a row's input file name. Spark reports it URI-encoded.
SCANNED_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

S3_SCHEMES = ("s3", "s3a")
AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")

# Arrow file system arguments mapped to the equivalent Hadoop object store options.
S3_OPTIONS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "region": "fs.s3a.endpoint.region",
    "endpoint_override": "fs.s3a.endpoint",
}
AZURE_OPTIONS = {
    "account_key": "fs.azure.account.key",
    "sas_token": "fs.azure.sas.fixed.token",
    "client_id": "fs.azure.account.oauth2.client.id",
    "client_secret": "fs.azure.account.oauth2.client.secret",
    "tenant_id": "fs.azure.account.oauth2.client.endpoint",
}

# Maximum number of listing entries per Arrow record batch.
FILES_PER_LOT = 200

_MAGIC_BYTES = 4
_ENTRY_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_FOOTER_SCHEMA = pa.schema(
    {
        "head_bytes": pa.binary(),
        "tail_bytes": pa.binary(),
        "parquet_rows": pa.int64(),
        "parquet_schema": pa.string(),
        "parquet_note": pa.string(),
    }
)
_LISTING_ARROW_SCHEMA = pa.schema([*_ENTRY_SCHEMA, *_FOOTER_SCHEMA])

# The footer key where Spark stores its schema, and the column metadata key reported as `parquet_note`.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
NOTE_METADATA_KEY = "pitchframe.note"

SchemaPredicate = Callable[[pa.Schema], bool]


@dataclass(frozen=True)
class Location:
    """A path or URI and the credentials needed to open it from any process."""

    uri: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the path within it."""
        parts = urlsplit(self.uri, allow_fragments=False)
        path = parts.path.rstrip("/")
        if parts.scheme in ("", "file"):
            return arrow_fs.LocalFileSystem(), path
        if parts.scheme in S3_SCHEMES:
            return arrow_fs.S3FileSystem(**self.credentials), parts.netloc + path
        if parts.scheme in AZURE_SCHEMES:
            account = parts.hostname.split(".")[0]
            return (
                arrow_fs.AzureFileSystem(account, **self.credentials),
                parts.username + path,
            )
        return arrow_fs.FileSystem.from_uri(self.uri)


def resolve_location(spark: SparkSession, uri: str) -> Location:
    """Resolve a path and its credentials from the session. Paths without a scheme use the default file system."""
    if not urlsplit(uri).scheme:
        default_fs = _default_file_system(spark)
        uri = (
            os.path.abspath(uri)
            if default_fs.startswith("file:")
            else f"{default_fs.rstrip('/')}/{uri.lstrip('/')}"
        )
    parts = urlsplit(uri)
    credentials = {}
    if parts.scheme in S3_SCHEMES:
        prefix = f"fs.s3a.bucket.{parts.netloc}."
        credentials = _get_configured_options(
            spark, S3_OPTIONS, lambda option: option.replace("fs.s3a.", prefix)
        )
    elif parts.scheme in AZURE_SCHEMES:
        credentials = _get_configured_options(
            spark, AZURE_OPTIONS, lambda option: f"{option}.{parts.hostname}"
        )
        if "tenant_id" in credentials:
            credentials["tenant_id"] = urlsplit(credentials["tenant_id"]).path.split(
                "/"
            )[1]
    return Location(uri, credentials)


def _get_configured_options(
    spark: SparkSession, options: Mapping[str, str], to_scoped_key: Callable[[str], str]
) -> dict[str, str]:
    """Return options set on the session or cluster. As in Hadoop, per-bucket or per-account values take precedence."""
    configured = {}
    for name, option in options.items():
        keys = [
            prefix + key
            for key in (to_scoped_key(option), option)
            for prefix in ("", "spark.hadoop.")
        ]
        if value := next(
            filter(None, (spark.conf.get(key, None) for key in keys)), None
        ):
            configured[name] = value
    return configured


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, fs_path = resolve_location(spark, path).open()
    return fs.get_file_info(fs_path).type != arrow_fs.FileType.NotFound


def find_existing_names(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """Return the subset of `names` that exist under `root`, without listing the directory."""
    fs, fs_path = resolve_location(spark, root).open()
    infos = fs.get_file_info([f"{fs_path}/{name}" for name in names])
    return [
        name
        for name, info in zip(names, infos)
        if info.type != arrow_fs.FileType.NotFound
    ]


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in `path`. Runs on the driver, so use it only for small directories."""
    return sorted(
        info.base_name
        for info in _list_visible_entries(*resolve_location(spark, path).open())
    )


def list_names(
    spark: SparkSession,
    root: str,
    file_type: arrow_fs.FileType = arrow_fs.FileType.File,
) -> DataFrame:
    """List the name, size and modification time of each `file_type` entry in `root`, without opening files.

    Hidden entries (starting with a dot or an underscore) are skipped. Like all listing DataFrames
    in this module, the result is computed in a task and recomputed by every action.
    """
    location = resolve_location(spark, root)

    def list_entries(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _to_listing_entry(info)
                for info in _list_visible_entries(*location.open())
                if info.type == file_type
            ),
            _ENTRY_SCHEMA,
        )

    return spark.range(1, numPartitions=1).mapInArrow(
        list_entries, from_arrow_schema(_ENTRY_SCHEMA)
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files in `root` with their Parquet footer metadata (see `with_footers`)."""
    return with_footers(list_names(spark, root), root)


def with_footers(
    listing_df: DataFrame, root: str, schema_predicate: SchemaPredicate | None = None
) -> DataFrame:
    """Add Parquet footer metadata to a full or filtered `list_names` listing of `root`.

    Each `.parquet` file gets its first and last four bytes. The row count, schema and note are set
    only if the footer is readable and its schema satisfies `schema_predicate`.
    """
    location = resolve_location(listing_df.sparkSession, root)

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = location.open()
        entries = (entry for batch in batches for entry in batch.to_pylist())
        return _to_record_batches(
            (
                entry | _read_footer(fs, path, entry, schema_predicate)
                for entry in entries
            ),
            _LISTING_ARROW_SCHEMA,
        )

    return _repartition_across_cores(listing_df).mapInArrow(
        read_footers, from_arrow_schema(_LISTING_ARROW_SCHEMA)
    )


def list_subfolders(
    spark: SparkSession,
    root: str,
    folders_df: DataFrame | None = None,
    include_footers: bool = True,
) -> DataFrame:
    """Like `list_files`, for each `folder` directly under `root` or only those in the single-column `folders_df`."""
    location = resolve_location(spark, root)

    def list_folder_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = location.open()
        folders = (folder for batch in batches for folder in batch[0].to_pylist())
        entries = (
            _to_listing_entry(info, name)
            for name in folders
            for info in _list_visible_entries(fs, f"{path}/{name}")
            if info.is_file
        )
        return _to_record_batches(
            (
                entry | _read_footer(fs, path, entry) if include_footers else entry
                for entry in entries
            ),
            _LISTING_ARROW_SCHEMA,
        )

    if folders_df is None:
        folders_df = list_names(spark, root, arrow_fs.FileType.Directory).select(
            "file_name"
        )
    return _repartition_across_cores(folders_df).mapInArrow(
        list_folder_files, from_arrow_schema(_LISTING_ARROW_SCHEMA)
    )


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores, since the rows are tiny but each one requires a storage request."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _to_record_batches(
    entries: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched(entries, FILES_PER_LOT)
    )


def _list_visible_entries(
    fs: arrow_fs.FileSystem, path: str
) -> list[arrow_fs.FileInfo]:
    infos = fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))
    return [info for info in infos if info.base_name[0] not in "._"]


def _to_listing_entry(info: arrow_fs.FileInfo, folder: str = "") -> dict:
    return {
        "folder": folder,
        "file_name": info.base_name,
        "size_bytes": info.size,
        "modified_at": info.mtime,
    }


def _read_footer(
    fs: arrow_fs.FileSystem,
    root: str,
    entry: dict,
    schema_predicate: SchemaPredicate | None = None,
) -> dict:
    """Read a Parquet file's magic bytes and footer. I/O errors fail the task and are never treated as corruption."""
    if not entry["file_name"].endswith(".parquet"):
        return {}
    with fs.open_input_file(
        posixpath.join(root, entry["folder"], entry["file_name"])
    ) as file:
        if (size := file.size()) < 2 * _MAGIC_BYTES:
            return {}
        trailer = file.read_at(2 * _MAGIC_BYTES, size - 2 * _MAGIC_BYTES)
        magic_fields = {
            "head_bytes": file.read_at(_MAGIC_BYTES, 0),
            "tail_bytes": trailer[_MAGIC_BYTES:],
        }
        footer_size = int.from_bytes(trailer[:_MAGIC_BYTES], "little") + len(trailer)
        if (
            magic_fields["tail_bytes"] != magic_fields["head_bytes"]
            or footer_size > size
        ):
            return magic_fields
        footer = file.read_at(footer_size, size - footer_size)
    try:
        metadata = pq.read_metadata(pa.BufferReader(footer))
    except (pa.ArrowException, OSError):
        return magic_fields
    schema = metadata.schema.to_arrow_schema()
    if schema_predicate and not schema_predicate(schema):
        return magic_fields
    columns = json.loads((metadata.metadata or {}).get(_SPARK_SCHEMA_KEY, "{}")).get(
        "fields", ()
    )
    note = next(
        filter(
            None,
            (column.get("metadata", {}).get(NOTE_METADATA_KEY) for column in columns),
        ),
        None,
    )
    schema_string = ", ".join(f"{f.name}: {f.type}" for f in schema)
    return magic_fields | {
        "parquet_rows": metadata.num_rows,
        "parquet_schema": schema_string,
        "parquet_note": note,
    }
