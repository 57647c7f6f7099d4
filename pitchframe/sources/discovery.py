"""Match discovery and input file selection, based only on file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.functions.file_names import processed_match_id, source_match_id
from pitchframe.functions.sql import aggregate, text_literal
from pitchframe.operators.lookup import Lookup
from pitchframe.operators.ordering import number_rows
from pitchframe.schemas import MATCH

# A Parquet file begins and ends with these magic bytes, and has a four-byte footer length between them.
PARQUET_MAGIC = "PAR1"
MIN_PARQUET_BYTES = 12

# Source formats and export kinds, each in descending order of preference.
SOURCE_FORMATS = ("parquet", "jsonl", "ndjson")
EXPORT_KINDS = ("compacted", "processed", "other")


def with_validity(listing_df: DataFrame) -> DataFrame:
    """Add `problem` and `is_valid` columns by checking each file's size and Parquet magic bytes.

    If the listing includes footer metadata, files with an unparseable footer are also invalid.
    """
    is_unparsed = (
        "parquet_rows IS NULL" if "parquet_rows" in listing_df.columns else "false"
    )
    problem = f"""CASE WHEN size_bytes < {MIN_PARQUET_BYTES} THEN 'too_small'
                       WHEN NOT head_bytes <=> BINARY('{PARQUET_MAGIC}') THEN 'bad_header'
                       WHEN NOT tail_bytes <=> BINARY('{PARQUET_MAGIC}') OR {is_unparsed} THEN 'bad_footer' END"""
    return listing_df.selectExpr(
        "*", f"{problem} AS problem", "problem IS NULL AS is_valid"
    )


def check_parquet_files(listing_df: DataFrame) -> DataFrame:
    """Return one row per Parquet file with its validation result."""
    return with_validity(
        listing_df.filter("endswith(file_name, '.parquet')")
    ).selectExpr(
        "folder", "file_name", "is_valid", "problem", "size_bytes / 1e6 AS size_mb"
    )


def source_files(listing_df: DataFrame) -> DataFrame:
    """Filter a tracking directory listing to source files and add the match id parsed from each file name."""
    return listing_df.selectExpr("*", f"{source_match_id()} AS {MATCH}").filter(
        f"{MATCH} IS NOT NULL"
    )


def find_matches(listing_df: DataFrame) -> DataFrame:
    """Return one row per match that has a source, with its file names and `run_order` by ascending match id."""
    matches_df = aggregate(
        source_files(listing_df),
        [MATCH],
        file_names="sort_array(collect_list(file_name))",
    )
    return number_rows(matches_df, [MATCH], "run_order")


def source_candidates(listing_df: DataFrame) -> DataFrame:
    """Return one row per match, with a struct per format describing its first file in name order."""
    schema_expr = (
        "parquet_schema" if "parquet_schema" in listing_df.columns else "STRING(NULL)"
    )
    candidate = (
        f"struct(file_name, size_bytes, modified_at, is_valid, {schema_expr} AS layout)"
    )
    agg_exprs = {
        fmt: f"min({candidate}) FILTER (WHERE endswith(file_name, '.{fmt}'))"
        for fmt in SOURCE_FORMATS
    }
    return aggregate(with_validity(source_files(listing_df)), [MATCH], **agg_exprs)


def choose_sources(listing_df: DataFrame) -> DataFrame:
    """Select one source file per match, preferring valid Parquet and falling back to JSON Lines.

    `source_bytes` is the size used to plan runs. `layout` is the schema of a Parquet source, if the
    listing includes it.
    """
    source = "IF(parquet.is_valid, parquet, coalesce(jsonl, ndjson))"
    status_suffix = "IF(parquet IS NULL, '', '_invalid_parquet')"
    return source_candidates(listing_df).selectExpr(
        MATCH,
        f"{source}.file_name AS source_file",
        f"""CASE WHEN parquet.is_valid THEN 'reused_parquet'
                 WHEN jsonl IS NOT NULL THEN 'streamed_jsonl' || {status_suffix}
                 WHEN ndjson IS NOT NULL THEN 'streamed_ndjson' || {status_suffix}
                 ELSE 'unreadable' END AS source_status""",
        "coalesce(parquet.size_bytes, jsonl.size_bytes, ndjson.size_bytes) AS source_bytes",
        f"{source}.layout AS layout",
        f"{source}.modified_at AS modified_at",
    )


def valid_processed_files(listing_df: DataFrame) -> DataFrame:
    """Return the valid per-match export files with their match ids."""
    valid_df = with_validity(listing_df).filter("is_valid")
    files_df = valid_df.selectExpr(
        "folder", f"{processed_match_id()} AS {MATCH}", "file_name", "size_bytes"
    )
    return files_df.filter(f"{MATCH} IS NOT NULL")


def choose_export_files(listing_df: DataFrame, compacted_prefix: str) -> DataFrame:
    """Select the files to scan in each export directory.

    Compacted and per-match files contain the same rows, so only the most preferred kind in each
    directory is kept. A directory with no Parquet files produces one row of kind 'none'.
    """
    preference = f"""CASE WHEN NOT endswith(file_name, '.parquet') THEN NULL
                          WHEN startswith(file_name, {text_literal(compacted_prefix)}) THEN 0
                          WHEN endswith(file_name, '_processed.parquet') THEN 1 ELSE 2 END"""
    files_df = with_validity(listing_df).selectExpr("*", f"{preference} AS preference")
    folder_lookup = Lookup.measure(
        aggregate(files_df, ["folder"], best="min(preference)")
    )
    selected_df = (
        folder_lookup.join_spread(files_df, ["folder"], "hash(file_name) & 255")
        .filter("preference = best")
        .selectExpr(
            "folder", "file_name", f"array{EXPORT_KINDS!r}[best] AS kind", "is_valid"
        )
    )
    no_parquet_df = folder_lookup.table.filter("best IS NULL").selectExpr(
        "folder", "'none' AS kind"
    )
    return selected_df.unionByName(no_parquet_df, allowMissingColumns=True)
