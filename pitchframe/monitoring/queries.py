"""Performance log reports for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.monitoring import costs
from pitchframe.session import new_work_folder
from pitchframe.sources import runlog
from pitchframe.sources.tables import Tables

# Default query: compare source resolution costs to see if keeping Parquet instead of JSON Lines pays off.
SOURCE_COSTS_SQL = """
SELECT source_status,
       count(*) AS resolutions,
       count(DISTINCT opta_match_id) AS matches,
       round(sum(duration_seconds), 4) AS total_seconds,
       max(duration_seconds) AS max_seconds
FROM performance_logs
WHERE task = 'resolve_tracking_source'
GROUP BY source_status
ORDER BY total_seconds DESC
"""


def _read_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("performance_logs")


def _write_jsonl_log(spark: SparkSession, data_dir: str) -> str:
    """Write the directory's log records to a new JSON Lines log and return its path."""
    path = new_work_folder(spark, "performance-log")
    runlog.append_records(_read_log_table(spark, data_dir), path)
    return path


def read_performance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the log through JSON Lines and return its records in the default order."""
    return costs.rank_log_records(
        runlog.read_log(spark, _write_jsonl_log(spark, data_dir))
    )


def query_log_with_user_sql(
    spark: SparkSession, data_dir: str, sql: str = SOURCE_COSTS_SQL
) -> DataFrame:
    """Run user-supplied SQL against the log view. The default query reports cost by source status."""
    return runlog.query_log(spark, _write_jsonl_log(spark, data_dir), sql)


def log_slowest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged tasks of each match from slowest to fastest."""
    return costs.rank_slowest_tasks(_read_log_table(spark, data_dir))


def log_cost_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the execution count and mean and maximum duration per task."""
    return costs.cost_per_task(_read_log_table(spark, data_dir))


def log_cost_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total processing time per match across all runs."""
    return costs.cost_per_match(_read_log_table(spark, data_dir))


def log_run_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the slowest phase of each run: source, transform or save."""
    return costs.find_run_bottlenecks(_read_log_table(spark, data_dir))


def log_compaction_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch compactions with their match ids, ranked by duration."""
    return costs.compaction_costs(_read_log_table(spark, data_dir))


def log_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete runs and their unfinished matches so they can be restarted."""
    return costs.find_unfinished_runs(_read_log_table(spark, data_dir))


def fit_task_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of duration on row count for each task."""
    return costs.fit_cost_model(_read_log_table(spark, data_dir))
