"""Performance log reports. Each function takes the log records as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.operators.ordering import rank_rows
from pitchframe.schemas import LOG_FIELDS, MATCH
from pitchframe.sources.runlog import DEFAULT_ORDER, SHARE_SUFFIX

# Tasks that resolve a run's input, and tasks that write its output.
SOURCE_TASKS = (
    "discover_match_files",
    "build_compaction_batches",
    "resolve_tracking_source",
    "load_match_metadata",
)
SAVE_TASKS = ("save", "save_lazy_match", "compact_batch")

# Durations have four decimal places. Summing them as integer ticks is exact and order-independent.
_DURATION_TICKS = "BIGINT(rint(duration_seconds * 1e4))"
TOTAL_SECONDS = f"sum({_DURATION_TICKS}) / 1e4"


def rank_log_records(log: DataFrame) -> DataFrame:
    """Sort records by time, match and task, and add their rank in that order as `log_rank`."""
    return (
        rank_rows(log, DEFAULT_ORDER, "log_rank")
        .select("log_rank", *LOG_FIELDS)
        .orderBy("log_rank")
    )


def rank_slowest_tasks(log: DataFrame) -> DataFrame:
    """Rank the records of each match from slowest to fastest."""
    return rank_rows(
        log.filter(f"{MATCH} IS NOT NULL"), ["-duration_seconds"], "slow_rank", [MATCH]
    ).selectExpr(
        MATCH,
        "slow_rank",
        "run_id",
        "task",
        "duration_seconds",
        "rows AS row_count",
        "source_status",
        "file_path",
    )


def cost_per_task(log: DataFrame) -> DataFrame:
    """Return the execution count and mean and maximum duration per task, highest mean first."""
    return aggregate(
        log,
        ["task"],
        executions="count(*)",
        avg_seconds=f"round(CAST(sum({_DURATION_TICKS}) AS DECIMAL(19, 0)) / count(*)) / 1e4",
        max_seconds=f"max({_DURATION_TICKS}) / 1e4",
    ).orderBy(F.desc("avg_seconds"), "task")


def cost_per_match(log: DataFrame) -> DataFrame:
    """Return the total processing time per match across all runs, in descending order."""
    match_tasks = log.filter("task_scope = 'match' AND task <> 'match_total'")
    return aggregate(match_tasks, [MATCH], total_seconds=TOTAL_SECONDS).orderBy(
        F.desc("total_seconds"), MATCH
    )


def find_run_bottlenecks(log: DataFrame) -> DataFrame:
    """Identify the slowest phase of each run: source, transform or save."""
    phase_filters = {
        "source": f"task IN {SOURCE_TASKS!r}",
        "transform": f"task NOT IN {SOURCE_TASKS + SAVE_TASKS!r} AND NOT endswith(task, '_total')",
        "save": f"task IN {SAVE_TASKS!r}",
    }
    duration_exprs = {
        f"{phase}_seconds": f"sum(IF({condition}, {_DURATION_TICKS}, 0)) / 1e4"
        for phase, condition in phase_filters.items()
    }
    when_clauses = " ".join(
        f"WHEN {phase}_seconds THEN '{phase}'" for phase in phase_filters
    )
    runs = aggregate(log.distinct(), ["run_id"], **duration_exprs)
    return runs.selectExpr(
        "*",
        f"CASE greatest({', '.join(duration_exprs)}) {when_clauses} END AS bottleneck",
    )


def compaction_costs(log: DataFrame) -> DataFrame:
    """Return each batch compaction with its match ids and throughput, ranked by duration."""
    match_ids_expr = "regexp_extract_all(coalesce(match_ids_csv, ''), '(?<![^,])([0-9]{1,18})(?![^,])')"
    return rank_rows(
        log.filter("task = 'compact_batch'").distinct(),
        ["-duration_seconds"],
        "cost_rank",
    ).selectExpr(
        "run_id",
        "batch_index",
        "duration_seconds",
        f"CAST({match_ids_expr} AS array<bigint>) AS match_ids",
        "try_divide(rows, duration_seconds) AS rows_per_second",
        "cost_rank",
    )


def find_unfinished_runs(log: DataFrame) -> DataFrame:
    """Return runs that have no completion record, with the matches they started but didn't finish."""
    completions = log.filter(
        "task = 'multi_match_total' OR (task = 'match_total' AND run_mode = 'single_match')"
    )
    matches = aggregate(
        log,
        ["run_id", MATCH],
        latest="max(struct(logged_at_utc, task))",
        is_done="bool_or(task = 'match_total')",
    )
    return aggregate(
        matches.join(completions.select("run_id").distinct(), "run_id", "left_anti"),
        ["run_id"],
        last_logged_at="max(latest).logged_at_utc",
        last_task="max(latest).task",
        finished_matches=f"count(IF(is_done, {MATCH}, NULL))",
        open_matches=f"sort_array(collect_list(IF(is_done, NULL, {MATCH})))",
    )


def fit_cost_model(log: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on row count (in millions) per task, to estimate backfill time.

    Durations prorated by row count are excluded because they would fit perfectly by construction.
    """
    measured = log.filter(
        f"rows IS NOT NULL AND endswith(duration_text, '{SHARE_SUFFIX}') IS NOT TRUE"
    )
    samples = measured.distinct().selectExpr(
        "*", "rows / 1e6 AS x", "duration_seconds AS y"
    )
    row_count_varies = "min(rows) < max(rows)"
    return aggregate(
        samples,
        ["task"],
        samples="count(*)",
        seconds_per_million_rows=f"IF({row_count_varies}, regr_slope(y, x), NULL)",
        base_seconds=f"IF({row_count_varies}, regr_intercept(y, x), NULL)",
        r_squared=f"IF({row_count_varies} AND min(y) < max(y), regr_r2(y, x), NULL)",
    )
