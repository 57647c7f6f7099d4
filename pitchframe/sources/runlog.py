"""The performance log: an append-only directory of JSON Lines files, with one record per finished task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from functools import reduce
from time import perf_counter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pitchframe.functions.sql import text_literal
from pitchframe.schemas import LOG_FIELDS, LOG_SCHEMA, MATCH, TEAMS
from pitchframe.sources.files import exists

LOG_VIEW = "performance_logs"
DEFAULT_ORDER = ("logged_at_utc", f"coalesce({MATCH}, -1)", "task")

# Appended to `duration_text` when the duration is prorated from a multi-match job rather than measured.
SHARE_SUFFIX = " (share)"

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": False,
}


def append_records(records_df: DataFrame, path: str) -> None:
    """Append records to a log. Each append writes to its own subdirectory, so runs can log concurrently."""
    records_df.select(*LOG_FIELDS).write.options(**_JSON_OPTIONS).json(
        f"{path}/{uuid4().hex}"
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log directory or file and register it as the temporary view `performance_logs`."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no performance log at {path}.")
    reader = spark.read.schema(LOG_SCHEMA).options(
        recursiveFileLookup=True, timeZone="UTC", mode="FAILFAST"
    )
    log_df = reader.json(path)
    log_df.createOrReplaceTempView(LOG_VIEW)
    return log_df


def query_log(spark: SparkSession, path: str, sql: str | None = None) -> DataFrame:
    """Run SQL against the `performance_logs` view. By default, return all records in chronological order."""
    read_log(spark, path)
    return spark.sql(
        sql or f"SELECT * FROM {LOG_VIEW} ORDER BY {', '.join(DEFAULT_ORDER)}"
    )


class RunLog:
    """Buffers the records of one run and flushes them to the log after each stage."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_mode: str = "multi_match",
        teams: Sequence[str] = TEAMS,
        save: bool = True,
    ) -> None:
        self.run_id = uuid4().hex
        self._started = perf_counter()
        self._spark = spark
        self._path = path
        self._shared = {
            "run_id": self.run_id,
            "run_mode": run_mode,
            "teams": ",".join(teams),
            "save": save,
        }
        self._pending: list[DataFrame] = []

    @property
    def elapsed(self) -> float:
        """Seconds since the run started."""
        return perf_counter() - self._started

    @contextmanager
    def timing(
        self, scope: str, task: str, **fields: object
    ) -> Iterator[dict[str, object]]:
        """Time and log a task, yielding mutable keyword arguments for `add`. Failures are flushed immediately."""
        start_time = perf_counter()
        try:
            yield fields
        except Exception:
            # Don't let a logging failure mask the original exception.
            with suppress(Exception):
                self.add(
                    scope,
                    task,
                    perf_counter() - start_time,
                    **fields | {"status": "failed"},
                )
                self.flush()
            raise
        self.add(scope, task, perf_counter() - start_time, **fields)

    def add(
        self,
        scope: str,
        task: str,
        seconds: float,
        subjects: DataFrame | None = None,
        **fields: object,
    ) -> None:
        """Buffer one record, or one per row of `subjects`, whose columns populate the log fields.

        Spark processes all matches together, so per-match durations cannot be measured. If `subjects`
        has a `share` column, `seconds` is prorated by it and `duration_text` is marked accordingly.
        """
        df = self._spark.range(1, numPartitions=1) if subjects is None else subjects
        duration_expr, suffix = f"{float(seconds)}D", ""
        if "share" in df.columns:
            duration_expr = f"{duration_expr} * share"
            suffix = SHARE_SUFFIX
        text_expr = f"format_string('%.2fs{suffix}', {duration_expr})"
        constants = {
            "logged_at_utc": datetime.now(UTC),
            "task_scope": scope,
            "task": task,
            "status": "success",
        }
        field_exprs = {
            name: text_literal(str(value))
            for name, value in (self._shared | constants | fields).items()
        }
        field_exprs |= {
            "duration_seconds": f"round({duration_expr}, 4)",
            "duration_text": text_expr,
        }
        field_exprs |= {name: name for name in df.columns}
        select_exprs = [
            f"CAST({field_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in LOG_FIELDS.items()
        ]
        self._pending.append(df.selectExpr(*select_exprs))

    def flush(self) -> None:
        """Append the buffered records to the log and clear the buffer."""
        if self._pending:
            append_records(
                reduce(DataFrame.union, self._pending).hint("rebalance"), self._path
            )
            self._pending = []
