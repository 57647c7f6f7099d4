"""Helpers for inspecting the shuffles in a job's physical plans."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession


def get_shuffle_columns(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrames a job writes, checkpoints or returns."""
    df_class = type(spark.range(0))
    plan_buffer = StringIO()
    stdout_lock = Lock()
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture_plan(df: DataFrame) -> DataFrame:
        with stdout_lock, redirect_stdout(plan_buffer):
            df.explain("formatted")
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(capture_plan(df)))
        )
        if (result_df := job()) is not None:
            capture_plan(result_df)
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput (.*)", plan_buffer.getvalue())
    ]


def count_player_row_shuffles(
    spark: SparkSession, job: Callable[[], DataFrame | None]
) -> int:
    """Count a job's shuffles at the grain of one row per player and frame."""
    return sum(
        bool(columns & {"player_x", "player_id"})
        for columns in get_shuffle_columns(spark, job)
    )
