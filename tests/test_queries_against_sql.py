"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from pitchframe.crosscheck import SqlStatements
from tests.support.builders import collect_column
from tests.support.compare import compare_all, connect
from tests.support.limits import TINY_LIMITS, lowered

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "analysis",
    "replay",
    "marts",
    "monitoring",
)
STATEMENTS = SqlStatements()
QUERIES = {
    name: query
    for module in (
        import_module(f"pitchframe.{package}.queries") for package in PACKAGES
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and name in STATEMENTS
}

# The data directory fixture and limit overrides for each scenario.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "as_if_large": ("awkward_dir", TINY_LIMITS),
    "empty": ("empty_dir", {}),
}

# One representative query for each block usage pattern.
BLOCK_BASED_QUERIES = (
    "possession_flags",
    "release_events",
    "curate_denormalized",
    "upgrade_legacy_rows",
    "player_movement",
    "ranked_event_labels",
    "sweep_possession_thresholds",
)


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Return the SQL comparison result for each query selected in this test session."""
    dir_fixture, limits = SCENARIOS[request.param]
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    queries = {name: query for name, query in QUERIES.items() if name in selected}
    with lowered(spark, limits):
        return compare_all(
            spark, queries, STATEMENTS.compose, request.getfixturevalue(dir_fixture)
        )


@pytest.mark.parametrize(
    ("name", "cost"),
    [("log_cost_per_task", "avg_seconds"), ("log_cost_per_match", "total_seconds")],
)
def test_costs_are_sorted_descending(spark, split_dir, name, cost):
    costs = collect_column(QUERIES[name](spark, split_dir), cost)
    assert costs == sorted(costs, reverse=True)
