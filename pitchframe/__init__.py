"""Curation and analysis of football tracking data on Apache Spark."""

import sys

from pyspark import cloudpickle

from pitchframe.plans.curation import curate
from pitchframe.session import build_session
from pitchframe.settings import ANALYST, LEAN, Settings, load_settings
from pitchframe.sources.metadata import MatchCatalog
from pitchframe.sources.runlog import query_log

__all__ = [
    "ANALYST",
    "LEAN",
    "MatchCatalog",
    "Settings",
    "build_session",
    "curate",
    "load_settings",
    "query_log",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
