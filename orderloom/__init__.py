"""Incremental loading, auditing and analysis of monthly order spreadsheets on Apache Spark."""

from orderloom.config import (
    DEFAULT_KEYS,
    FALLBACK_KEYS,
    LOAD_KEYS,
    Conventions,
    KeySpec,
)
from orderloom.operators.discovery import Scope
from orderloom.plans.ingest import RunOptions, run_ingest
from orderloom.plans.inputs import LandedWorkbooks, ListedSheets
from orderloom.sources.dataset import Dataset
from orderloom.sources.landing import list_landed
from orderloom.sources.tables import Warehouse

__all__ = [
    "DEFAULT_KEYS",
    "FALLBACK_KEYS",
    "LOAD_KEYS",
    "Conventions",
    "Dataset",
    "KeySpec",
    "LandedWorkbooks",
    "ListedSheets",
    "RunOptions",
    "Scope",
    "Warehouse",
    "list_landed",
    "run_ingest",
]
