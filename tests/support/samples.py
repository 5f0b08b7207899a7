"""Helpers for reading test datasets as Python rows and comparing actual and expected results."""

from collections import Counter
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.dataset import TABLE_SCHEMAS


class Sample:
    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._rows: dict[str, list[dict]] = {}

    @classmethod
    def write(cls, folder: Path, tables: dict[str, pa.Table]) -> "Sample":
        folder.mkdir(exist_ok=True)
        for name, table in tables.items():
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self._rows:
            self._rows[name] = self.arrow(name).to_pylist()
        return list(map(dict, self._rows[name]))

    @cached_property
    def _duckdb(self):
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )
        return connection

    def sql(self, statement: str) -> list[dict]:
        return pa.table(self._duckdb.cursor().sql(statement)).to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    # The offset keeps values such as 1/128 away from a rounding boundary.
    return round(value + 1e-7 / 3, 6) if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Either side may be a DataFrame."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value, rows if isinstance(rows, list) else collect_rows(rows)
            )
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra and missing:
        nearest = min(missing[:200], key=lambda row: len(set(row) - set(extra[0])))
        detail = f"{set(extra[0]) - set(nearest)} should be {set(nearest) - set(extra[0])} in {nearest}"
        raise AssertionError(
            f"{len(extra)} rows unexpected, {len(missing)} missing: {detail[:1500]}"
        )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} rows unexpected, {len(missing)} missing: {(extra + missing)[:2]!s:.1500}"
        )
