"""Tests for the rules that determine what is loaded, using small inputs and explicit expected results."""

from datetime import timedelta

from orderloom import schemas
from orderloom.audits import batch
from orderloom.config import SPREADSHEET_MIME_TYPE
from orderloom.operators import discovery, manifest, validation
from tests.support.handmade import JUNE, T1, T2, staged

LATER = JUNE + timedelta(hours=1)


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_select_targets_keeps_only_spreadsheets_matching_name_pattern(spark):
    suffixes = {
        "a": "202606",
        "b": "202606_copy",
        "c": "202606 ",
        "d": "20266",
        "e": "202513",
    }
    files = [
        (file_id, f"monthly_order_{suffix}", SPREADSHEET_MIME_TYPE, False)
        for file_id, suffix in suffixes.items()
    ]
    files += [files[0], ("f", "Monthly_order_202606", SPREADSHEET_MIME_TYPE, False)]
    files += [
        ("g", "monthly_order_202605", "text/csv", False),
        ("h", "monthly_order_202604", SPREADSHEET_MIME_TYPE, True),
    ]
    columns = [
        "file_id",
        "file_name",
        "mime_type",
        "trashed",
        "source",
        "modified_time",
    ]
    targets_df = discovery.select_targets(
        spark.createDataFrame([(*file, "north", JUNE) for file in files], columns)
    )
    assert collect_sorted_tuples(targets_df, "source_file_id", "source_yyyymm") == [
        ("a", "202606"),
        ("e", "202513"),
    ]


def test_latest_state_selects_latest_row_and_breaks_ties_toward_reload(spark):
    rows = [
        ("recovered", "error", JUNE, JUNE, 1),
        ("recovered", "success", JUNE, LATER, 2),
        ("tied", "success", JUNE, JUNE, 3),
        ("tied", "running", LATER, JUNE, 4),
        ("two times", "success", LATER, JUNE, 5),
        ("two times", "success", JUNE, JUNE, 6),
    ]
    columns = [
        "source_file_id",
        "status",
        "drive_modified_time",
        "updated_manifest_at",
        "row_count",
    ]
    defaults = dict.fromkeys(schemas.MANIFEST.names[:5], "same") | {
        "created_manifest_at": JUNE
    }
    latest_df = manifest.latest_state(
        spark.createDataFrame(
            [defaults | dict(zip(columns, row)) for row in rows], schemas.MANIFEST
        )
    )
    assert collect_sorted_tuples(latest_df, "source_file_id", "row_count") == [
        ("recovered", 2),
        ("tied", 4),
        ("two times", 6),
    ]


def test_key_violation_rejects_only_the_affected_tab(spark):
    tabs = {
        ("sound", "order"): [{"o": "#1"}, {"o": "#2"}],
        ("repeated", "order"): [{"o": "#1"}, {"o": "#1"}, {"o": "#1"}, {"o": "#2"}],
        ("blank twice", "order"): [{"o": ""}, {"o": ""}, {"o": None}],
        ("refunds", "cancel"): [{"o": "#1", "u": T1}, {"o": "#1", "u": T1}],
        ("expiries", "expired"): [{"o": "#1", "u": T1}, {"o": "#1", "u": T2}],
    }
    rows = [
        staged(file_id, "202601", kind, n, row)
        for (file_id, kind), tab in tabs.items()
        for n, row in enumerate(tab)
    ]
    results_df = validation.validate_unit_keys(
        spark.createDataFrame(rows, schemas.STAGING)
    )
    assert collect_sorted_tuples(
        results_df, "source_file_id", "row_count", "accepted", "error_message"
    ) == [
        ("blank twice", 3, False, "primary key validation failed: 3 issue rows"),
        ("expiries", 2, True, None),
        ("refunds", 2, True, None),
        ("repeated", 4, False, "primary key validation failed: 1 issue rows"),
        ("sound", 2, True, None),
    ]


def test_key_conflicts_resolve_to_last_file_by_month_and_id_ignoring_modified_time(
    spark,
):
    records = [
        ("z", "202601", "#1", LATER),
        ("a", "202602", "#1", JUNE),
        ("a", "202602", "#3", JUNE),
    ]
    records += [("B", "202602", "#2", None), ("a", "202602", "#2", JUNE)]
    rows = [
        staged(file_id, month, "order", 2, {"o": name}, drive_modified_time=ts)
        for file_id, month, name, ts in records
    ]
    conflicts_df = batch.find_key_conflicts(
        spark.createDataFrame(rows, schemas.STAGING)
    )
    assert collect_sorted_tuples(
        conflicts_df, "order_name", "winner_file_id", "newer_file_lost"
    ) == [("#1", "a", True), ("#2", "a", False)]
