"""Test the ingestion job against a reference implementation that processes tabs sequentially."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter

from orderloom import skew
from orderloom.plans import inputs
from orderloom.plans.ingest import OUTCOMES
from orderloom.queries import ingestion, merging
from orderloom.schemas import UNIT_KEY
from tests.support import by_hand
from tests.support.by_hand import NOW, simulate_daily_run, group_by
from tests.support.samples import assert_same_rows, select_fields
from tests.support.xlsx_by_hand import ParsedWorkbooks

MONTH_KEY_COLUMNS = ["source", "sheet_kind", "source_yyyymm"]
HISTORY_MONTH_RANGE = ("202207", "\U0010ffff")


def test_delta_run(spark, sample):
    assert_same_rows(
        ingestion.ingest_delta(spark, sample.folder), simulate_daily_run(sample).main
    )


def test_delta_run_above_broadcast_threshold(spark, odd, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(inputs, "MAX_NAMED_TABS", 0)
    assert_same_rows(
        ingestion.ingest_delta(spark, odd.folder), simulate_daily_run(odd).main
    )


def test_full_run(spark, sample):
    assert_same_rows(
        ingestion.ingest_full(spark, sample.folder),
        simulate_daily_run(sample, HISTORY_MONTH_RANGE, full=True).main,
    )


def test_manifest_records_every_outcome(spark, sample):
    assert_same_rows(
        ingestion.ingest_failure_isolation(spark, sample.folder),
        simulate_daily_run(sample).manifest,
    )


def test_run_report(spark, sample):
    columns = [*UNIT_KEY, "source_yyyymm", "outcome", "row_count", "error_message"]
    expected = [
        select_fields(row, *columns) for row in simulate_daily_run(sample).report
    ]
    assert_same_rows(ingestion.ingest_run_report(spark, sample.folder), expected)


def test_totals_per_source(spark, odd):
    expected = [
        {
            "source": source,
            "target_files": len(rows) // 4,
            "row_count": sum(row["row_count"] or 0 for row in rows),
        }
        | {
            f"{name.lower()}_units": sum(row["outcome"] == name for row in rows)
            for name in OUTCOMES
        }
        for source, rows in group_by(
            simulate_daily_run(odd).report, itemgetter("source")
        ).items()
    ]
    assert_same_rows(ingestion.run_report(spark, odd.folder), expected)


def test_empty_tabs_are_recorded_as_loaded(spark, odd):
    expected = [
        row
        for row in simulate_daily_run(odd).manifest
        if (row["last_ingested_at"], row["row_count"]) == (NOW, 0)
    ]
    assert expected
    assert_same_rows(merging.manifest_zero_rows(spark, odd.folder), expected)


def test_dry_run(spark, sample):
    report = simulate_daily_run(sample, check_keys=False).report
    expected = [
        select_fields(row, *UNIT_KEY, "source_yyyymm", "outcome", "row_count")
        for row in report
    ]
    assert_same_rows(ingestion.ingest_dry_run(spark, sample.folder), expected)


def test_month_range_backfill(spark, sample):
    expected = [
        dict(
            zip(MONTH_KEY_COLUMNS, month_key),
            row_count=len(rows),
            inserted_rows=sum(row["ingested_at"] == NOW for row in rows),
            updated_rows=sum(row["updated_ingestion_at"] == NOW for row in rows),
        )
        for month_key, rows in group_by(
            simulate_daily_run(sample, ("202501", "202605")).main,
            itemgetter(*MONTH_KEY_COLUMNS),
        ).items()
    ]
    assert_same_rows(ingestion.ingest_month_range(spark, sample.folder), expected)


def test_initial_load(spark, sample):
    run = simulate_daily_run(sample, HISTORY_MONTH_RANGE, main=[], manifest=[])
    main_row_counts = Counter(map(itemgetter(*MONTH_KEY_COLUMNS), run.main))
    expected = [
        dict(
            zip(MONTH_KEY_COLUMNS, month_key),
            loaded_units=sum(row["status"] == "success" for row in rows),
            failed_units=sum(row["status"] == "error" for row in rows),
            manifest_rows=sum(row["row_count"] or 0 for row in rows),
            main_row_count=main_row_counts[month_key],
        )
        for month_key, rows in group_by(
            run.manifest, itemgetter(*MONTH_KEY_COLUMNS)
        ).items()
    ]
    assert_same_rows(ingestion.ingest_first_load(spark, sample.folder), expected)


def test_next_run_retries_failed_units(spark, sample):
    first_run = simulate_daily_run(sample)
    second_run = simulate_daily_run(
        sample,
        failures=[],
        main=first_run.main,
        manifest=first_run.manifest,
        now=NOW + timedelta(days=1),
    )
    assert_same_rows(
        ingestion.ingest_retry_failed(spark, sample.folder), second_run.manifest
    )


def test_restart_does_not_drop_or_duplicate_keyed_rows(spark, sample):
    expected = [
        row
        for row in simulate_daily_run(sample).main
        if None not in by_hand.get_business_key(row, by_hand.LOAD_KEY_PARTS)
    ]
    assert_same_rows(ingestion.ingest_restart(spark, sample.folder), expected)


def test_ingests_landed_workbooks(spark, sample):
    workbooks = ParsedWorkbooks(sample["workbook_exports"])
    targets = by_hand.get_target_files(sample["workbook_exports"]).values()
    run = simulate_daily_run(
        sample,
        targets=targets,
        tabs=workbooks.tabs,
        grid=workbooks.grid,
        failures=workbooks.failures,
    )
    assert_same_rows(ingestion.ingest_workbooks(spark, sample.folder), run.main)
