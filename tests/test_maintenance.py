"""Test post-load jobs: retracting removed files and refreshing published sales."""

from operator import itemgetter

import pytest

from orderloom import Dataset, ListedSheets, Warehouse, schemas
from orderloom.analytics import lines, sales
from orderloom.config import SHEET_TITLES
from orderloom.operators.merge import merge_into, get_rows_written_at
from orderloom.plans.publishing import PublishedSales, flag_restatements
from orderloom.plans.retraction import get_archive_table, retract
from orderloom.queries import ingestion, sql
from orderloom.scratch import materialize
from tests.support import by_hand
from tests.support.by_hand import NOW, get_unit_key
from tests.support.handmade import T1, T2, T3, staged
from tests.support.samples import assert_same_rows, collect_rows


def expected_rows_after_retraction(
    sample, main_rows: list[dict], retracted_units: set[tuple]
) -> list[dict]:
    def get_merge_key(row):
        return (
            row["source"],
            row["sheet_kind"],
            *by_hand.get_business_key(row, by_hand.LOAD_KEY_PARTS),
        )

    retained_rows = [
        row for row in main_rows if get_unit_key(row) not in retracted_units
    ]
    removed_keys = set(map(get_merge_key, main_rows)) - set(
        map(get_merge_key, retained_rows)
    )
    tab_keys = {
        (*by_hand.get_file_key(tab), tab["title"]) for tab in sample["sheet_tabs"]
    }
    listed_files = by_hand.get_target_files(sample["drive_files"])
    targets = {
        file: target
        for file, target in listed_files.items()
        if (*file, "order") not in retracted_units
    }
    staged_rows = [
        row
        for row in by_hand.stage(sample["sheet_rows"], targets)
        if (*by_hand.get_file_key(row), SHEET_TITLES.get(row["sheet_kind"])) in tab_keys
    ]
    sorted_rows = sorted(
        map(by_hand.typed, by_hand.filter_accepted_rows(staged_rows)),
        key=itemgetter(*schemas.LOAD_ORDER),
    )
    return retained_rows + list(
        {
            get_merge_key(row): row
            for row in sorted_rows
            if get_merge_key(row) in removed_keys and None not in get_merge_key(row)
        }.values()
    )


def test_retracts_tabs_of_removed_files(spark, sample):
    orphan_units = set(
        map(get_unit_key, sample.sql(sql.build_statement("orphan_manifest_units")))
    )
    expected = expected_rows_after_retraction(sample, sample["main_rows"], orphan_units)
    assert_same_rows(ingestion.retract_removed_files(spark, sample.folder), expected)


def test_retraction_restores_keys_from_earlier_files_and_retry_preserves_archive(
    spark, odd, tmp_path, monkeypatch
):
    initial_run = by_hand.simulate_daily_run(odd, main=[], manifest=[])
    tables = {"main": initial_run.main, "manifest": initial_run.manifest}
    removed_units = {
        get_unit_key(row)
        for row in initial_run.manifest
        if row["source_file_id"] in ("feb", "mar", "may")
    }
    warehouse = Warehouse(spark, tmp_path)
    sheets = ListedSheets.of(Dataset(spark, odd.folder))
    for role, rows in tables.items():
        warehouse.tables[role].replace(
            spark.createDataFrame(rows, warehouse.tables[role].schema)
        )
    remaining_sheets = ListedSheets(
        sheets.listing.filter("file_id NOT IN ('feb', 'mar', 'may')"),
        sheets.tabs,
        sheets.grid,
    )
    units_df = spark.createDataFrame(sorted(removed_units), schemas.UNIT_KEY)

    monkeypatch.setattr(warehouse.manifest, "replace_groups", None)
    with pytest.raises(TypeError):
        retract(units_df, remaining_sheets, warehouse, NOW)
    retract(units_df, remaining_sheets, Warehouse(spark, tmp_path), NOW)

    expected = expected_rows_after_retraction(odd, initial_run.main, removed_units)
    assert [
        row for row in expected if row not in initial_run.main
    ], "no key had an earlier holder"
    assert_same_rows(warehouse.main.read(), expected)
    assert_same_rows(
        warehouse.manifest.read(),
        [row for row in initial_run.manifest if get_unit_key(row) not in removed_units],
    )
    for role, rows in tables.items():
        assert_same_rows(
            get_archive_table(warehouse, role).read(),
            [row for row in rows if get_unit_key(row) in removed_units],
        )


def recompute_monthly_sales(main_df):
    return sales.monthly_net_sales(
        lines.with_lifecycle(lines.order_lines(main_df), main_df)
    )


def test_incremental_sales_refresh_matches_full_recompute(spark, sample):
    refreshed_df = ingestion.refresh_sales_after_load(spark, sample.folder)
    main_df = spark.createDataFrame(
        by_hand.simulate_daily_run(sample).main, schemas.MAIN
    )
    assert_same_rows(
        refreshed_df.drop("previous_kept_amount", "restated"),
        recompute_monthly_sales(main_df),
    )


def test_late_events_and_corrections_restate_affected_months(spark, tmp_path):
    def make_order_row(number, created_at, currency, source="north"):
        line = {
            "o": f"#{number // 2}",
            "l": str(number),
            "c": created_at,
            "currency": currency,
        }
        return staged(
            "a",
            "202601",
            "order",
            number,
            line | {"lineitem_price": "10", "lineitem_quantity": "1"},
            source,
        )

    existing_rows = [
        make_order_row(0, T1, "JPY"),
        make_order_row(1, T2, "JPY"),
        make_order_row(2, T3, "JPY"),
        make_order_row(4, T1, "USD"),
        make_order_row(6, T1, None),
    ]
    main_table = Warehouse(spark, tmp_path).main
    main_table.replace(
        spark.createDataFrame(
            list(
                map(
                    by_hand.typed,
                    [*existing_rows, make_order_row(0, T1, "JPY", "south")],
                )
            ),
            schemas.MAIN,
        )
    )
    published = PublishedSales(spark, tmp_path / "published").rebuild(main_table.read())
    before_df = materialize(published.sales.read(), "before")

    cancellation = staged("z", "202606", "cancel", 2, {"o": "#0", "l": "0", "u": T3})
    merge_into(
        main_table,
        spark.createDataFrame(
            [cancellation, make_order_row(2, None, "JPY"), make_order_row(4, T2, None)],
            schemas.STAGING,
        ),
        NOW,
    )
    for _ in range(2):
        published.refresh(main_table, get_rows_written_at(main_table.read(), NOW))
        assert_same_rows(published.lines.read(), lines.order_lines(main_table.read()))
        assert_same_rows(
            published.sales.read(), recompute_monthly_sales(main_table.read())
        )
    north_rows = collect_rows(
        flag_restatements(before_df, published.sales.read()).filter("source = 'north'")
    )
    get_metrics = itemgetter("previous_kept_amount", "kept_amount", "restated")
    assert {
        (row["currency"], row["order_month"]): get_metrics(row) for row in north_rows
    } == {
        ("JPY", "202601"): (10, 0, True),
        ("JPY", "202602"): (10, 10, False),
        ("JPY", "all"): (30, 10, True),
        (None, "202601"): (10, 10, False),
        (None, "202602"): (None, 10, False),
        (None, "all"): (10, 20, True),
    }
