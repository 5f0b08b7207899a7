"""Test the CLI against a landing zone where shops upload their own files."""

import json
import os
from datetime import UTC, datetime

import pytest

from orderloom import Warehouse
from orderloom.cli import main
from tests.support.by_hand import get_unit_key
from tests.support.xlsx_builder import build_text_sheet_xml, build_workbook
from tests.test_streams import expected_final_manifest


def write_landing_file(path, *orders, day=1):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        build_workbook(
            {
                "注文": build_text_sheet_xml(
                    ["注文番号", "Lineitem ID"], *[[order, "1"] for order in orders]
                )
            }
        )
    )
    os.utime(path, (day * 86_400, day * 86_400))


def read_latest_report(folder, name) -> list[dict]:
    files = max((folder / "reports" / name).iterdir()).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def landing_options(tmp_path) -> list[str]:
    write_landing_file(tmp_path / "in/north/monthly_order_202605.xlsx", "#1", "#2")
    write_landing_file(tmp_path / "in/south/monthly_order_202605.xlsx", "#1")
    write_landing_file(tmp_path / "in/south/monthly_order_202606.csv", "#ignored")
    write_landing_file(
        tmp_path / "in/south/archive/monthly_order_202604.xlsx", "#ignored"
    )
    (tmp_path / "names.json").write_text(
        json.dumps({"header_aliases": {"注文番号": "Order Name"}})
    )
    return [
        "--landing",
        str(tmp_path / "in"),
        "--conventions",
        str(tmp_path / "names.json"),
    ]


def read_loaded_orders(spark, folder) -> list[tuple]:
    return sorted(
        map(
            tuple,
            Warehouse(spark, folder)
            .main.read()
            .select("source", "order_name")
            .collect(),
        )
    )


def test_ingest_dry_run_then_initial_and_incremental_load(spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    command = ["ingest", "--warehouse", str(warehouse), *landing_options(tmp_path)]

    main([*command, "--dry-run", "--source", "north"])
    assert {path.name for path in warehouse.iterdir()} == {"dry_run", "reports"}
    assert spark.read.text(str(warehouse / "dry_run/lines")).count() == 2

    main(command)
    write_landing_file(
        tmp_path / "in/south/monthly_order_202605.xlsx", "#1", "#3", day=2
    )
    main(command)
    orders = [
        row
        for row in read_latest_report(warehouse, "run_report")
        if row["sheet_kind"] == "order"
    ]
    outcomes = {row["source"]: row["outcome"] for row in orders}
    assert outcomes == {"north": "SKIP", "south": "OK"}
    assert read_loaded_orders(spark, warehouse) == [
        ("north", "#1"),
        ("north", "#2"),
        ("south", "#1"),
        ("south", "#3"),
    ]

    main(["audit", "--warehouse", str(warehouse)])
    assert read_latest_report(warehouse, "manifest_errors") == []
    assert {
        row["verdict"] for row in read_latest_report(warehouse, "reconciliation")
    } == {"match"}


def test_audit_fails_on_empty_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["audit", "--warehouse", str(tmp_path)])


def test_convert_then_load(spark, tmp_path):
    main(["convert", "--output", str(tmp_path / "out"), *landing_options(tmp_path)])
    main(
        [
            "load",
            "--lines",
            str(tmp_path / "out/lines"),
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    assert read_loaded_orders(spark, tmp_path / "warehouse") == [
        ("north", "#1"),
        ("north", "#2"),
        ("south", "#1"),
    ]


def test_follow_bootstraps_from_existing_tables_and_uses_current_timestamp(
    spark, odd, tmp_path
):
    started_at = datetime.now(UTC)
    main(
        [
            "follow",
            "--dataset",
            odd.folder,
            "--start-from",
            odd.folder,
            "--warehouse",
            str(tmp_path),
        ]
    )
    manifest_df = Warehouse(spark, tmp_path).manifest.read()
    assert manifest_df.count() == len(expected_final_manifest(odd))
    assert not manifest_df.filter(
        manifest_df.updated_manifest_at >= started_at
    ).isEmpty()


def test_retract_reports_removed_tabs(spark, odd, tmp_path):
    main(
        [
            "retract",
            "--dataset",
            odd.folder,
            "--start-from",
            odd.folder,
            "--warehouse",
            str(tmp_path),
        ]
    )
    retracted = set(map(get_unit_key, read_latest_report(tmp_path, "retracted_tabs")))
    remaining = set(
        map(get_unit_key, Warehouse(spark, tmp_path).manifest.read().collect())
    )
    assert (
        retracted
        and remaining == set(map(get_unit_key, odd["load_manifest"])) - retracted
    )


def test_list_queries_and_run_query(spark, odd, tmp_path, capsys):
    main(["queries"])
    assert "main_counts_by_month: The loaded rows" in capsys.readouterr().out
    main(
        [
            "query",
            "main_counts_by_month",
            "--dataset",
            odd.folder,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert sum(
        row.row_count for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    ) == len(odd["main_rows"])


def test_reports_persist_after_query_completes(spark, odd, tmp_path):
    main(
        [
            "query",
            "sink_staging_jsonl",
            "--dataset",
            odd.folder,
            "--output",
            str(tmp_path / "lines"),
        ]
    )
    (run_dir,) = (tmp_path / "lines_files").glob("run-*")
    assert read_latest_report(run_dir, "export") == [
        {"lines_written": len(odd["staging_rows"])}
    ]
