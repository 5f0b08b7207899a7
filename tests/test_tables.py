"""Tests for persisted tables: write semantics, validation and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom import Dataset, Warehouse, schemas
from orderloom.operators.compaction import compact
from orderloom.operators.merge import merge_into
from orderloom.scratch import iterate, materialize, scratch_scope, get_checkpoint_folder
from orderloom.sources import jsonl
from orderloom.sources.tables import (
    BY_SOURCE,
    BY_SOURCE_AND_MONTH,
    DAILY,
    MONTHLY,
    Table,
)
from tests.support import by_hand
from tests.support.by_hand import NOW
from tests.support.handmade import ODD_SHOP, T1, T2, T3, staged
from tests.support.samples import assert_same_rows

STORED_ROWS = [
    staged("a", "202601", "order", n, {"o": f"#{n}", "c": c})
    for n, c in enumerate([T1, T3, None], start=2)
]
# Each correction moves a partition's only row to another partition; the March 31 row is unaffected.
CORRECTION_ROWS = [
    staged("b", "202602", "order", n, {"o": f"#{n}", "c": T2}) for n in (2, 4)
]
EXPECTED_MERGED_ROWS = by_hand.merge(
    list(map(by_hand.typed, STORED_ROWS)), CORRECTION_ROWS
)


@pytest.fixture
def main(spark, tmp_path):
    df = spark.createDataFrame(list(map(by_hand.typed, STORED_ROWS)), schemas.MAIN)
    return Table(spark, tmp_path / "main", schemas.MAIN, DAILY).replace(df)


def get_data_files_by_partition(base_dir: Path) -> dict[str, str]:
    return {
        path.parent.name: path.name
        for path in (base_dir / "main/data").glob("*/*.parquet")
    }


@pytest.mark.parametrize("layout", [DAILY, MONTHLY, BY_SOURCE_AND_MONTH.main])
def test_replace_overwrites_all_partitions_and_sorts_by_cluster_columns(
    spark, odd, tmp_path, layout
):
    table = Table(spark, tmp_path, schemas.MAIN, layout)
    main_df = Dataset(spark, odd.folder)["main_rows"]
    table.replace(main_df.withColumn("created_at", F.lit(NOW))).replace(main_df)
    assert_same_rows(table.read(), odd["main_rows"])
    for path in tmp_path.rglob("*.parquet"):
        stored_rows = pq.ParquetFile(path).read(list(layout.cluster_by)).to_pylist()
        assert stored_rows == sorted(
            stored_rows, key=lambda row: [value or "" for value in row.values()]
        )


def test_merge_rewrites_only_changed_partitions(spark, main, tmp_path):
    files_before = get_data_files_by_partition(tmp_path)
    merge_into(main, spark.createDataFrame(CORRECTION_ROWS, schemas.STAGING), NOW)
    files_after = get_data_files_by_partition(tmp_path)
    assert_same_rows(main.read(), EXPECTED_MERGED_ROWS)
    assert set(files_after) == {"created_date=2026-02-04", "created_date=2026-03-31"}
    assert (
        files_after["created_date=2026-03-31"]
        == files_before["created_date=2026-03-31"]
    )
    assert not list(tmp_path.glob("main/_journal/*"))

    merge_into(main, spark.createDataFrame(CORRECTION_ROWS, schemas.STAGING), NOW)
    assert get_data_files_by_partition(tmp_path) == files_after


def test_merge_clears_stale_partitions_with_edge_case_values(spark, tmp_path):
    def make_rows(created_at: str) -> list[dict]:
        return [
            staged("a", "202601", "order", 2, {"o": "#1", "c": created_at}, shop)
            for shop in ("7", "007", "", ODD_SHOP)
        ]

    original_rows = make_rows(T1)
    updated_rows = make_rows(T2)
    stored_rows = list(map(by_hand.typed, original_rows))
    table = Table(spark, tmp_path / "a b", schemas.MAIN, BY_SOURCE_AND_MONTH.main)
    table.replace(spark.createDataFrame(stored_rows, schemas.MAIN))
    merge_into(table, spark.createDataFrame(updated_rows[1:], schemas.STAGING), NOW)
    assert_same_rows(table.read(), by_hand.merge(stored_rows, updated_rows[1:]))


def test_read_prunes_unselected_partitions(main, tmp_path):
    for path in tmp_path.glob("main/data/created_date=2026-03-31/*.parquet"):
        path.write_bytes(b"damaged for this test")
    assert {
        row.order_name for row in main.read(['["2026-01-05"]', "[null]"]).collect()
    } == {"#2", "#4"}


@pytest.mark.parametrize("stopped_at", ["_write", "_empty"])
def test_interrupted_merge_is_recovered_on_next_run(
    spark, main, tmp_path, monkeypatch, stopped_at
):
    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(main, stopped_at, simulate_crash)
    with pytest.raises(InterruptedError):
        merge_into(main, spark.createDataFrame(CORRECTION_ROWS, schemas.STAGING), NOW)
    reopened_table = Table(spark, tmp_path / "main", schemas.MAIN, DAILY).create()
    assert_same_rows(reopened_table.read(), EXPECTED_MERGED_ROWS)

    recovered_files = get_data_files_by_partition(tmp_path)
    reopened_table.create()
    assert get_data_files_by_partition(tmp_path) == recovered_files


def test_null_in_required_column_is_rejected_without_data_loss(main, tmp_path):
    with pytest.raises(Exception, match="required column row_hash is null"):
        main.rewrite(main.read().withColumn("row_hash", F.lit(None)))
    assert main.create().read().count() == len(STORED_ROWS)
    assert not list(tmp_path.glob("main/_journal/*"))


def test_unmanaged_directories_and_mismatched_layouts_are_rejected(
    spark, main, tmp_path
):
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, tmp_path / "main", schemas.MAIN, MONTHLY).create()
    with pytest.raises(ValueError, match="not made by this library"):
        Table(spark, tmp_path, schemas.MAIN).replace(main.read())
    with pytest.raises(ValueError, match="not made by this library"):
        jsonl.export_staged(main.read(), tmp_path)


def test_staging_is_partitioned_by_source_and_sheet_kind(spark, odd, tmp_path):
    staging_df = Dataset(spark, odd.folder)["staging_rows"]
    Warehouse(spark, tmp_path, BY_SOURCE).create().staging.append(staging_df).append(
        staging_df
    )
    assert_same_rows(
        Warehouse(spark, tmp_path, BY_SOURCE).create().staging.read(),
        odd["staging_rows"] * 2,
    )
    assert (
        pq.read_table(tmp_path / "staging/data/source=north/sheet_kind=cancel").num_rows
        == 8
    )


def test_jsonl_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    assert (
        jsonl.export_staged(
            spark.createDataFrame(STORED_ROWS, schemas.STAGING), tmp_path
        )
        == 3
    )
    assert (
        jsonl.export_staged(
            spark.createDataFrame(CORRECTION_ROWS, schemas.STAGING), tmp_path
        )
        == 2
    )
    assert_same_rows(
        jsonl.load_lines(
            jsonl.read_lines(spark, jsonl.exported_lines_path(tmp_path))
        ).rows,
        CORRECTION_ROWS,
    )


def test_compaction_is_idempotent(spark, odd):
    compacted_df = compact(Dataset(spark, odd.folder)["main_rows"]).select(
        schemas.MAIN.names
    )
    assert_same_rows(compact(compacted_df).select(schemas.MAIN.names), compacted_df)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(1), "probe").inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            get_checkpoint_folder(spark).removeprefix("file:")
        )
    assert not scratch_file.exists()


def test_iterate_retains_only_final_iteration_output(spark):
    with scratch_scope(spark):
        result_df = iterate(
            spark.range(1),
            lambda df: df.selectExpr("id + 1 id"),
            lambda df: df.first().id == 3,
            "pass",
        )
        scope_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[2]
        assert result_df.first().id == 3 and len(list(scope_dir.iterdir())) == 1


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
