"""Tests that streaming jobs reach the same final state regardless of input order, batching and restarts."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Dataset, Warehouse
from orderloom.queries import sql
from orderloom.streaming.job import StreamJob
from orderloom.streaming.listings import DailyEdits, DeltaIngest
from orderloom.streaming.monitors import ManifestStatus, ShipmentMatch
from orderloom.streaming.staging import LineQuarantine, WorkbookStaging
from tests.support import by_hand
from tests.support.by_hand import NOW
from tests.support.handmade import FULFILLMENT_DATE_FIELD, staged
from tests.support.samples import assert_same_rows, collect_rows
from tests.support.xlsx_by_hand import ParsedWorkbooks
from tests.test_streams import (
    bad_lines,
    converted_tabs,
    expected_file_validation_results,
    expected_final_manifest,
)


@pytest.fixture
def feed(spark, odd, tmp_path):
    """Return a function that streams a table in two interleaved batches, using a new job instance per run.

    With ``crash``, the first attempt at the second batch fails after its writes, just before the commit.
    """

    def run(
        table: str, job_factory, *, first_row: int = 0, crash: bool = True
    ) -> StreamJob:
        arrow_table = odd.arrow(table)
        input_dir = tmp_path / "arrivals" / f"{table}.parquet"
        input_dir.mkdir(parents=True)
        for start in (first_row, 1 - first_row):
            pq.write_table(
                arrow_table.take(list(range(start, arrow_table.num_rows, 2))),
                input_dir / f"{start}.parquet",
            )
            stream = Dataset(spark, input_dir.parent).stream(table)
            if crash and start != first_row:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    _inject_failure(job_factory(tmp_path / "job")).catch_up(stream)
            job = job_factory(tmp_path / "job").catch_up(stream)
        return job

    return run


def _inject_failure(job: StreamJob) -> StreamJob:
    def each_batch(stream, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise InterruptedError

        return StreamJob.each_batch(job, stream, process_then_fail)

    job.each_batch = each_batch
    return job


def test_delta_ingest(spark, odd, feed):
    dataset = Dataset(spark, odd.folder)

    def make_job(job_dir):
        warehouse = Warehouse(
            spark,
            job_dir / "warehouse",
            main=dataset["main_rows"],
            manifest=dataset["load_manifest"],
        )
        return DeltaIngest(job_dir, warehouse, dataset, now=NOW)

    job = feed("listing_polls", make_job)
    assert_same_rows(job.warehouse.manifest.read(), expected_final_manifest(odd))
    invalid_timestamp_rows = [
        row for row in odd["listing_polls"] if not by_hand.instant(row["modified_time"])
    ]
    assert_same_rows(job.set_aside(), invalid_timestamp_rows)
    assert (
        job.warehouse.staging.read().filter("sheet_kind = 'order'").isEmpty()
    ), "the replay loaded sound tabs again"


def test_daily_edits(spark, odd, feed):
    job = feed("listing_polls", lambda job_dir: DailyEdits(spark, job_dir), first_row=1)
    assert_same_rows(
        job.days.read(), odd.sql(sql.build_statement("stream_file_edits_daily"))
    )


def test_workbook_staging(spark, odd, feed):
    job = feed("workbook_exports", lambda job_dir: WorkbookStaging(spark, job_dir, NOW))
    exports = odd["workbook_exports"]
    assert_same_rows(job.report().drop("error_message"), converted_tabs(odd))
    assert_same_rows(
        job.staging.read(),
        by_hand.stage(ParsedWorkbooks(exports).grid, by_hand.get_target_files(exports)),
    )


def test_line_quarantine(spark, odd, feed):
    job = feed(
        "staging_lines", lambda job_dir: LineQuarantine(spark, job_dir), first_row=1
    )
    assert_same_rows(job.verdicts(), expected_file_validation_results(odd))
    assert_same_rows(
        job.quarantine.read().dropna().drop("reason"), bad_lines(odd["staging_lines"])
    )


def test_manifest_status(spark, odd, feed):
    job = feed(
        "load_manifest", lambda job_dir: ManifestStatus(spark, job_dir), first_row=1
    )
    assert_same_rows(
        job.statuses.read(), odd.sql(sql.build_statement("stream_manifest_status"))
    )


def append_and_read_stream(spark, odd, dataset_dir, table: str, rows: list[dict]):
    """Append the rows to a table in ``dataset_dir`` as a new Parquet file and return the table as a stream."""
    table_dir = dataset_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, odd.arrow(table).schema),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return Dataset(spark, dataset_dir).stream(table)


@pytest.mark.parametrize(
    "job_type, table",
    [(DailyEdits, "listing_polls"), (ManifestStatus, "load_manifest")],
)
def test_incremental_batch_updates_only_affected_rows_and_partitions(
    spark, odd, tmp_path, job_type, table
):
    base_row = next(
        row
        for row in odd[table]
        if by_hand.instant(row.get("modified_time", "2026-06-01T00:00Z"))
    )
    job = job_type(spark, tmp_path / "job")
    emitted_counts = []
    job.catch_up(
        append_and_read_stream(
            spark,
            odd,
            tmp_path,
            table,
            [base_row | {"source": f"shop{i}"} for i in range(100)],
        )
    )
    files_before = set(tmp_path.glob("job/*/data/*/*.parquet"))

    job.detach = lambda batch_df: emitted_counts.append(
        batch_df.count()
    ) or StreamJob.detach(job, batch_df)
    job.catch_up(
        append_and_read_stream(
            spark, odd, tmp_path, table, [base_row | {"source": "new shop"}]
        )
    )
    assert emitted_counts == [1]
    assert (
        len(
            {
                path.parent.name
                for path in files_before ^ set(tmp_path.glob("job/*/data/*/*.parquet"))
            }
        )
        == 1
    )


def make_line_events(
    sheet_kind: str, time_field: str, timestamps: list[datetime]
) -> list[dict]:
    return [
        staged(
            "a",
            "202601",
            sheet_kind,
            2,
            {"o": "#1", time_field: f"{ts:%Y-%m-%d %H:%M:%S}"},
        )
        for ts in timestamps
    ]


def test_shipment_match_spans_time_bucket_boundaries_and_splits_skewed_key(
    spark, odd, tmp_path
):
    month = timedelta(days=30)
    second = timedelta(seconds=1)
    boundary = datetime.fromtimestamp(0, UTC) + 680 * month
    timestamps = [
        boundary + months * month + seconds * second
        for months in (0, 1, 2)
        for seconds in range(-20, 21)
    ]
    job = ShipmentMatch(spark, tmp_path / "job")
    job.catch_up(
        append_and_read_stream(
            spark,
            odd,
            tmp_path,
            "staging_rows",
            make_line_events("shipping", FULFILLMENT_DATE_FIELD, timestamps),
        )
    )
    job.catch_up(
        append_and_read_stream(
            spark,
            odd,
            tmp_path,
            "staging_rows",
            make_line_events("order", "created_at", timestamps),
        )
    )
    matches = sorted(
        (row["created_at"], row["shipped_at"]) for row in collect_rows(job.matches())
    )
    assert matches == [
        (ordered, shipped)
        for ordered in timestamps
        for shipped in timestamps
        if ordered <= shipped <= ordered + month
    ]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("job/matches/*.parquet")
        )
        < len(matches) / 3
    )
