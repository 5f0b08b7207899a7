"""Streaming jobs that consume folder listings."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom import schemas
from orderloom.audits.files import VERSION_KEY, parse_listing_log
from orderloom.functions.text import matches
from orderloom.functions.times import calendar_date, parse_iso_time
from orderloom.plans.ingest import RunOptions, run_ingest
from orderloom.plans.inputs import ListedSheets
from orderloom.schemas import FILE_KEY
from orderloom.scratch import materialize
from orderloom.sources.dataset import Dataset
from orderloom.sources.tables import SOURCE_BUCKETS, Warehouse
from orderloom.streaming.job import StreamJob


class DeltaIngest(StreamJob):
    """Incrementally loads a warehouse from listings of new and changed files.

    Streaming state holds the latest entry per file, so a stale listing cannot roll a file back.
    Each micro-batch runs the ingestion job on its files, rereading their tabs and cells from
    ``sheets``. A replayed batch skips tabs already recorded in the manifest. Batches are
    timestamped with the current time unless ``now`` overrides it.
    """

    def __init__(
        self,
        folder: str,
        warehouse: Warehouse,
        sheets: Dataset,
        options: RunOptions | None = None,
        now: datetime | None = None,
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse, self._sheets = warehouse, sheets
        self._options = options or RunOptions()
        self._now = now

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        conventions = self._options.conventions
        spreadsheets_df = stream.filter(
            matches("file_name", conventions.name_pattern)
            & (F.col("mime_type") == conventions.mime_type)
        )
        started_at = F.lit(self._clock())
        latest_df = (
            parse_listing_log(spreadsheets_df)
            .groupBy("source", "file_id", "mime_type")
            .agg(
                F.expr("max(struct(modified_time, file_name)) AS entry"),
                F.min(started_at).alias("followed_since"),
            )
            .selectExpr(
                "source",
                "file_id",
                "mime_type",
                "entry.*",
                "false AS trashed",
                "followed_since",
            )
        )
        invalid_time_df = stream.filter(F.isnull(parse_iso_time("modified_time")))
        return {
            "ingest": self.each_batch(latest_df, self._ingest).outputMode("update"),
            "set_aside": self.to_files(invalid_time_df, "set_aside"),
        }

    def set_aside(self) -> DataFrame:
        """Return the entries quarantined for a missing or unparseable ``modified_time``."""
        return self.from_files("set_aside", schemas.LISTING_POLLS)

    def _clock(self) -> datetime:
        return self._now or datetime.now(UTC)

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = self.detach(batch_df)
        options = replace(self._options, now=self._clock())
        sheets = ListedSheets(
            files_df,
            self._sheets["sheet_tabs"],
            self._sheets["sheet_rows"],
            is_partial=True,
        )
        run_ingest(
            sheets,
            self.warehouse,
            options,
            reload=self._renamed_units(files_df, options.now),
        )

    def _renamed_units(self, files_df: DataFrame, now: datetime) -> DataFrame:
        """Return units loaded by this stream whose file has a new name but the same modified time.

        The manifest treats them as current, but without a reload results would depend on batch boundaries.
        """
        return (
            self.warehouse.manifest.create()
            .of_sources(files_df)
            .join(files_df.withColumnRenamed("file_id", "source_file_id"), FILE_KEY)
            .filter(
                "drive_modified_time = modified_time AND source_file_name != file_name"
            )
            .filter(F.col("updated_manifest_at").between(F.col("followed_since"), now))
        )


class DailyEdits(StreamJob):
    """Counts distinct file versions per source and local date, ignoring duplicate listings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        utc_offset_hours: int = 9,
        buckets: int = SOURCE_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._utc_offset_hours = utc_offset_hours
        self._file_days = self.table(
            "file_days",
            "source string, file_id string, edit_date date, versions bigint, latest timestamp",
        )
        self.days = self.table(
            "days",
            "source string, edit_date date, version_count bigint, file_count bigint, last_modified_time timestamp",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        file_days_df = (
            parse_listing_log(stream)
            .select(VERSION_KEY)
            .dropDuplicates()
            .groupBy(
                "source",
                "file_id",
                calendar_date("modified_time", self._utc_offset_hours).alias(
                    "edit_date"
                ),
            )
            .agg(F.expr("count(*) AS versions"), F.expr("max(modified_time) AS latest"))
        )
        return {
            "days": self.each_batch(file_days_df, self._publish).outputMode("update")
        }

    def _publish(self, file_days_df: DataFrame, batch_id: int) -> None:
        group_cols = ["source", "edit_date"]
        affected = self.update_members(
            self._file_days, file_days_df, [*group_cols, "file_id"], group_cols
        )
        daily_counts_df = affected.members.groupBy(group_cols).agg(
            F.expr("sum(versions) AS version_count"),
            F.expr("count(*) AS file_count"),
            F.expr("max(latest) AS last_modified_time"),
        )
        self.days.replace_groups(affected.groups, materialize(daily_counts_df, "days"))
