"""Streaming jobs that monitor load status and order fulfilment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.config import LINE_FIELDS
from orderloom.functions.times import parse_sheet_time, seconds_between
from orderloom.operators.manifest import latest_state
from orderloom.operators.payloads import SHIPPED_AT_FIELD, with_fields
from orderloom.schemas import LINE_KEY, UNIT_KEY
from orderloom.scratch import materialize
from orderloom.sources.tables import SOURCE_BUCKETS
from orderloom.streaming.job import StreamJob


class ManifestStatus(StreamJob):
    """Counts units by their latest status, so a recovered unit no longer counts as an error."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = SOURCE_BUCKETS):
        super().__init__(spark, folder, buckets)
        self._units = self.table(
            "units",
            "source string, source_file_id string, sheet_kind string, status string, row_count bigint,"
            " updated_manifest_at timestamp",
        )
        self.statuses = self.table(
            "statuses",
            "source string, sheet_kind string, status string, unit_count bigint,"
            " manifest_row_count bigint, latest_update timestamp",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "statuses": self.each_batch(latest_state(stream), self._publish).outputMode(
                "update"
            )
        }

    def _publish(self, units_df: DataFrame, batch_id: int) -> None:
        affected = self.update_members(
            self._units, units_df, UNIT_KEY, ["source", "sheet_kind"]
        )
        status_counts_df = affected.members.groupBy(
            "source", "sheet_kind", "status"
        ).agg(
            F.expr("count(*) AS unit_count"),
            F.expr("sum(coalesce(row_count, 0)) AS manifest_row_count"),
            F.expr("max(updated_manifest_at) AS latest_update"),
        )
        self.statuses.replace_groups(
            affected.groups, materialize(status_counts_df, "statuses")
        )


class ShipmentMatch(StreamJob):
    """Joins staged order lines to shipments made within ``days``, regardless of arrival order.

    Spark does not split hot keys in a stateful join, so the join key adds a time bucket and a salt
    to the line key. Buckets are ``days`` long, and an order matches only shipments in the same or
    the next bucket. Each order gets one of ``num_salts`` salts; shipments are replicated across all.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 30, num_salts: int = 8
    ):
        super().__init__(spark, folder)
        self._max_seconds = days * 86_400
        self._salts = num_salts

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def extract_event_times(
            sheet_kind: str, time_field: str, output_col: str
        ) -> DataFrame:
            events_df = with_fields(
                stream.filter(F.col("sheet_kind") == sheet_kind),
                *LINE_FIELDS,
                time_field,
            )
            # Deduplicate before the join to avoid fan-out.
            return (
                events_df.select(
                    *LINE_KEY, parse_sheet_time(time_field).alias(output_col)
                )
                .dropna()
                .dropDuplicates()
            )

        def to_time_bucket(time_col: str) -> Column:
            return F.floor(F.unix_seconds(time_col) / max(self._max_seconds, 1))

        orders_df = extract_event_times("order", "created_at", "created_at").select(
            "*",
            F.explode(
                F.array(to_time_bucket("created_at"), to_time_bucket("created_at") + 1)
            ).alias("period"),
            F.pmod(F.hash("created_at"), self._salts).alias("salt"),
        )
        shipments_df = extract_event_times(
            "shipping", SHIPPED_AT_FIELD, "shipped_at"
        ).select(
            "*",
            to_time_bucket("shipped_at").alias("period"),
            F.explode(F.lit(list(range(self._salts)))).alias("salt"),
        )
        matches_df = (
            orders_df.join(shipments_df, [*LINE_KEY, "period", "salt"])
            .drop("period", "salt")
            .withColumn("lead_seconds", seconds_between("created_at", "shipped_at"))
            .filter(F.col("lead_seconds").between(0, self._max_seconds))
        )
        return {"matches": self.to_files(matches_df, "matches")}

    def matches(self) -> DataFrame:
        return self.from_files(
            "matches",
            "source string, order_name string, lineitem_id string, created_at timestamp,"
            " shipped_at timestamp, lead_seconds bigint",
        )
