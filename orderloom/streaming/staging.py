"""Streaming jobs that write to or read from the staging area."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom import schemas
from orderloom.config import LOAD_KEYS, DEFAULT_CONVENTIONS, Conventions, KeySpec
from orderloom.operators.keys import has_blank_part, match_key
from orderloom.operators.payloads import with_typed_columns
from orderloom.plans.convert import convert_workbooks
from orderloom.schemas import LOAD_ORDER, UNIT_KEY
from orderloom.skew import distinct_keys
from orderloom.sources.jsonl import validate_lines
from orderloom.sources.tables import SOURCE_BUCKETS, YEARLY, Table, with_source_buckets
from orderloom.streaming.job import BatchLog, StreamJob


class WorkbookStaging(StreamJob):
    """Converts workbooks as they arrive and appends their rows to ``staging``, exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        now: datetime | None = None,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ):
        super().__init__(spark, folder)
        self._now, self._conventions = now, conventions
        self.staging = BatchLog(self, "staging", schemas.STAGING)
        self.outcomes = BatchLog(
            self,
            "outcomes",
            "source string, source_file_id string, sheet_kind string, outcome string, error_message string",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"convert": self.each_batch(stream, self._convert)}

    def report(self) -> DataFrame:
        """Return the conversion outcome and staged row count for each workbook and sheet kind."""
        counts_df = (
            self.staging.read().groupBy(UNIT_KEY).agg(F.count("*").alias("row_count"))
        )
        return (
            self.outcomes.read()
            .join(counts_df, UNIT_KEY, "left")
            .fillna(0, ["row_count"])
        )

    def _convert(self, batch_df: DataFrame, batch_id: int) -> None:
        conversion = convert_workbooks(
            batch_df, self._now or datetime.now(UTC), self._conventions
        )
        self.staging.put(conversion.rows, batch_id)
        self.outcomes.put(conversion.report, batch_id)


class LineQuarantine(StreamJob):
    """Validates JSON lines against the staging schema and writes invalid lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = BatchLog(
            self, "quarantine", f"{schemas.JSON_LINES}, reason string"
        )
        self._tallies = BatchLog(
            self,
            "tallies",
            "jsonl_name string, verdict string, lines bigint, first_line bigint",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_lines(stream).selectExpr(
            "jsonl_name",
            "line_number",
            "verdict",
            "reason",
            "if(verdict = 'bad', line_text, NULL) AS line_text",
        )
        return {"judge": self.each_batch(validated_df, self._sort_out)}

    def verdicts(self) -> DataFrame:
        """Return each file's cumulative line counts by verdict and whether it is ``loadable``."""
        count_exprs = [
            F.expr(f"sum(if(verdict = '{v}', lines, 0)) AS {v}_lines")
            for v in ("good", "bad", "blank")
        ]
        first_bad_line = F.expr(
            "min(first_line) FILTER (WHERE verdict = 'bad') AS first_bad_line"
        )
        summary_df = (
            self._tallies.read().groupBy("jsonl_name").agg(*count_exprs, first_bad_line)
        )
        return summary_df.withColumn("loadable", F.expr("bad_lines = 0"))

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = self.detach(batch_df)
        self.quarantine.put(validated_df.filter("verdict = 'bad'"), batch_id)
        counts_df = validated_df.groupBy("jsonl_name", "verdict").agg(
            F.expr("count(*) AS lines"), F.expr("min(line_number) AS first_line")
        )
        self._tallies.put(counts_df, batch_id)


class CurrentRows(StreamJob):
    """Upserts staged rows into ``current``, keeping the latest row in load order per business key.

    A tab may span micro-batches, so rows are validated individually: those with a null or empty key
    field go to ``quarantine``. Taking the maximum per key is order-independent and idempotent, so
    late and replayed batches are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: KeySpec = LOAD_KEYS,
        buckets: int = SOURCE_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._keys = keys
        self.current = Table(
            spark,
            f"{folder}/current",
            schemas.MAIN,
            with_source_buckets(YEARLY, buckets),
        )
        self.quarantine = BatchLog(self, "quarantine", schemas.STAGING)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        typed_df = with_typed_columns(stream).withColumn(
            "unusable", has_blank_part(self._keys)
        )
        return {"upsert": self.each_batch(typed_df, self._upsert)}

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        typed_df = self.detach(batch_df)
        self.quarantine.put(typed_df.filter("unusable"), batch_id)
        updates_df = typed_df.filter("NOT unusable").drop("unusable")
        table = self.current.create()
        key = match_key(self._keys).alias("key")
        update_keys_df = distinct_keys(updates_df.select(key), "key")
        matched_df = (
            table.of_sources(updates_df)
            .select("*", key)
            .join(update_keys_df, "key", "left_semi")
            .drop("key")
        )
        partitions = table.partitions_of(matched_df.unionByName(updates_df))
        latest_row = F.max_by(
            F.struct(*schemas.MAIN.names),
            F.struct(*LOAD_ORDER, "drive_modified_time", "row_hash"),
        )
        merged_df = (
            table.read(partitions)
            .unionByName(updates_df)
            .groupBy(key)
            .agg(latest_row.alias("last"))
        )
        table.rewrite(merged_df.select("last.*"), partitions)
