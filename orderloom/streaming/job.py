"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.scratch import scratch_path, scratch_scope
from orderloom.skew import filter_by_groups
from orderloom.sources.tables import (
    FLAT,
    SOURCE_BUCKETS,
    Layout,
    Table,
    with_source_buckets,
)


class AffectedGroups(NamedTuple):
    """The group keys changed by a micro-batch (``groups``) and all their current rows (``members``)."""

    groups: DataFrame
    members: DataFrame


class StreamJob(ABC):
    """Base class for streaming jobs that write checkpoints and output under ``folder``.

    ``folder`` must be on storage shared by the executors. Updated tables are partitioned into
    ``buckets`` buckets by source, so a micro-batch rewrites only the buckets it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = SOURCE_BUCKETS):
        self.spark = spark
        self.folder = str(folder)
        self.buckets = buckets

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without a trigger or checkpoint location."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer. ``handler`` must be idempotent, as batches can be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def detach(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the job's session, where AQE handles skewed joins."""
        path = scratch_path(self.spark, "batch")
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def to_files(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet file sink with exactly-once semantics."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def from_files(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def table(self, name: str, schema: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            StructType.fromDDL(schema),
            with_source_buckets(FLAT, self.buckets),
        )

    def update_members(
        self,
        members_table: Table,
        batch_df: DataFrame,
        key_cols: list[str],
        group_cols: list[str],
    ) -> AffectedGroups:
        """Upsert a micro-batch with one row per ``key_cols`` value and return the affected groups."""
        updates_df = self.detach(batch_df)
        members_table.replace_groups(updates_df.select(key_cols), updates_df)
        groups_df = updates_df.select(group_cols)
        return AffectedGroups(
            groups_df, filter_by_groups(members_table.of_sources(groups_df), groups_df)
        )


class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, job: StreamJob, name: str, schema: StructType | str):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table_schema = StructType([*fields, StructField("batch_id", LongType())])
        self._table = Table(
            job.spark, f"{job.folder}/{name}", table_schema, Layout(("batch_id",))
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        self._table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")
