"""Fixed-schema Parquet tables and the three-table warehouse built on them."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from orderloom import schemas
from orderloom.functions.times import calendar_date, utc_month
from orderloom.skew import filter_by_groups
from orderloom.storage import Location, OwnedFolder

log = logging.getLogger(__name__)

# Enough for a few hundred shops. Choose a count that limits each partition to a few hundred megabytes.
SOURCE_BUCKETS = 8

# JSON payloads and hexadecimal hashes are twice as large with Snappy.
COMPRESSION = "zstd"

# Partition columns that are not in the schema but are derived from ``created_at`` or ``source``.
_BUCKET = "source_bucket"
_PERIODS = {
    "created_date": (DateType(), calendar_date),
    "created_month": (StringType(), utc_month),
    "created_year": (IntegerType(), lambda timestamp: F.year(calendar_date(timestamp))),
}

# Range partitioning by bucket and source yields few files per partition of these columns, unlike months or days.
_LOW_CARDINALITY_COLUMNS = {_BUCKET, "source", "sheet_kind", "created_year"}


@dataclass(frozen=True)
class Layout:
    """A table's partition columns and the sort order within each file.

    The first partition column may be ``source_bucket``, which hashes sources into the given number of ``buckets``.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    buckets: int = 1024


_BY_LINE = ("source_yyyymm", "order_name", "lineitem_id")
_BY_FILE = ("source_yyyymm", "source_file_id", "sheet_kind")
_ROUTING_COLUMNS = ("source", "sheet_kind")

FLAT = Layout()
DAILY = Layout(("created_date",), _BY_LINE)
MONTHLY = Layout(("created_month",), (*_ROUTING_COLUMNS, *_BY_LINE))
YEARLY = Layout(("created_year",), (*_ROUTING_COLUMNS, *_BY_LINE))


def with_source_buckets(layout: Layout, num_buckets: int = SOURCE_BUCKETS) -> Layout:
    """Partition the layout by source bucket first, so that processing a few sources touches only their buckets."""
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    return Layout(
        (_BUCKET, *layout.partition_by), layout.cluster_by or ("source",), num_buckets
    )


def _partition_key(values: Iterable[Column]) -> Column:
    """Build a null-safe partition key by encoding the partition values as a JSON array."""
    return F.to_json(F.array(*[value.cast("string") for value in values]))


def _filter_partitions(
    df: DataFrame, key: Column, partitions: Collection[str]
) -> DataFrame:
    """Return the rows whose partition ``key`` is in ``partitions``."""
    key_literals = (
        ",".join(f"X'{partition.encode().hex()}'" for partition in partitions) or "NULL"
    )
    return (
        df.withColumn("_key", key)
        .filter(f"binary(_key) IN ({key_literals})")
        .drop("_key")
    )


class Table:
    """A table stored as plain partitioned Parquet under ``<path>/data``.

    ``seed`` provides initial rows stored elsewhere, such as an export from a legacy system. They
    are read in place until the table's first write, which avoids copying them only to rewrite
    them. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout = FLAT,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.layout = layout
        self._seed = seed
        self._home = Location(spark, path)
        self._written = self._home / "_written"
        self.data_path = f"{self._home.uri}/data"

    def create(self) -> Table:
        """Create the table if it does not exist, and complete any interrupted rewrite."""
        purpose = f"a table of {self.schema.simpleString()} partitioned by {self.layout.partition_by}"
        self._home.claim(
            f"{purpose} in {self.layout.buckets} buckets"
            if self._is_bucketed
            else purpose
        )
        for journal in self._unfinished():
            self._apply(journal)
            (journal / "applied").write_text()
            log.warning(
                "finished the rewrite that an earlier run left in %s; that folder can be deleted",
                journal.uri,
            )
        return self

    def is_written(self) -> bool:
        return self._written.exists()

    def scan(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or at least those in ``buckets``, including the partition columns for partition pruning."""
        if self._unfinished():
            raise RuntimeError(
                f"{self._home.uri} is being rewritten; if that run was stopped, run the job again"
            )
        if self.is_written():
            # Partition paths do not distinguish empty strings from nulls, but required columns are never null.
            required_columns = [
                field.name for field in self.schema if not field.nullable
            ]
            return self._files(buckets).fillna(
                "",
                [name for name in self.layout.partition_by if name in required_columns],
            )
        return (self.no_rows() if self._seed is None else self._seed).withColumns(
            self._derived
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partition keys."""
        if partitions is None:
            return self.scan().selectExpr(*self.schema.names)
        df = self.scan(
            {int(json.loads(key)[0]) for key in partitions}
            if self._is_bucketed
            else None
        )
        key = _partition_key(map(F.col, self.layout.partition_by))
        return _filter_partitions(df, key, partitions).selectExpr(*self.schema.names)

    def of_sources(self, df: DataFrame) -> DataFrame:
        """Read a superset of the table's rows for each ``source`` in ``df``, pruning partitions where possible."""
        if not self.is_written() or not {"source", _BUCKET} & set(
            self.layout.partition_by
        ):
            return self.read()
        buckets = [row[0] for row in df.select(self.bucket()).distinct().collect()]
        pruned_df = (
            self.scan(buckets)
            if self._is_bucketed
            else self.scan().filter(self.bucket().isin(buckets))
        )
        return pruned_df.selectExpr(*self.schema.names)

    def no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def bucket(self) -> Column:
        """Return an expression for the hash bucket of a row's source."""
        return F.expr(f"int(pmod(xxhash64(source), {self.layout.buckets}))")

    def partition_key(self) -> Column:
        """Return the partition key expression for rows with the table's schema."""
        return _partition_key(
            self._derived.get(name, F.col(name)) for name in self.layout.partition_by
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition keys of ``df``, or ``None`` (all partitions) before the first write."""
        if not self.is_written():
            return None
        return [row[0] for row in df.select(self.partition_key()).distinct().collect()]

    def within(self, df: DataFrame, partitions: Collection[str] | None) -> DataFrame:
        """Filter ``df`` to the given partitions. ``None`` selects all partitions."""
        return (
            df
            if partitions is None
            else _filter_partitions(df, self.partition_key(), partitions)
        )

    def replace(self, df: DataFrame, *, in_ranges: bool = False) -> Table:
        """Overwrite the table with ``df``, which must not read from this table's own files.

        Set ``in_ranges`` if ``df`` is already evenly range-partitioned by ``bucket`` and source. This
        avoids another shuffle when each range maps to only a few table partitions.
        """
        self.create()._write(df, "overwrite", in_ranges=in_ranges)
        return self

    def append(self, df: DataFrame, *, in_ranges: bool = False) -> Table:
        """Append ``df`` to the table. See ``replace`` for ``in_ranges``."""
        if not self.is_written():
            return self.replace(self.read().unionByName(df.select(self.schema.names)))
        self.create()._write(df, "append", in_ranges=in_ranges)
        return self

    def replace_partitions(self, df: DataFrame) -> Table:
        """Overwrite only the partitions present in ``df``. This operation is idempotent."""
        if self._seed is not None and not self.is_written():
            self.replace(self._seed)
        self.create()._write(df, "overwrite", dynamic=True)
        return self

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> Table:
        """Delete the rows matching ``groups_df`` on its columns, which must include ``source``, and insert ``df``.

        Both inputs are read several times, so they should be materialized. This operation is idempotent.
        """
        df = df.select(self.schema.names)
        partitions = self.create().partitions_of(
            filter_by_groups(self.of_sources(groups_df), groups_df).unionByName(df)
        )
        return self.rewrite(
            filter_by_groups(self.read(partitions), groups_df, "left_anti").unionByName(
                df
            ),
            partitions,
        )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        fills_all: bool = False,
        in_ranges: bool = False,
    ) -> Table:
        """Overwrite the given partitions, or the whole table, with rows derived from the table itself.

        An interrupted overwrite would lose its own input, so the new rows are written to a
        write-ahead journal first, and ``create`` replays any complete journal that it finds.
        Set ``fills_all`` if every partition receives at least one row, to skip the check for emptied partitions.
        See ``replace`` for ``in_ranges``; the journal's files preserve the ranges.
        """
        if not self.is_written():
            if partitions is not None:
                raise ValueError(
                    "a table that was never written can only be rewritten whole"
                )
            return self.replace(df, in_ranges=in_ranges)
        if partitions is not None and not partitions:
            return self
        journal = OwnedFolder(self.spark, f"{self._home.uri}/_journal/{uuid4().hex}")
        try:
            self._checked(df).write.parquet(
                f"{journal.uri}/rows", compression=COMPRESSION
            )
        except Exception:
            journal.remove()
            raise
        (journal / "ready").write_text(
            json.dumps(None if partitions is None else list(partitions))
        )
        self._apply(journal, fills_all, in_ranges)
        journal.remove(first="ready")
        return self

    def _unfinished(self) -> list[Location]:
        journal_root = self._home / "_journal"
        entries_by_journal = {
            name: (journal_root / name).names() for name in journal_root.names()
        }
        return [
            journal_root / name
            for name, entries in entries_by_journal.items()
            if "ready" in entries and "applied" not in entries
        ]

    def _apply(
        self, journal: Location, fills_all: bool = False, in_ranges: bool = False
    ) -> None:
        partitions = json.loads((journal / "ready").read_text())
        df = self.spark.read.schema(self.schema).parquet(f"{journal.uri}/rows")
        is_partial = partitions is not None and bool(self.layout.partition_by)
        self._write(df, "overwrite", dynamic=is_partial, in_ranges=in_ranges)
        if is_partial and not fills_all:
            written_partitions = {
                row[0] for row in df.select(self.partition_key()).distinct().collect()
            }
            self._empty(set(partitions) - written_partitions)

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate each partition explicitly, since a dynamic overwrite skips partitions that receive no rows."""
        if not partitions:
            return
        view_name = f"table_{uuid4().hex}"
        self._files().createTempView(view_name)
        partition_columns = self.layout.partition_by
        partition_spec = ", ".join(f"{name} = :{name}" for name in partition_columns)
        null_exprs = ", ".join(
            "NULL" for name in self.schema.names if name not in partition_columns
        )
        try:
            for key in partitions:
                statement = f"INSERT OVERWRITE {view_name} PARTITION ({partition_spec}) SELECT {null_exprs} WHERE false"
                self.spark.sql(
                    statement, args=dict(zip(partition_columns, json.loads(key)))
                )
        finally:
            self.spark.catalog.dropTempView(view_name)

    def _files(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table's data files. If ``buckets`` is given, file listing is skipped for all other buckets."""
        derived_fields = [
            StructField(name, IntegerType() if name == _BUCKET else _PERIODS[name][0])
            for name in self._derived
        ]
        reader = self.spark.read.schema(StructType([*self.schema, *derived_fields]))
        if buckets is None:
            return reader.parquet(self.data_path)
        bucket_folders = {f"{_BUCKET}={bucket}" for bucket in buckets} & set(
            Location(self.spark, self.data_path).names()
        )
        if not bucket_folders:
            return self.no_rows().withColumns(self._derived)
        return reader.option("basePath", self.data_path).parquet(
            *[f"{self.data_path}/{name}" for name in bucket_folders]
        )

    @property
    def _is_bucketed(self) -> bool:
        return self.layout.partition_by[:1] == (_BUCKET,)

    @cached_property
    def _derived(self) -> dict[str, Column]:
        derived_names = [
            name for name in self.layout.partition_by if name not in self.schema.names
        ]
        return {
            name: self.bucket() if name == _BUCKET else _PERIODS[name][1]("created_at")
            for name in derived_names
        }

    def _checked(self, df: DataFrame) -> DataFrame:
        """Cast to the table schema and fail the write on nulls in required columns, which Parquet does not enforce."""
        columns = []
        for field in self.schema:
            expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('required column {field.name} is null'))"
            columns.append(f"{expr} AS {field.name}")
        return df.selectExpr(*columns)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        *,
        dynamic: bool = False,
        in_ranges: bool = False,
    ) -> None:
        partition_by = self.layout.partition_by
        cluster_by = self.layout.cluster_by
        df = self._checked(df).withColumns(self._derived)
        if cluster_by:
            if not (in_ranges and set(partition_by) <= _LOW_CARDINALITY_COLUMNS):
                # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
                df = df.hint("rebalance", *partition_by)
            df = df.sortWithinPartitions(*partition_by, *cluster_by)
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
            .partitionBy(*partition_by)
            .parquet(self.data_path, compression=COMPRESSION)
        )
        if not self.is_written():
            self._written.write_text()


@dataclass(frozen=True)
class WarehouseLayout:
    main: Layout = MONTHLY
    staging: Layout = FLAT
    manifest: Layout = Layout(cluster_by=_BY_FILE)


def make_bucketed_layout(
    num_buckets: int = SOURCE_BUCKETS, period_layout: Layout = YEARLY
) -> WarehouseLayout:
    """Build a layout where a file edit rewrites one bucket's period and partition count does not grow with shops."""
    return WarehouseLayout(
        with_source_buckets(period_layout, num_buckets),
        FLAT,
        with_source_buckets(WarehouseLayout.manifest, num_buckets),
    )


BY_BUCKET = make_bucketed_layout()

# In these two layouts, the partition count depends only on the date range, not on the number of shops.
BY_MONTH = WarehouseLayout()
BY_DAY = WarehouseLayout(main=DAILY)

# Each source and sheet kind has its own partitions, which can be read or access-controlled independently.
BY_SOURCE = WarehouseLayout(
    Layout(_ROUTING_COLUMNS, _BY_LINE),
    Layout(_ROUTING_COLUMNS, _BY_FILE),
    Layout(_ROUTING_COLUMNS, _BY_FILE),
)

# Suits a few large shops: editing one file rewrites only that shop's partitions for the month.
BY_SOURCE_AND_MONTH = replace(
    BY_SOURCE, main=Layout((*_ROUTING_COLUMNS, "created_month"), _BY_LINE)
)


class Warehouse:
    """The ``main``, ``staging`` and ``manifest`` tables under one root folder.

    The constructor does not touch storage; ``create`` does. ``main`` and ``manifest`` accept seed data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: WarehouseLayout = BY_BUCKET,
        *,
        main: DataFrame | None = None,
        manifest: DataFrame | None = None,
    ):
        self.spark, self.root = spark, str(root)
        self.main = Table(spark, f"{root}/main", schemas.MAIN, layout.main, main)
        self.staging = Table(spark, f"{root}/staging", schemas.STAGING, layout.staging)
        self.manifest = Table(
            spark, f"{root}/manifest", schemas.MANIFEST, layout.manifest, manifest
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {"main": self.main, "staging": self.staging, "manifest": self.manifest}

    def create(self) -> Warehouse:
        """Create any missing tables. Existing data is preserved."""
        for table in self.tables.values():
            table.create()
        return self
