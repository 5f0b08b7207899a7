"""Landing zone for exported workbooks, with one folder per source.

Shops can upload ``<root>/<source>/monthly_order_YYYYMM.xlsx`` directly. Such a file uses its relative
path as its ID, its file name without the extension as its name, and its own modification time.
Files written by ``land_workbooks`` keep their original ID, name and modification time through an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from orderloom.functions.text import matches
from orderloom.scratch import materialize
from orderloom.sources import task_files
from orderloom.storage import Location

WORKBOOK_EXTENSION = "xlsx"

_INDEX = "_index/files"
_INDEX_SCHEMA = "path string, file_id string, source string, file_name string, modified_time timestamp"

# Zipped XML is slow to decode, so the target input size per task is much smaller than for Parquet.
_BYTES_PER_TASK = 16 << 20


def write_files(chunks_df: DataFrame) -> int:
    """Write ``content`` to ``file_path`` and return the number of files.

    All chunks of a file must be consecutive rows in the same partition.
    """
    counts_df = chunks_df.select("file_path", "content").mapInArrow(
        task_files.write_contents, "files long"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def land_workbooks(workbooks_df: DataFrame, root: str) -> int:
    """Write each workbook unchanged to its source's folder under ``root``, which must be empty."""
    landing_zone = Location(workbooks_df.sparkSession, root)
    if landing_zone.names():
        raise ValueError(f"{landing_zone.uri} is not empty")
    file_id_hash = F.substring(F.sha2("file_id", 256), 1, 32)
    safe_name = F.concat_ws(
        ".",
        _to_safe_filename(F.col("file_name")),
        file_id_hash,
        F.lit(WORKBOOK_EXTENSION),
    )
    files_df = workbooks_df.withColumn(
        "path", F.concat_ws("/", _to_safe_filename(F.col("source")), safe_name)
    )
    files_df.select(
        "path", "file_id", "source", "file_name", "modified_time"
    ).write.parquet(f"{landing_zone.uri}/{_INDEX}")
    return write_files(
        files_df.withColumn(
            "file_path", F.concat(F.lit(f"{landing_zone.uri}/"), "path")
        )
    )


def _to_safe_filename(name: Column) -> Column:
    """Return ``name`` if it is a portable file name, otherwise its SHA-256 hash."""
    return F.when(matches(name, r"[A-Za-z0-9][\w-]{0,99}"), name).otherwise(
        F.sha2(name, 256)
    )


def list_landed(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Return a snapshot of the files directly inside every source's folder, or only that of ``source``.

    Columns: ``file_id``, ``source``, ``file_name``, ``extension``, ``modified_time``,
    ``size_bytes`` and ``file_path``. The listing runs on the executors and includes empty files.
    """
    landing_zone = Location(spark, root)
    listing_schema = from_arrow_schema(task_files.LISTING)
    folder_filter = F.col("is_folder")
    if source is not None:
        folder_filter &= F.substring_index("file_path", "/", -1).isin(
            source, _to_safe_filename(F.lit(source))
        )
    files_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit(landing_zone.uri).alias("file_path"))
        .mapInArrow(task_files.list_children, listing_schema)
        .where(folder_filter)
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
        .mapInArrow(task_files.list_children, listing_schema)
        .where("NOT is_folder")
        .withColumn("path", F.substring_index("file_path", "/", -2))
    )
    base_name = F.substring_index("path", "/", -1)
    metadata_columns = {
        "file_id": F.col("path"),
        "source": F.substring_index("path", "/", 1),
        "file_name": F.regexp_replace(base_name, r"\.[^.]*\z", ""),
        "modified_time": files_df["modified_time"],
    }
    if (landing_zone / _INDEX).exists():
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{landing_zone.uri}/{_INDEX}"
        )
        files_df = files_df.join(index_df, "path", "left")
        metadata_columns = {
            name: F.coalesce(index_df[name], fallback)
            for name, fallback in metadata_columns.items()
        }
    listing_df = files_df.select(
        *[value.alias(name) for name, value in metadata_columns.items()],
        F.regexp_extract(base_name, r"\.([^.]*)\z", 1).alias("extension"),
        "size_bytes",
        "file_path",
    )
    return materialize(listing_df, "landed-files")


def repartition_files_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on the total file size. Only paths are shuffled, not contents."""
    total_bytes = files_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return files_df.repartition(num_partitions, "file_path")


def with_checksums(files_df: DataFrame) -> DataFrame:
    """Add MD5, SHA-1 and SHA-256 checksums of each listed file's contents."""
    checksums = {
        "md5_checksum": F.md5("content"),
        "sha1_checksum": F.sha1("content"),
        "sha256_checksum": F.sha2("content", 256),
    }
    schema = StructType([*files_df.schema, StructField("content", BinaryType())])
    return (
        repartition_files_by_size(files_df)
        .mapInArrow(task_files.read_contents, schema)
        .withColumns(checksums)
        .drop("content")
    )
