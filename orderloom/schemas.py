"""Table schemas, input schemas and key column definitions.

A *file* is one spreadsheet from one source (a shop). A *unit* is one tab of a file; it is
skipped, loaded or marked as failed as a whole. A *line* is one line item of an order.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FILE_KEY = ["source", "source_file_id"]
UNIT_KEY = ["source", "source_file_id", "sheet_kind"]
LINE_KEY = ["source", "order_name", "lineitem_id"]
FILE_DETAILS = ["source_file_name", "source_yyyymm", "drive_modified_time"]

# Rows are merged into the main table in this order, so the last row takes precedence on a key conflict.
LOAD_ORDER = ["source_yyyymm", "source_file_id", "source_row_number"]

_LINEAGE_FIELDS = [
    StructField("source", StringType(), nullable=False),
    StructField("sheet_kind", StringType(), nullable=False),
    StructField("source_file_id", StringType(), nullable=False),
    StructField("source_file_name", StringType(), nullable=False),
    StructField("source_yyyymm", StringType(), nullable=False),
]

STAGING = StructType(
    [
        StructField("raw_payload", StringType()),
        *_LINEAGE_FIELDS,
        StructField("source_row_number", LongType(), nullable=False),
        StructField("drive_modified_time", TimestampType()),
        StructField("row_hash", StringType(), nullable=False),
        StructField("ingested_at", TimestampType(), nullable=False),
        StructField("updated_ingestion_at", TimestampType()),
    ]
)

# Payload fields that are also stored as typed columns in the main table.
PROMOTED = StructType(
    [
        StructField("order_name", StringType()),
        StructField("lineitem_id", StringType()),
        StructField("lineitem_sku", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("cancelled_at", TimestampType()),
        StructField("shipping_lines_ids", StringType()),
    ]
)

PROMOTED_TIMES = [field.name for field in PROMOTED if field.dataType == TimestampType()]

MAIN = StructType([*STAGING, *PROMOTED])

MANIFEST = StructType(
    [
        *_LINEAGE_FIELDS,
        StructField("drive_modified_time", TimestampType()),
        StructField("last_ingested_at", TimestampType()),
        StructField("row_count", LongType()),
        StructField("status", StringType(), nullable=False),
        StructField("error_message", StringType()),
        StructField("md5_checksum", StringType()),
        StructField("sha1_checksum", StringType()),
        StructField("sha256_checksum", StringType()),
        StructField("sheet_title", StringType()),
        StructField("sheet_id", LongType()),
        StructField("created_manifest_at", TimestampType(), nullable=False),
        StructField("updated_manifest_at", TimestampType(), nullable=False),
    ]
)

# Cell fields: type tag (t), text value (v) and the underlying stored text of an error cell (raw).
CELL = "struct<t:string,v:string,raw:string>"

FILE_LISTING = (
    "file_id string, source string, file_name string, mime_type string, modified_time timestamp,"
    " trashed boolean, url string, md5_checksum string, sha1_checksum string,"
    " sha256_checksum string"
)
LISTING_POLLS = (
    "file_id string, source string, file_name string, mime_type string, modified_time string,"
    " polled_at timestamp"
)
FETCH_FAILURES = "source_file_id string, stage string, message string"
TABS = (
    "source string, source_file_id string, title string, sheet_id bigint, row_count bigint,"
    " column_count bigint"
)
GRID = (
    "source string, source_file_id string, sheet_kind string, row_number bigint,"
    f" cells array<{CELL}>"
)
VALUE_GRIDS = "source string, source_file_id string, sheet_kind string, response string"
WORKBOOKS = "file_id string, source string, file_name string, modified_time timestamp, content binary"
JSON_LINES = "jsonl_name string, line_number bigint, line_text string"
