"""Typed, deduplicated order lines and their lifecycle states, used as input to the other analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderloom.functions.json_text import extract_fields
from orderloom.functions.sharing import bind
from orderloom.functions.text import matches
from orderloom.functions.times import parse_sheet_time
from orderloom.operators.payloads import SHIPPED_AT_FIELD, with_fields
from orderloom.schemas import LINE_KEY, LOAD_ORDER
from orderloom.scratch import materialize
from orderloom.skew import split_by_hash_match
from orderloom.sources.tables import Layout, Table

_AMOUNT = DecimalType(14, 2)
_COUNT = IntegerType()

_IS_ORDER_LINE = (
    "sheet_kind = 'order' AND order_name IS NOT NULL AND lineitem_id IS NOT NULL"
)

# Values that do not match these patterns, such as ``1,200`` or ``1.2E+3``, are parsed as null.
_NUMERIC_PATTERNS = {_AMOUNT: r"-?\d{1,12}(?:\.\d\d?)?", _COUNT: r"-?\d{1,6}"}

# Maps each output column to its payload field and data type.
_PAYLOAD_FIELDS = {
    "customer_id": ("customer_id", StringType()),
    "currency": ("currency", StringType()),
    "gateway": ("payment_gateway_name", StringType()),
    "product_type": ("lineitem_product_type", StringType()),
    "shipping_code": ("shipping_lines_codes", StringType()),
    "price": ("lineitem_price", _AMOUNT),
    "discount": ("lineitem_discount_allocations_total_amount", _AMOUNT),
    "subtotal": ("subtotal", _AMOUNT),
    "quantity": ("lineitem_quantity", _COUNT),
    "orders_count": ("customer_orders_count", _COUNT),
}

ORDER_LINES = StructType(
    [
        *[StructField(name, StringType(), nullable=False) for name in LINE_KEY],
        StructField("created_at", TimestampType()),
        StructField("lineitem_sku", StringType()),
        *[StructField(name, dtype) for name, (_, dtype) in _PAYLOAD_FIELDS.items()],
        StructField("net_amount", DecimalType(22, 2)),
    ]
)


def order_lines_table(spark: SparkSession, path: str) -> Table:
    """Return the output table for ``order_lines``, which lets analyses avoid reparsing the payloads."""
    return Table(spark, path, ORDER_LINES, Layout(cluster_by=("source", "created_at")))


def find_duplicate_lines(main: DataFrame) -> DataFrame:
    """Materialize and return the keys of order lines that have more than one row."""
    counts = main.filter(_IS_ORDER_LINE).groupBy(LINE_KEY).count()
    return materialize(counts.filter("count > 1").select(LINE_KEY), "repeated")


def order_lines(main: DataFrame, duplicate_keys: DataFrame | None = None) -> DataFrame:
    """Return the last loaded row of each order line, with typed payload fields.

    ``net_amount`` is ``price * quantity - discount``. Pass ``find_duplicate_lines(main)`` as
    ``duplicate_keys`` to avoid shuffling the payloads of lines that have no duplicates.
    """
    orders = main.filter(_IS_ORDER_LINE)
    to_dedup, unique = (
        (orders, orders.limit(0))
        if duplicate_keys is None
        else split_by_hash_match(orders, duplicate_keys)
    )
    latest_row = F.max(
        F.struct(
            *LOAD_ORDER, "ingested_at", "raw_payload", "created_at", "lineitem_sku"
        )
    )
    deduplicated = (
        to_dedup.groupBy(LINE_KEY)
        .agg(latest_row.alias("last"))
        .selectExpr(
            *LINE_KEY, "last.created_at", "last.lineitem_sku", "last.raw_payload"
        )
        .unionByName(
            unique.select(*LINE_KEY, "created_at", "lineitem_sku", "raw_payload")
        )
    )
    typed_cols = [
        _cast_field(field, dtype).alias(name)
        for name, (field, dtype) in _PAYLOAD_FIELDS.items()
    ]
    return (
        with_fields(deduplicated, *[field for field, _ in _PAYLOAD_FIELDS.values()])
        .select(*LINE_KEY, "created_at", "lineitem_sku", *typed_cols)
        .withColumn(
            "net_amount",
            F.expr("CAST(price * quantity - coalesce(discount, 0) AS decimal(22, 2))"),
        )
    )


def _cast_field(field: str, dtype: DataType) -> Column:
    value = F.col(field).cast(dtype)
    return (
        F.when(matches(field, _NUMERIC_PATTERNS[dtype]), value)
        if dtype in _NUMERIC_PATTERNS
        else value
    )


def with_lifecycle(lines: DataFrame, main: DataFrame) -> DataFrame:
    """Add each line's earliest ``shipped_at``, ``cancelled_at`` and ``expired_at``, and its state.

    Events from all files and months are included. ``line_state`` depends on which events exist, not on
    their timestamps. The order of precedence is ``cancelled``, ``shipped``, ``expired``, then ``open``.
    """
    shipped_at = bind(
        extract_fields("raw_payload", [SHIPPED_AT_FIELD])[0], parse_sheet_time
    )
    events = (
        main.filter("sheet_kind IN ('shipping', 'cancel', 'expired')")
        .withColumn("shipped_at", F.when(F.expr("sheet_kind = 'shipping'"), shipped_at))
        .groupBy(LINE_KEY)
        .agg(
            F.expr("min(shipped_at) AS shipped_at"),
            F.expr(
                "min(cancelled_at) FILTER (WHERE sheet_kind = 'cancel') AS cancelled_at"
            ),
            F.expr(
                "min(updated_at) FILTER (WHERE sheet_kind = 'expired') AS expired_at"
            ),
            F.expr("""CASE WHEN any(sheet_kind = 'cancel') THEN 'cancelled'
                        WHEN any(sheet_kind = 'shipping') THEN 'shipped'
                        ELSE 'expired' END AS line_state"""),
        )
    )
    return lines.join(events, LINE_KEY, "left").fillna("open", ["line_state"])


def subtotal_problems(lines: DataFrame) -> DataFrame:
    """Return orders whose lines do not reconcile with the stated subtotal, a sign of missing or edited rows."""
    problem_expr = """CASE WHEN any(net_amount IS NULL OR subtotal IS NULL) THEN 'unreadable'
                      WHEN min(subtotal) != max(subtotal) THEN 'conflicting'
                      WHEN sum(net_amount) != max(subtotal) THEN 'mismatch' END"""
    orders = lines.groupBy("source", "order_name").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(net_amount) AS line_total"),
        F.expr("max(subtotal) AS stated_subtotal"),
        F.expr(f"{problem_expr} AS problem"),
    )
    return orders.filter("problem IS NOT NULL")
