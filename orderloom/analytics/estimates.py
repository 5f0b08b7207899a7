"""Approximate statistics for quick checks of large loads. Only mergeable sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.payloads import explode_fields, with_fields
from orderloom.scratch import materialize

# Theta sketches keep the 2^14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
# They depend only on the set of values, so duplicates and row order do not affect the estimate.
_LOG_SKETCH_SIZE = 14


def _distinct_sketch(value_col: str, *scope_cols: str) -> Column:
    return F.theta_sketch_agg(
        F.when(F.isnotnull(value_col), F.xxhash64(*scope_cols, value_col)),
        _LOG_SKETCH_SIZE,
    )


def distinct_orders(main: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers at the ``month``, ``source`` and ``all`` grains in one scan."""
    monthly_sketches = (
        with_fields(main.filter("sheet_kind = 'order'"), "customer_id")
        .groupBy("source", "source_yyyymm")
        .agg(
            F.count("*").alias("rows"),
            _distinct_sketch("order_name", "source").alias("orders"),
            _distinct_sketch("customer_id", "source").alias("customers"),
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _LOG_SKETCH_SIZE)).alias(
            f"{name}_estimate"
        )
        for name in ("orders", "customers")
    ]
    return (
        monthly_sketches.rollup("source", "source_yyyymm")
        .agg(F.expr("sum(rows) AS row_count"), *estimates)
        .selectExpr(
            "if(source IS NULL, 'all', if(source_yyyymm IS NULL, 'source', 'month')) AS grain",
            "*",
        )
    )


def field_cardinality(main: DataFrame) -> DataFrame:
    """Return the non-null count and estimated cardinality of each payload field, per sheet kind."""
    return (
        explode_fields(main.select("sheet_kind", "raw_payload"))
        .groupBy("sheet_kind", "field_name")
        .agg(
            F.count("field_value").alias("filled_rows"),
            F.theta_sketch_estimate(_distinct_sketch("field_value")).alias(
                "distinct_estimate"
            ),
        )
    )


def frequent_skus(main: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the SKUs estimated to appear in at least ``min_share`` of a source's order rows.

    The sketch is sized to keep the count error below a quarter of that share.
    """
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    sketches = (
        main.filter("sheet_kind = 'order' AND lineitem_sku IS NOT NULL")
        .groupBy("source")
        .agg(
            F.expr("count(*) AS source_rows"),
            F.expr(f"approx_top_k(lineitem_sku, {top_k}, {max_tracked}) AS top"),
        )
    )
    return (
        sketches.selectExpr(
            "source", "source_rows", "inline(top) AS (lineitem_sku, rows_estimate)"
        )
        .filter(F.col("rows_estimate") >= F.col("source_rows") * min_share)
        .select("source", "lineitem_sku", "source_rows", "rows_estimate")
    )


def order_value_quantiles(
    lines: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per source and currency, with a rank error of at most 0.1%."""
    orders = (
        lines.filter("net_amount IS NOT NULL")
        .groupBy(F.struct("source", "currency").alias("market"), "order_name")
        .agg(F.sum("net_amount").alias("value"))
    )
    orders = materialize(orders.drop("order_name"), "order-values")
    quantiles = F.percentile_approx(
        F.col("value").cast("double"), [p / 100 for p in percents], 1000
    )
    estimates = (
        orders.groupBy("market")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("levels"),
        )
        .selectExpr(
            "market", "order_count", "explode(levels) AS (percent_level, rounded)"
        )
    )
    # The sketch uses doubles, so join back to the orders to recover the exact decimal amount.
    return (
        orders.withColumn("rounded", F.col("value").cast("double"))
        .join(estimates, ["market", "rounded"])
        .groupBy("market.source", "market.currency", "percent_level", "order_count")
        .agg(F.min("value").alias("value_estimate"))
    )
