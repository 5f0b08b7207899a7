"""Exact sales metrics. Months are derived from ``created_at`` in UTC; amounts are never summed across currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.times import (
    month_number,
    month_text,
    seconds_between,
    utc_month,
)
from orderloom.operators.running import sum_after, sum_before, with_running

_IS_SHIPPED_OR_OPEN = "line_state IN ('shipped', 'open')"


def _with_order_month(lines: DataFrame) -> DataFrame:
    return lines.filter("created_at IS NOT NULL").withColumn(
        "order_month", utc_month("created_at")
    )


def monthly_net_sales(lifecycle: DataFrame) -> DataFrame:
    """Aggregate sales per source, currency and month, with and without cancelled and expired lines.

    An ``all`` row holds the totals across months for each source and currency.
    """
    lines = _with_order_month(lifecycle).withColumn(
        "order_month", F.expr("explode(array(order_month, 'all'))")
    )
    return (
        lines.groupBy("source", "currency", "order_month")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_name) AS order_count"),
            F.expr("count_if(line_state = 'cancelled') AS cancelled_lines"),
            F.expr("count_if(line_state = 'expired') AS expired_lines"),
            F.expr("coalesce(sum(net_amount), 0) AS ordered_amount"),
            F.expr(
                f"coalesce(sum(net_amount) FILTER (WHERE {_IS_SHIPPED_OR_OPEN}), 0) AS kept_amount"
            ),
        )
        .withColumn("cancel_rate", F.expr("cancelled_lines / line_count"))
    )


def top_skus(lifecycle: DataFrame, count: int = 10) -> DataFrame:
    """Return the best-selling SKUs per source and month, excluding cancelled and expired lines.

    Spark also applies the rank limit before the shuffle, so no task ranks a shop's whole catalogue.
    """
    sku_sales = (
        _with_order_month(lifecycle)
        .filter(
            f"lineitem_sku IS NOT NULL AND quantity IS NOT NULL AND {_IS_SHIPPED_OR_OPEN}"
        )
        .groupBy("source", "order_month", "lineitem_sku")
        .agg(
            F.expr("sum(quantity) AS units_sold"),
            F.expr("count(DISTINCT order_name) AS order_count"),
        )
    )
    rank_window = Window.partitionBy("source", "order_month").orderBy(
        F.desc("units_sold"), "lineitem_sku"
    )
    return (
        sku_sales.withColumn("sku_rank", F.row_number().over(rank_window))
        .filter(F.col("sku_rank") <= count)
        .select(
            "source",
            "order_month",
            "sku_rank",
            "lineitem_sku",
            "units_sold",
            "order_count",
        )
    )


def lead_times(lifecycle: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds from order to shipment, per source and shipping method.

    Uses a cumulative histogram because Spark's exact percentile would hold a whole group in one
    buffer. Lines with negative lead times are counted but excluded from the percentiles.
    """
    group_cols = ["source", "shipping_code"]
    histogram = (
        lifecycle.withColumn("lead", seconds_between("created_at", "shipped_at"))
        .filter("lead IS NOT NULL")
        .groupBy(*group_cols, F.expr("greatest(lead, -1) AS seconds"))
        .agg(
            F.expr("count_if(lead >= 0) AS lines"),
            F.expr("count_if(lead < 0) AS negative"),
        )
    )
    cumulative = with_running(
        histogram,
        group_cols,
        ["seconds"],
        below=sum_before("lines"),
        above=sum_after("lines"),
    )

    def percentile_expr(percent: int) -> str:
        return f"min(seconds) FILTER (WHERE lines > 0 AND 100 * (below + lines) >= {percent} * (below + lines + above))"

    return cumulative.groupBy(group_cols).agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(negative) AS negative_lines"),
        F.expr(f"{percentile_expr(50)} AS median_seconds"),
        F.expr(f"{percentile_expr(90)} AS p90_seconds"),
        F.expr(f"{percentile_expr(100)} AS max_seconds"),
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-order month.

    Both windows run over distinct months, so partition size is bounded regardless of order volume.
    """
    activity = (
        lines.filter("customer_id IS NOT NULL AND created_at IS NOT NULL")
        .select("source", "customer_id", month_number("created_at").alias("month"))
        .distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("source", "customer_id"))
        )
    )
    active_counts = activity.groupBy("source", "cohort", "month").agg(
        F.expr("count(*) AS active_customers")
    )
    return active_counts.select(
        "source",
        month_text(F.col("cohort")).alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        "active_customers",
        F.max("active_customers")
        .over(Window.partitionBy("source", "cohort"))
        .alias("cohort_size"),
    ).withColumn("retention", F.expr("active_customers / cohort_size"))
