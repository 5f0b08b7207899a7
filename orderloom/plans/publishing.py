"""Keep the published order lines and monthly sales in sync with the main table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.analytics.lines import (
    ORDER_LINES,
    order_lines,
    find_duplicate_lines,
    with_lifecycle,
)
from orderloom.analytics.sales import monthly_net_sales
from orderloom.functions.times import utc_month
from orderloom.schemas import LINE_KEY
from orderloom.scratch import materialize
from orderloom.skew import (
    broadcast_if_small,
    fits_broadcast,
    filter_by_groups,
    filter_by_stored_groups,
    key_size_expr,
    prefilter_by_hash,
)
from orderloom.sources.tables import (
    FLAT,
    SOURCE_BUCKETS,
    Layout,
    Table,
    with_source_buckets,
)

_LEDGER_KEY = ["source", "currency"]
_MONTH_KEY = [*_LEDGER_KEY, "order_month"]
_SUM_COLUMNS = [
    "line_count",
    "cancelled_lines",
    "expired_lines",
    "ordered_amount",
    "kept_amount",
]
_SALES_SCHEMA = (
    "source string, currency string, order_month string, line_count bigint, order_count bigint,"
    " cancelled_lines bigint, expired_lines bigint, ordered_amount decimal(32,2), kept_amount decimal(32,2),"
    " cancel_rate double"
)


class PublishedSales:
    """The published ``lines`` and ``sales`` tables, stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = SOURCE_BUCKETS):
        yearly_layout = Layout(("created_year",), tuple(LINE_KEY))
        self.lines = Table(
            spark,
            f"{root}/lines",
            ORDER_LINES,
            with_source_buckets(yearly_layout, buckets),
        )
        self.sales = Table(
            spark,
            f"{root}/sales",
            StructType.fromDDL(_SALES_SCHEMA),
            with_source_buckets(FLAT, buckets),
        )

    def rebuild(self, main_df: DataFrame) -> PublishedSales:
        """Recompute both tables from the full main table."""
        self.lines.replace(order_lines(main_df, find_duplicate_lines(main_df)))
        self.sales.replace(
            monthly_net_sales(with_lifecycle(self.lines.read(), main_df))
        )
        return self

    def refresh(self, main_table: Table, changed_rows: DataFrame) -> PublishedSales:
        """Recompute the order lines affected by ``changed_rows``, their old and new months, and the totals.

        Sales are written first, so a retry can still use the old lines to find which months to recompute.
        """
        changed_keys = materialize(
            changed_rows.select(LINE_KEY).dropna().distinct(), "touched"
        )
        main_df = main_table.of_sources(changed_keys)
        new_lines = materialize(_get_affected_lines(main_df, changed_keys), "lines")
        old_lines, unchanged_lines = _split(
            self.lines.create().of_sources(changed_keys), changed_keys
        )
        current_lines = unchanged_lines.unionByName(new_lines)
        affected_lines = old_lines.unionByName(new_lines)
        affected_months = materialize(
            _dated(affected_lines).select(_MONTH_KEY).distinct(), "months"
        )

        new_sales = monthly_net_sales(
            with_lifecycle(
                filter_by_stored_groups(_dated(current_lines), affected_months), main_df
            )
        )
        new_sales = materialize(new_sales.filter("order_month != 'all'"), "restated")
        ledger_keys = materialize(
            affected_months.select(_LEDGER_KEY).distinct(), "ledgers"
        )
        groups = affected_months.union(
            ledger_keys.withColumn("order_month", F.lit("all"))
        )
        unchanged_sales = filter_by_groups(
            filter_by_groups(self.sales.create().of_sources(changed_keys), ledger_keys),
            groups,
            "left_anti",
        )
        totals = _compute_totals(
            unchanged_sales.unionByName(new_sales),
            filter_by_stored_groups(_dated(current_lines), ledger_keys),
        )
        self.sales.replace_groups(
            groups, new_sales.unionByName(materialize(totals, "totals"))
        )

        partitions = self.lines.partitions_of(affected_lines)
        self.lines.rewrite(self.lines.within(current_lines, partitions), partitions)
        return self


def flag_restatements(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return ``new_sales`` with ``previous_kept_amount`` and a ``restated`` flag set where any metric changed."""
    join_key = F.struct(*_MONTH_KEY).alias("group")
    metrics = F.struct("order_count", *_SUM_COLUMNS)
    return (
        new_sales.select("*", join_key)
        .join(old_sales.select(join_key, metrics.alias("previous")), "group", "left")
        .select(
            *new_sales.columns,
            F.col("previous.kept_amount").alias("previous_kept_amount"),
            F.coalesce(F.col("previous") != metrics, F.lit(False)).alias("restated"),
        )
    )


def _get_affected_lines(main_df: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Return the order lines for ``changed_keys``.

    Uses an inner join because a semi join would be pushed below the typed projection and shuffle the payloads.
    """
    candidates = prefilter_by_hash(main_df, changed_keys)
    return order_lines(candidates, find_duplicate_lines(candidates)).join(
        broadcast_if_small(changed_keys, key_size_expr(*LINE_KEY)), LINE_KEY
    )


def _split(lines: DataFrame, changed_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into changed and unchanged rows. A shuffle join is materialized so it runs only once."""
    flagged_keys = changed_keys.withColumn("mark", F.lit(True))
    if fits_broadcast(changed_keys, key_size_expr(*LINE_KEY)):
        flagged_lines = lines.join(F.broadcast(flagged_keys), LINE_KEY, "left")
    else:
        flagged_lines = materialize(
            lines.join(flagged_keys.hint("merge"), LINE_KEY, "left"), "marked"
        )
    return flagged_lines.filter("mark").drop("mark"), flagged_lines.filter(
        "mark IS NULL"
    ).drop("mark")


def _dated(lines: DataFrame) -> DataFrame:
    return lines.filter("created_at IS NOT NULL").withColumn(
        "order_month", utc_month("created_at")
    )


def _compute_totals(monthly_sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum monthly sales per source and currency. Orders are counted from ``lines`` because they can span months."""
    order_counts = lines.groupBy(_LEDGER_KEY).agg(
        F.expr("count(DISTINCT order_name) AS order_count")
    )
    return (
        monthly_sales.select(*_LEDGER_KEY, *_SUM_COLUMNS)
        .unionByName(order_counts, allowMissingColumns=True)
        .groupBy(_LEDGER_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("order_count", *_SUM_COLUMNS)])
        .withColumns(
            {
                "order_month": F.lit("all"),
                "cancel_rate": F.expr("cancelled_lines / line_count"),
            }
        )
    )
