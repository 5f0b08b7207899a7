"""Sales metrics, approximate aggregations and models over the loaded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import baskets, estimates, lines, models, sales
from orderloom.queries.common import output_path, publish_metrics
from orderloom.schemas import LINE_KEY
from orderloom.skew import ensure_parallelism
from orderloom.sources.dataset import Dataset


def _read_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["main_rows"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.order_lines(_read_main(spark, data_dir))


def _build_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    main_df = _read_main(spark, data_dir)
    return lines.with_lifecycle(lines.order_lines(main_df), main_df)


def _report_model_metrics(result: models.ModelResult, name: str) -> DataFrame:
    publish_metrics(
        result.predictions.sparkSession, result.metrics, f"{name}_on_held_out_data"
    )
    return result.predictions


def order_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded orders as a table with one typed row per line and return its rows."""
    table = lines.order_lines_table(spark, output_path(spark, "order-lines"))
    return table.replace(_lines(spark, data_dir)).read()


def order_line_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order line's current state from its shipment, cancellation and expiry events."""
    timestamp_columns = ["created_at", "shipped_at", "cancelled_at", "expired_at"]
    return _build_lifecycle(spark, data_dir).select(
        *LINE_KEY, *timestamp_columns, "line_state"
    )


def order_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose loaded lines do not sum to their stated subtotal."""
    return lines.subtotal_problems(_lines(spark, data_dir))


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per shop and currency, before and after cancellations and expiries."""
    return sales.monthly_net_sales(_build_lifecycle(spark, data_dir))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling SKUs per shop and month."""
    return sales.top_skus(_build_lifecycle(spark, data_dir))


def fulfillment_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of order-to-shipment time per shop and shipping method."""
    return sales.lead_times(_build_lifecycle(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repeat purchases by month of first order."""
    return sales.customer_cohorts(_lines(spark, data_dir))


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of SKUs that are frequently ordered together in each shop."""
    return baskets.frequent_sku_sets(_read_main(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per month, per shop and overall."""
    return estimates.distinct_orders(_read_main(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each payload field's cardinality, to help choose keys and fields to promote to columns."""
    return estimates.field_cardinality(ensure_parallelism(_read_main(spark, data_dir)))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per shop and currency."""
    return estimates.order_value_quantiles(_lines(spark, data_dir))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent SKUs in each shop's order rows, with approximate counts."""
    return estimates.frequent_skus(_read_main(spark, data_dir))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each line in a shop's latest month."""
    return _report_model_metrics(
        models.cancellation_risk(_build_lifecycle(spark, data_dir)), "cancellation_risk"
    )


def lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hours to shipment for each line in a shop's latest month."""
    return _report_model_metrics(
        models.lead_time_forecast(_build_lifecycle(spark, data_dir)),
        "lead_time_forecast",
    )


def header_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest field names for columns whose Japanese or empty header was normalized to ``unnamed``."""
    return _report_model_metrics(
        models.suggest_field_names(Dataset(spark, data_dir)["sheet_rows"]),
        "field_name_model",
    )
