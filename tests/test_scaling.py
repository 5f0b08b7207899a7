"""Scalability tests for query plans: skew handling, column pruning and JVM-only execution."""

from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.analytics import estimates
from orderloom.audits.key_screen import KeyBloomFilter
from orderloom.operators import records, running
from orderloom.queries import analysis, auditing, normalizing, planning, validating
from orderloom.skew import prepare_skew_join_lookup, fan_out_join
from tests.support.samples import assert_same_rows

# These settings make Spark plan small inputs as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@contextmanager
def as_if_large(spark):
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in LARGE_DATA_CONF:
            spark.conf.unset(key)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_large_tab_is_split_across_partitions_and_keeps_its_header(spark):
    grid_df = spark.range(1, 24 * records.ROWS_PER_BLOCK).selectExpr(
        *[f"'one' AS {name}" for name in schemas.UNIT_KEY],
        "id AS row_number",
        "array(struct('string' AS t, if(id = 1, 'Number', string(id)) AS v, string(NULL) AS raw)) AS cells",
    )
    with as_if_large(spark):
        records_df = records.to_records(grid_df)
        assert get_max_partition_fraction(records_df) < 0.35
        assert (
            records_df.filter(
                """raw_payload = '{"number":"' || source_row_number || '"}'"""
            ).count()
            == grid_df.count() - 1
        )


def test_skewed_key_is_split_when_joined_to_its_aggregate(spark):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    with as_if_large(spark):
        joined_df = skewed_df.join(
            prepare_skew_join_lookup(skewed_df.groupBy("key").count()), "key"
        ).filter("id + count > 0")
        assert get_max_partition_fraction(joined_df) < 0.25


def test_fan_out_join_salts_a_single_join_key(spark):
    members_df = spark.range(2000).selectExpr("id div 2000 AS key", "id AS member")
    pairs_df = fan_out_join(
        members_df.withColumnRenamed("member", "origin").filter("origin < 50"),
        members_df,
        "key",
        "origin",
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 50 * 2000
    assert get_max_partition_fraction(pairs_df) < 0.6


def test_running_aggregates_match_window_functions(spark):
    df = spark.range(500).selectExpr(
        "nullif(greatest(id % 7, 4), 6) AS shop", "id", "hash(id) % 50 AS value"
    )
    window = Window.partitionBy("shop").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, 500)
    expected_df = df.select(
        "*",
        F.row_number().over(window).alias("turn"),
        F.zeroifnull(F.sum("value").over(following)).alias("rest"),
        F.max("value").over(preceding).alias("peak"),
        F.min("value").over(following).alias("low"),
    )
    aggregates = {
        "rest": running.sum_after,
        "peak": running.max_before,
        "low": running.min_after,
    }
    with as_if_large(spark):
        columns = {name: aggregate("value") for name, aggregate in aggregates.items()}
        assert_same_rows(
            running.with_running(
                df, ["shop"], ["id"], turn=running.running_row_number(), **columns
            ),
            expected_df,
        )


def generate_orders(spark, start, end):
    return spark.range(start, end).selectExpr(
        "'shop' AS source",
        "'order' AS sheet_kind",
        "string(202601 + id % 2) AS source_yyyymm",
        "string(id) AS order_name",
        "'1' AS lineitem_id",
        "if(id % 49 = 0, 'common', if(id % 103 = 0, 'rare', string(id))) AS lineitem_sku",
        "string(NULL) AS raw_payload",
    )


def test_sketch_estimates_stay_within_tolerance_at_high_cardinality(spark):
    orders_df = generate_orders(spark, 0, 100_000)
    baseline_df = estimates.distinct_orders(orders_df).drop("row_count")
    assert baseline_df.filter("grain = 'all'").first().orders_estimate == pytest.approx(
        100_000, rel=0.03
    )
    assert_same_rows(
        estimates.distinct_orders(orders_df.union(orders_df).repartition(3)).drop(
            "row_count"
        ),
        baseline_df,
    )
    (frequent_sku,) = estimates.frequent_skus(orders_df).collect()
    assert (frequent_sku.lineitem_sku, frequent_sku.rows_estimate) == (
        "common",
        pytest.approx(100_000 / 49, abs=400),
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    KeyBloomFilter(spark, tmp_path).rebuild(generate_orders(spark, 0, 50_000))
    flagged_df = (
        KeyBloomFilter(spark, tmp_path)
        .screen(generate_orders(spark, 0, 100_000))
        .filter("maybe_loaded")
    )
    assert flagged_df.filter("int(order_name) < 50000").count() == 50_000
    assert flagged_df.count() < 50_500
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("data/*.parquet"))
        < 4 * 50_000
    )


@pytest.mark.parametrize(
    "query",
    [
        normalizing.staging_envelope,
        planning.ingestion_plan,
        validating.key_issue_report,
        auditing.row_hash_audit,
        analysis.monthly_net_sales,
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(spark, odd, capsys, query):
    plan = get_query_plan(query(spark, odd.folder), capsys)
    assert not [
        node
        for node in ("EvalPython", "MapInArrow", "Cartesian", "NestedLoop")
        if node in plan
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd, capsys):
    assert "raw_payload" not in get_query_plan(
        auditing.manifest_main_reconciliation(spark, odd.folder), capsys
    )
    assert "EqualTo(row_number,1)" in get_query_plan(
        normalizing.normalize_headers(spark, odd.folder), capsys
    )
    top_skus_plan = get_query_plan(analysis.top_skus(spark, odd.folder), capsys)
    assert (
        "EqualTo(sheet_kind,order)" in top_skus_plan and "10, Partial" in top_skus_plan
    )
