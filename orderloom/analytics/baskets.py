"""Frequent itemset mining of the SKUs ordered together in each shop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup

# Once every basket has at most this many candidates, count all their subsets (up to 255 each) in one pass.
SMALL_CANDIDATE_LIMIT = 8

_SOURCE_COLUMNS = ["source", "baskets", "needed"]


def frequent_sku_sets(
    main: DataFrame, min_baskets: int = 3, min_percent: int = 2
) -> DataFrame:
    """Return all itemsets of two or more SKUs that meet their source's minimum support.

    MLlib's FP-growth does not support per-source thresholds. Instead, itemsets for all sources are
    extended together, one SKU per pass: each row represents ``weight`` baskets containing a
    frequent ``prefix``, and lists the candidate SKUs in those baskets that sort after it.
    """
    items = main.filter("sheet_kind = 'order'").selectExpr(
        "source", "order_name", "lineitem_sku AS sku"
    )
    items = materialize(items.dropna().distinct(), "basket-items")
    shops = items.groupBy("source").agg(F.expr("count(DISTINCT order_name) AS baskets"))
    shops = shops.withColumn(
        "needed",
        F.expr(f"greatest({min_baskets}, (baskets * {min_percent} + 99) div 100)"),
    )
    frequent = (
        items.groupBy("source", "sku")
        .count()
        .join(prepare_skew_join_lookup(shops), "source")
        .filter("count >= needed")
    )
    # Collect only frequent SKUs. Each shop has few, so the arrays stay small even for large orders.
    baskets = (
        items.join(prepare_skew_join_lookup(frequent), ["source", "sku"])
        .groupBy(*_SOURCE_COLUMNS, "order_name")
        .agg(F.expr("sort_array(collect_list(sku)) AS candidates"))
        .withColumn("prefix", F.expr("CAST(array() AS array<string>)"))
        .filter("array_size(candidates) > 1")
    )
    weighted_baskets = _merge_identical_baskets(baskets.withColumn("weight", F.lit(1)))
    itemset_dfs = []
    while not weighted_baskets.filter(
        f"array_size(candidates) > {SMALL_CANDIDATE_LIMIT}"
    ).isEmpty():
        extended = weighted_baskets.selectExpr(
            "*", "explode(candidates) AS sku"
        ).withColumn("added", F.array("sku"))
        itemset_dfs.append(materialize(_frequent_extensions(extended), "sku-sets"))
        weighted_baskets = _merge_identical_baskets(
            _extend_prefixes(weighted_baskets, itemset_dfs[-1])
        )
    subsets = weighted_baskets.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, array_size(candidates)) - 1)) AS mask"
    )
    subset_skus = F.expr("filter(candidates, (sku, i) -> bit_get(mask, i) = 1)")
    itemset_dfs.append(_frequent_extensions(subsets.withColumn("added", subset_skus)))
    return (
        reduce(DataFrame.unionByName, itemset_dfs)
        .withColumn("skus", F.concat("prefix", "added"))
        .withColumns(
            {
                "set_size": F.array_size("skus"),
                "support": F.expr("basket_count / baskets"),
            }
        )
        .select("source", "skus", "set_size", "basket_count", "support")
        .filter("set_size > 1")
    )


def _merge_identical_baskets(baskets: DataFrame) -> DataFrame:
    merged = baskets.groupBy(*_SOURCE_COLUMNS, "prefix", "candidates").agg(
        F.sum("weight").alias("weight")
    )
    return materialize(merged, "baskets")


def _frequent_extensions(extensions: DataFrame) -> DataFrame:
    counts = extensions.groupBy(*_SOURCE_COLUMNS, "prefix", "added").agg(
        F.sum("weight").alias("basket_count")
    )
    return counts.filter("basket_count >= needed")


def _extend_prefixes(baskets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each prefix with each frequent candidate. Prune the rest, which cannot form frequent itemsets."""
    frequent_candidates = extensions.groupBy("source", "prefix").agg(
        F.expr("collect_list(added[0]) AS proven")
    )
    return (
        baskets.join(
            prepare_skew_join_lookup(frequent_candidates), ["source", "prefix"]
        )
        .withColumn("candidates", F.array_intersect("candidates", "proven"))
        .selectExpr("*", "posexplode(candidates) AS (i, sku)")
        .selectExpr(
            *_SOURCE_COLUMNS,
            "array_append(prefix, sku) AS prefix",
            "slice(candidates, i + 2, array_size(candidates)) AS candidates",
            "weight",
        )
        .filter("array_size(candidates) > 0")
    )
