"""Check that sketches stay within their error bounds and frequent itemsets match brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations
from operator import itemgetter

from orderloom.audits.key_screen import BLOOM_KEY_COLUMNS
from orderloom.queries import analysis, sql, validating
from tests.support import by_hand
from tests.support.by_hand import extract_fields, group_by
from tests.support.samples import assert_same_rows, collect_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def get_order_rows(sample) -> list[dict]:
    return [row for row in sample["main_rows"] if row["sheet_kind"] == "order"]


def test_distinct_orders(spark, sample):
    groups = defaultdict(list)
    for row in get_order_rows(sample):
        row["customer_id"] = extract_fields(row["raw_payload"]).get("customer_id")
        source = row["source"]
        month = row["source_yyyymm"]
        for grain in [
            ("month", source, month),
            ("source", source, None),
            ("all", None, None),
        ]:
            groups[grain].append(row)
    actual = collect_rows(analysis.approx_distinct_orders(spark, sample.folder))
    assert len(actual) == len(groups)
    for result in actual:
        rows = groups[result["grain"], result["source"], result["source_yyyymm"]]
        assert result["row_count"] == len(rows)
        for estimate_column, name in [
            ("orders_estimate", "order_name"),
            ("customers_estimate", "customer_id"),
        ]:
            distinct = {
                (row["source"], row[name]) for row in rows if row[name] is not None
            }
            assert is_close(result[estimate_column], len(distinct))


def test_field_cardinality(spark, sample):
    values = defaultdict(list)
    for row in sample["main_rows"]:
        for name, value in extract_fields(row["raw_payload"]).items():
            values[row["sheet_kind"], name] += [] if value is None else [value]
    actual = collect_rows(analysis.approx_field_cardinality(spark, sample.folder))
    assert len(actual) == len(values)
    for result in actual:
        non_null = values[result["sheet_kind"], result["field_name"]]
        assert result["filled_rows"] == len(non_null)
        assert (
            is_close(result["distinct_estimate"], len(set(non_null)))
            if non_null
            else result["distinct_estimate"] == 0
        )


def test_frequent_skus(spark, sample):
    get_sku_key = itemgetter("source", "lineitem_sku")
    counts = Counter(
        sku for sku in map(get_sku_key, get_order_rows(sample)) if None not in sku
    )
    totals = Counter(source for source, _ in counts.elements())
    actual = {
        get_sku_key(row): row
        for row in collect_rows(analysis.approx_frequent_skus(spark, sample.folder))
    }
    assert {
        sku for sku, count in counts.items() if count >= 0.02 * totals[sku[0]]
    } <= set(actual)
    for sku, result in actual.items():
        assert result["source_rows"] == totals[sku[0]]
        assert (
            abs(result["rows_estimate"] - counts[sku])
            <= 0.01 * totals[sku[0]]
            <= counts[sku]
        )


def test_order_value_quantiles(spark, sample):
    orders = sample.sql(
        f"SELECT source, currency, sum(net_amount) AS value FROM ({sql.build_statement('order_lines_typed')})"
        " WHERE net_amount IS NOT NULL GROUP BY source, currency, order_name ORDER BY value"
    )
    get_group_key = itemgetter("source", "currency")
    quantiles_df = analysis.approx_order_value_quantiles(spark, sample.folder)
    actual = group_by(collect_rows(quantiles_df.sort("percent_level")), get_group_key)
    assert set(actual) == set(map(get_group_key, orders))
    for group_key, rows in group_by(orders, get_group_key).items():
        values, estimates = [row["value"] for row in rows], [
            row["value_estimate"] for row in actual[group_key]
        ]
        assert [row["percent_level"] for row in actual[group_key]] == [50, 90, 99]
        assert {row["order_count"] for row in actual[group_key]} == {len(values)}
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 90, 99), estimates):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert any(
                abs(rank - len(values) * percentile / 100) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, sample):
    get_bloom_key = itemgetter(*BLOOM_KEY_COLUMNS)
    loaded_keys = set(map(get_bloom_key, sample["main_rows"]))
    staged_keys = {
        key
        for key in map(get_bloom_key, map(by_hand.with_texts, sample["staging_rows"]))
        if None not in key
    }
    rows = collect_rows(validating.approx_new_key_screen(spark, sample.folder))
    flagged_keys = {get_bloom_key(row) for row in rows if row["maybe_loaded"]}
    assert sorted(map(get_bloom_key, rows)) == sorted(staged_keys)
    assert staged_keys & loaded_keys <= flagged_keys
    assert len(flagged_keys - loaded_keys) <= 0.02 * len(staged_keys - loaded_keys) + 5


def test_frequent_sku_sets(spark, sample):
    baskets_by_source = defaultdict(lambda: defaultdict(set))
    expected = []
    for row in get_order_rows(sample):
        if None not in (row["order_name"], row["lineitem_sku"]):
            baskets_by_source[row["source"]][row["order_name"]].add(row["lineitem_sku"])
    for source, baskets in baskets_by_source.items():
        itemset_counts = Counter(
            skus
            for basket in baskets.values()
            for size in range(2, len(basket) + 1)
            for skus in combinations(sorted(basket), size)
        )
        expected += [
            dict(
                source=source,
                skus=list(skus),
                set_size=len(skus),
                basket_count=count,
                support=count / len(baskets),
            )
            for skus, count in itemset_counts.items()
            if count >= 3 and 50 * count >= len(baskets)
        ]
    assert_same_rows(analysis.frequent_sku_sets(spark, sample.folder), expected)
