"""Test the models on held-out data and with little or no training data."""

import math
from operator import itemgetter
from statistics import mean, median

from pyspark.sql import functions as F

from orderloom import Dataset
from orderloom.analytics import lines, models
from orderloom.queries import analysis, sql
from orderloom.schemas import LINE_KEY, UNIT_KEY
from orderloom.scratch import materialize
from tests.support import by_hand
from tests.support.samples import assert_same_rows, select_fields, collect_rows


def split_lines(sample, condition: str) -> tuple[list[dict], list[dict]]:
    rows = sample.sql(
        f"""SELECT *, order_month = max(order_month) OVER (PARTITION BY source) AS held_out,
                   line_state = 'cancelled' AS cancelled, epoch(shipped_at - created_at) / 3600 AS actual_hours
            FROM ({sql.build_statement("lines_with_events")}) WHERE {condition}"""
    )
    splits = by_hand.group_by(rows, itemgetter("held_out"))
    return splits[False], splits[True]


def expected_risk_scores(spark, sample) -> list[dict]:
    predictions = collect_rows(analysis.cancellation_risk(spark, sample.folder))
    _, held_out = split_lines(sample, "created_at IS NOT NULL")
    assert_same_rows(
        *[
            [select_fields(row, *LINE_KEY, "cancelled") for row in rows]
            for rows in (predictions, held_out)
        ]
    )
    assert all(0 <= row["risk"] <= 1 for row in predictions)
    return predictions


def expected_forecasts(spark, sample) -> tuple[list[dict], list[dict]]:
    predictions = collect_rows(analysis.lead_time_model(spark, sample.folder))
    training, held_out = split_lines(sample, "shipped_at >= created_at")
    assert_same_rows(
        *[
            [select_fields(row, *LINE_KEY, "actual_hours") for row in rows]
            for rows in (predictions, held_out)
        ]
    )
    assert all(0 <= row["predicted_hours"] < math.inf for row in predictions)
    return training, predictions


def expected_recommendations(spark, sample) -> list[dict]:
    predictions = collect_rows(analysis.header_name_model(spark, sample.folder))
    grid = sample["sheet_rows"]
    headers = by_hand.extract_headers(grid)
    last_files = dict(sorted(map(by_hand.get_file_key, grid)))
    columns = {
        (*by_hand.get_unit_key(row), number, name)
        for row in grid
        for number, (cell, (name, in_payload)) in enumerate(
            zip(row["cells"], headers[by_hand.get_unit_key(row)]), start=1
        )
        if in_payload
        and row["row_number"] > 1
        and isinstance(by_hand.cell_value(cell), str | bool)
    }
    held_out = {
        column
        for column in columns
        if column[4].startswith("unnamed") or last_files[column[0]] == column[1]
    }
    assert sorted(
        map(itemgetter(*UNIT_KEY, "column_number", "field_name"), predictions)
    ) == sorted(held_out)
    assert {row["suggested_name"] for row in predictions} <= {
        column[4] for column in columns - held_out
    }
    return predictions


def test_cancellation_risk_meets_auc_threshold(spark, given):
    rows_by_label = by_hand.group_by(
        expected_risk_scores(spark, given("sf0.1")), itemgetter("cancelled")
    )
    margins = [
        pos["risk"] - neg["risk"]
        for pos in rows_by_label[True]
        for neg in rows_by_label[False]
    ]
    assert (
        sum((margin > 0) + (margin == 0) / 2 for margin in margins) / len(margins)
        >= 0.75
    )


def test_lead_time_forecast_beats_median_baseline(spark, given):
    training, predictions = expected_forecasts(spark, given("sf0.1"))
    median_hours = median(row["actual_hours"] for row in training)
    mae = mean(abs(row["actual_hours"] - row["predicted_hours"]) for row in predictions)
    assert mae <= 0.6 * mean(
        abs(row["actual_hours"] - median_hours) for row in predictions
    )


def test_field_name_suggestions_meet_accuracy_threshold(spark, given):
    labeled_rows = [
        row
        for row in expected_recommendations(spark, given("sf0.01"))
        if not row["field_name"].startswith("unnamed")
    ]
    assert (
        mean(row["suggested_name"] == row["field_name"] for row in labeled_rows) >= 0.65
    )


def test_every_line_is_scored_despite_null_features(spark, odd):
    assert (
        expected_risk_scores(spark, odd)
        and expected_forecasts(spark, odd)[1]
        and expected_recommendations(spark, odd)
    )


def test_cancellation_risk_has_no_label_leakage(spark, odd):
    main_df = Dataset(spark, odd.folder)["main_rows"].filter("source = 'north'")
    lifecycle_df = materialize(
        lines.with_lifecycle(lines.order_lines(main_df), main_df), "lifecycle"
    )
    relabeled_df = lifecycle_df.withColumn(
        "line_state", F.expr("if(created_at > '2026-03-15', 'cancelled', line_state)")
    )
    assert_same_rows(
        *[
            models.cancellation_risk(df).predictions.drop("cancelled")
            for df in (lifecycle_df, relabeled_df)
        ]
    )


def test_lead_time_forecast_has_no_label_leakage(spark, given):
    main_df = Dataset(spark, given("sf0.001").folder)["main_rows"]
    lifecycle_df = materialize(
        lines.with_lifecycle(lines.order_lines(main_df), main_df), "lifecycle"
    )
    before_df = materialize(
        models.lead_time_forecast(lifecycle_df).predictions, "before"
    )
    delayed_shipped_at = F.expr(
        "if(actual_hours IS NULL, shipped_at, shipped_at + INTERVAL 900 HOURS)"
    )
    delayed_df = lifecycle_df.join(before_df, LINE_KEY, "left").withColumn(
        "shipped_at", delayed_shipped_at
    )
    after_df = models.lead_time_forecast(delayed_df).predictions
    assert after_df.selectExpr("min(actual_hours)").first()[0] >= 900
    assert_same_rows(after_df.drop("actual_hours"), before_df.drop("actual_hours"))


def test_field_name_suggestions_support_many_classes(spark):
    text_expr = (
        "if(row_number = 1, 'Own ' || (shop * 10 + n), 'code ' || (shop * 10 + n) * 7)"
    )
    rows_df = spark.range(50 * 4 * 2).selectExpr(
        "id div 8 AS shop", "id div 2 AS file", "id % 2 + 1 AS row_number"
    )
    grid_df = rows_df.selectExpr(
        "string(shop) AS source",
        "string(file) AS source_file_id",
        "'order' AS sheet_kind",
        "row_number",
        f"transform(sequence(0, 9), n -> struct('string' AS t, {text_expr} AS v, string(NULL) AS raw)) AS cells",
    )
    result = models.suggest_field_names(grid_df)
    assert result.predictions.select("suggested_name").distinct().count() == 500
    assert result.metrics == {"accuracy": 1}


def test_models_return_defaults_without_training_data(spark, odd):
    dataset = Dataset(spark, odd.folder)
    main_df = dataset["main_rows"].filter("source_file_id = 'mar'")
    one_month_df = materialize(
        lines.with_lifecycle(lines.order_lines(main_df), main_df), "lifecycle"
    )
    assert {
        row.risk for row in models.cancellation_risk(one_month_df).predictions.collect()
    } == {0}
    assert {
        row.predicted_hours
        for row in models.lead_time_forecast(one_month_df).predictions.collect()
    } == {0}
    one_file_df = dataset["sheet_rows"].filter("source_file_id = 'jan'")
    assert {
        row.suggested_name
        for row in models.suggest_field_names(one_file_df).predictions.collect()
    } == {None}
