"""Models trained on the loaded history and evaluated on held-out data.

The MLlib models hash their features into a fixed-length vector, so model size is independent of the
number of shops, and null or unseen values need no special handling. The field name model is stored
as a table because it grows as shops define their own field names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.config import LINE_FIELDS, DEFAULT_CONVENTIONS, Conventions
from orderloom.functions.text import matches
from orderloom.functions.times import calendar_date, month_number
from orderloom.operators.records import get_distinct_column_values, get_tab_headers
from orderloom.schemas import FILE_KEY, LINE_KEY, UNIT_KEY
from orderloom.scratch import materialize, scratch_path
from orderloom.skew import prepare_skew_join_lookup

FEATURE_SLOTS = 1 << 14

# A feature votes for a field name only if at least this fraction of the columns with that feature have the name.
MIN_FEATURE_SHARE = 0.02

_SOLVER_PARAMS = {"standardization": False, "maxIter": 25, "tol": 1e-4}
_COLUMN_KEY = [*UNIT_KEY, "column_number"]

# Column features derived from each cell. ``shape`` is the value with each digit replaced by "9" and each word by "a".
_FEATURE_EXPRS = [
    "shape",
    "shape, source",
    "shape, sheet_kind",
    "shape, left(cell_value, 1), endswith(cell_value, '0')",
    "cell_value",
    "cell_value, source",
]


@dataclass(frozen=True)
class ModelResult:
    """The ``predictions`` and evaluation ``metrics`` for held-out rows. Undefined metrics are ``None``."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def _split_by_month(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add hashed ``features`` and return a train/test split that holds out each source's latest month."""
    input_cols = [
        name
        for name in examples.columns
        if name not in (*LINE_FIELDS, "created_at", "label")
    ]
    examples = materialize(
        examples.withColumn("month", month_number("created_at")), "examples"
    )
    latest_months = examples.groupBy("source").agg(F.max("month").alias("latest"))
    hasher = FeatureHasher(
        numFeatures=FEATURE_SLOTS, inputCols=input_cols, outputCol="features"
    )
    hashed = hasher.transform(
        materialize(
            examples.join(prepare_skew_join_lookup(latest_months), "source"), "examples"
        )
    )
    return hashed.filter("month < latest"), hashed.filter("month = latest")


def cancellation_risk(lifecycle: DataFrame) -> ModelResult:
    """Predict the cancellation probability of each line in a shop's latest month using logistic regression."""
    examples = lifecycle.filter("created_at IS NOT NULL").selectExpr(
        *LINE_KEY,
        "created_at",
        "double(line_state = 'cancelled') AS label",
        "gateway",
        "product_type",
        "shipping_code",
        "concat_ws(':', currency, floor(log2(price))) AS price_band",
        "string(least(quantity, 4)) AS quantity_band",
        "string(floor(log2(orders_count))) AS loyalty_band",
        "string(ceil(5 * try_divide(discount, price * quantity))) AS discount_band",
    )
    training, held_out = _split_by_month(examples)
    train_count, cancel_rate = training.selectExpr(
        "count(*)", "coalesce(avg(label), 0)"
    ).first()
    if 0 < cancel_rate < 1:
        # Use a fixed prior on the weights, so regularization weakens as the training set grows.
        estimator = LogisticRegression(regParam=8 / train_count, **_SOLVER_PARAMS)
        # Save and reload the model to drop its training summary, which is not always serializable.
        path = scratch_path(lifecycle.sparkSession, "model")
        estimator.fit(training).save(path)
        scored = LogisticRegressionModel.load(path).transform(held_out)
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = held_out.withColumn("risk", F.lit(float(cancel_rate)))
    has_both_labels = held_out.selectExpr("min(label) < max(label)").first()[0]
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
        if has_both_labels
        else None
    )
    return ModelResult(
        scored.selectExpr(*LINE_KEY, "label = 1 AS cancelled", "risk"),
        {"area_under_roc": auc},
    )


def lead_time_forecast(lifecycle: DataFrame) -> ModelResult:
    """Predict hours from order to shipment for each shop's latest month using linear regression on log hours.

    Lead times are skewed, so the model targets their median, which minimizes absolute error.
    The baseline always predicts the training set median.
    """
    shipped = lifecycle.filter("shipped_at >= created_at").withColumn(
        "day", calendar_date("created_at")
    )
    examples = shipped.selectExpr(
        *LINE_KEY,
        "created_at",
        "(unix_micros(shipped_at) - unix_micros(created_at)) / 3.6e9 AS label",
        "shipping_code",
        "product_type",
        "gateway",
        "concat_ws(':', shipping_code, product_type) AS handling",
        "string(least(quantity, 4)) AS quantity_band",
        "string(weekday(day)) AS weekday",
    )
    training, held_out = _split_by_month(examples)
    train_count, median, max_hours = training.selectExpr(
        "count(*)", "percentile_approx(label, 0.5)", "max(label)"
    ).first()
    if train_count:
        estimator = LinearRegression(
            labelCol="log_hours", regParam=2 / train_count, **_SOLVER_PARAMS
        )
        model = estimator.fit(training.withColumn("log_hours", F.log1p("label")))
        hours = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(max_hours))
        scored = model.transform(held_out).withColumn("predicted_hours", hours)
    else:
        scored = held_out.withColumn("predicted_hours", F.lit(0.0))
    errors = scored.agg(
        F.expr("avg(abs(label - predicted_hours)) AS mean_absolute_error"),
        F.avg(F.abs(F.col("label") - (median or 0.0))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return ModelResult(
        scored.selectExpr(*LINE_KEY, "label AS actual_hours", "predicted_hours"),
        errors.first().asDict(),
    )


def suggest_field_names(
    grid: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> ModelResult:
    """Predict a field name for each unnamed column, training on the cells of the named columns.

    Each column is represented by a set of features: its values and their patterns. A feature's vote
    for a name is weighted by the fraction of its columns with that name, and all feature types are
    weighted equally. Features spread across many names are uninformative and are dropped, which avoids
    a cross product of columns and names. Columns with no votes fall back to the most common name.
    Each source's last file is held out and also scored to measure accuracy.
    """
    features = _extract_column_features(grid, conventions)
    training = features.filter("NOT (unnamed OR held_out)")
    to_predict = features.filter("unnamed OR held_out")
    cooccurrences = materialize(
        training.groupBy("clue", F.col("field_name").alias("name")).count(),
        "clue-counts",
    )
    totals = prepare_skew_join_lookup(
        cooccurrences.groupBy("clue").agg(F.sum("count").alias("total"))
    )
    votes = cooccurrences.join(totals, "clue").filter(
        f"count >= {MIN_FEATURE_SHARE} * total"
    )
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    votes = votes.selectExpr("clue", "name", "1000000 * count div (total + 1) AS vote")

    feature_counts = to_predict.groupBy(*_COLUMN_KEY, "kind").agg(
        F.count("*").alias("clues")
    )
    predictions = (
        to_predict.join(votes, "clue")
        .groupBy(*_COLUMN_KEY, "kind", "name")
        .agg(F.sum("vote").alias("votes"))
        .join(feature_counts, [*_COLUMN_KEY, "kind"])
        .groupBy(*_COLUMN_KEY, "name")
        .agg(F.expr("sum(votes div clues) AS support"))
        .groupBy(_COLUMN_KEY)
        .agg(F.expr("min_by(name, struct(-support, name)) AS elected"))
    )
    name_counts = (
        training.select(*_COLUMN_KEY, "field_name")
        .distinct()
        .groupBy("field_name")
        .count()
    )
    fallback_name = name_counts.selectExpr(
        "min_by(field_name, struct(-count, field_name))"
    ).first()[0]
    scored = (
        to_predict.select(*_COLUMN_KEY, "field_name", "unnamed")
        .distinct()
        .join(predictions, _COLUMN_KEY, "left")
    )
    scored = materialize(
        scored.withColumn(
            "suggested_name", F.coalesce("elected", F.lit(fallback_name))
        ),
        "suggestions",
    )
    accuracy = scored.filter("NOT unnamed").selectExpr(
        "avg(int(suggested_name <=> field_name)) AS accuracy"
    )
    return ModelResult(
        scored.select(*_COLUMN_KEY, "field_name", "suggested_name"),
        accuracy.first().asDict(),
    )


def _value_pattern(text: Column) -> Column:
    return F.regexp_replace(F.translate(text, "012345678", "9" * 9), r"\p{L}+", "a")


def _extract_column_features(grid: DataFrame, conventions: Conventions) -> DataFrame:
    """Return each payload column's distinct feature hashes (``clue``), with ``unnamed`` and ``held_out`` flags.

    Features are deduplicated within each row block, so only tabs with multiple blocks need a shuffle.
    """
    last_files = (
        grid.select(FILE_KEY)
        .distinct()
        .groupBy("source")
        .agg(F.expr("max(source_file_id) AS last_file"))
    )
    tabs = get_tab_headers(grid, conventions).join(
        prepare_skew_join_lookup(last_files), "source"
    )
    tabs = tabs.selectExpr(
        *UNIT_KEY, "columns", "source_file_id = last_file AS held_out"
    )
    hash_exprs = ", ".join(
        f"array_distinct(zip_with(cell_values, shapes, (cell_value, shape) -> xxhash64({feature_type}, {expr})))"
        for feature_type, expr in enumerate(_FEATURE_EXPRS)
    )
    metadata_cols = [*_COLUMN_KEY, "field_name", "unnamed", "held_out", "is_split"]
    features = (
        get_distinct_column_values(grid, tabs)
        .withColumn("shapes", F.transform("cell_values", _value_pattern))
        .withColumn("unnamed", matches("field_name", r"unnamed(?:_\d+)?"))
        .selectExpr(*metadata_cols, f"posexplode(array({hash_exprs})) AS (kind, clues)")
        .selectExpr(*metadata_cols, "kind", "explode(clues) AS clue")
    )
    features = materialize(features, "clues")
    return (
        features.filter("NOT is_split")
        .union(materialize(features.filter("is_split").distinct(), "clues"))
        .drop("is_split")
    )
