"""Detect anomalous orders that rule-based cleaning does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.money import safe_divide
from duebook.functions.times import month_label
from duebook.models.order_amounts import (
    fit_amounts,
    build_order_factors,
    predict_amounts,
)
from duebook.operators.frames import named_struct
from duebook.operators.joins import null_safe_join
from duebook.operators.keys import first_per_key
from duebook.sources.scratch import materialized
from duebook.sources.tables import Source, Tables, open_tables

# Orders that match on all of these columns are probably duplicate submissions.
DUPLICATE_KEY_COLUMNS = ["customer_id", "merchant_id", "total_amount", "order_day"]

MAX_DURATION_MONTHS = 120


def unusual_order_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for every order and report the feature that contributes most.

    Uses Goldstein and Dengel's histogram-based outlier score (HBOS). Each feature has a few bins; the
    main feature is the amount relative to the prediction for that customer and merchant. A bin's score
    is the log of the feature's largest bin count divided by its own count, and an order's score is the
    sum over all features. A score of 0 is typical on every feature, and each extra 2.3 is ten times rarer.
    """
    orders = materialized(_build_order_profiles(open_tables(spark, source)))
    model = fit_amounts(
        orders.filter(F.col("total_amount") > 0),
        lambda _, effects: materialized(effects),
    )
    features = _binned_features()
    output_columns = ["order_id", "customer_id", "merchant_id", "total_amount"]
    binned = materialized(
        predict_amounts(model, orders).select(
            *output_columns,
            "predicted_amount",
            *[
                bin_expr.cast("string").alias(feature)
                for feature, bin_expr in features.items()
            ],
        )
    )

    bin_counts = (
        binned.unpivot([], list(features), "trait", "band")
        .groupBy("trait", "band")
        .count()
    )
    max_bin_count = F.max("count").over(Window.partitionBy("trait"))
    bin_scores = materialized(
        bin_counts.withColumn("surprise", F.log(max_bin_count / F.col("count")))
    )
    for feature in features:
        feature_scores = bin_scores.filter(F.col("trait") == feature).select(
            F.col("band").alias(feature), "surprise"
        )
        binned = (
            null_safe_join(binned, feature_scores, [feature])
            .withColumn(feature, F.col("surprise"))
            .drop("surprise")
        )

    top_feature = F.greatest(
        *[
            named_struct(surprise=F.col(feature), trait=F.lit(feature))
            for feature in features
        ]
    )
    return binned.select(
        *output_columns,
        F.col("predicted_amount").alias("expected_amount"),
        sum(map(F.col, features)).alias("score"),
        F.when(top_feature["surprise"] > 0, top_feature["trait"]).alias("main_reason"),
    )


def _build_order_profiles(tables: Tables) -> DataFrame:
    """Return orders with the amount model's factors, their first plan's duration and duplicate count (`copies`)."""
    order_day = F.col("order_date").cast("date")
    duplicate_counts = (
        tables["loan_orders"]
        .withColumn("order_day", order_day)
        .dropna(subset=DUPLICATE_KEY_COLUMNS)
        .groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    plans = first_per_key(tables["payment_plans"], ["order_id"], "plan_id").select(
        "order_id", "duration_months"
    )
    orders = (
        build_order_factors(tables)
        .withColumn("order_day", order_day)
        .join(plans, "order_id", "left")
    )
    return null_safe_join(orders, duplicate_counts, DUPLICATE_KEY_COLUMNS, "left")


def _binned_features() -> dict[str, Column]:
    """Return the binning expression for each feature. The number of bins stays small regardless of order volume."""
    amount = F.col("total_amount")
    months = F.col("duration_months")
    log_prediction_ratio = F.round(
        F.log2(safe_divide(amount, F.col("predicted_amount")))
    ).cast("int")
    log_limit_ratio = F.ceil(F.log2(safe_divide(amount, F.col("credit_limit"))))
    return {
        "amount": F.when(amount <= 0, "not positive").otherwise(
            F.zeroifnull(log_prediction_ratio).cast("string")
        ),
        "over_limit": F.greatest(log_limit_ratio, F.lit(0)),
        "repeated": F.least(F.coalesce("copies", F.lit(1)), F.lit(3)),
        "duration": F.when(months <= 0, 0)
        .when(months > MAX_DURATION_MONTHS, MAX_DURATION_MONTHS)
        .otherwise(months),
        "month": month_label("order_date"),
        "hour": F.hour("order_date"),
    }
