"""Predict which plans will have a late installment, using features available at order time."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.text import strip
from duebook.functions.times import timestamp_literal
from duebook.operators.frames import union_all
from duebook.plans.balances import join_plans_to_orders
from duebook.sources.scratch import checkpointed
from duebook.sources.store import Snapshot, Store
from duebook.sources.tables import Source, Tables, open_tables

MODEL = "late_plan_model"
SCORES = "late_plan_scores"
QUALITY = "late_plan_quality"

NUMERIC_FEATURES = ["years", "rate", "size", "limit_used"]
CATEGORICAL_FEATURES = ["merchant", "category", "city", "limit_band"]
NUM_HASHED_FEATURES = 1 << 14

# L2 regularization strength, as a pseudo-count of plans. Shrinks coefficients of small merchants and cities towards 0.
PRIOR_STRENGTH = 20.0

# Probabilities that are equal when rounded to this many decimal places count as ties in the AUC.
AUC_DIGITS = 4


def late_plan_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    test_from: date = date(2025, 10, 1),
    recent_from: date = date(2026, 4, 1),
) -> DataFrame:
    """Train a logistic regression on older plans, save it, and score every plan that has installments.

    `label` is true if any installment is 'late'. Plans ordered on or after `test_from` are held out, and
    those from `recent_from` onwards have had little time to become late. `late_plan_quality` reports the
    ROC AUC of each split.
    """
    tables = open_tables(spark, source)
    is_late = F.col("installment_status").eqNullSafe("late")
    labels = (
        tables["installments"].groupBy("plan_id").agg(F.bool_or(is_late).alias("label"))
    )
    order_date = F.col("order_date")
    split = (
        F.when(order_date < timestamp_literal(test_from), "train")
        .when(order_date < timestamp_literal(recent_from), "test")
        .otherwise("recent")
    )
    features = build_plan_features(tables).dropna(subset="order_date")
    plans = checkpointed(features.join(labels, "plan_id").withColumn("split", split))

    store = Store(spark, target)
    with store.update() as txn:
        txn.marks[MODEL] = f"{MODEL}/{uuid.uuid4().hex}"
        _train(plans.filter(F.col("split") == "train")).save(
            txn.root / txn.marks[MODEL]
        )
        scores = txn.replace(
            SCORES,
            score_plans(txn, plans).select("plan_id", "split", "label", "probability"),
        )
        txn.replace(QUALITY, _compute_auc(scores))
    return scores


def build_plan_features(tables: Tables) -> DataFrame:
    """Build model features for every plan that has an order. Missing values or parent rows give null features."""
    amount = F.col("total_amount").cast("double")
    credit_limit = F.abs("credit_limit").cast("double")
    plans = (
        join_plans_to_orders(tables)
        .join(tables["customers"], "customer_id", "left")
        .join(tables["merchants"], "merchant_id", "left")
    )
    return plans.select(
        "plan_id",
        "order_date",
        _clip(F.col("duration_months") / 12, 0, 5).alias("years"),
        _clip(F.col("interest_rate").cast("double") / 10, 0, 5).alias("rate"),
        F.log10(_clip(amount, 10, 1e7) / 1000).alias("size"),
        _clip(F.try_divide(amount, credit_limit), 0, 2).alias("limit_used"),
        F.col("merchant_id").cast("string").alias("merchant"),
        F.lower("category").alias("category"),
        F.lower(strip("city")).alias("city"),
        F.floor(F.log2(credit_limit + 1)).cast("string").alias("limit_band"),
    )


def score_plans(snapshot: Snapshot, features: DataFrame) -> DataFrame:
    """Add the saved model's `probability` of a late installment to rows from `build_plan_features`."""
    model = LogisticRegressionModel.load(snapshot.root / snapshot.marks[MODEL])
    predictions = model.transform(_hash_features(features))
    return predictions.select(
        *features.columns, vector_to_array("probability")[1].alias("probability")
    )


def _train(plans: DataFrame) -> LogisticRegressionModel:
    # Add one featureless example per class to keep the intercept finite when the training data has only one class.
    pseudo_examples = plans.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("outcome")
    )
    examples = union_all(
        [plans.withColumn("outcome", F.col("label").cast("long")), pseudo_examples]
    )
    estimator = LogisticRegression(
        labelCol="outcome",
        regParam=PRIOR_STRENGTH / examples.count(),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return estimator.fit(_hash_features(examples))


def _hash_features(plans: DataFrame) -> DataFrame:
    input_cols = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    return FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(plans)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _compute_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per split from a score histogram: the probability that a late plan outranks an on-time one."""
    positives = F.col("late")
    negatives = F.col("punctual")
    histogram = scores.groupBy(
        "split", F.round("probability", AUC_DIGITS).alias("score")
    ).agg(
        F.count_if("label").alias("late"), F.count_if(~F.col("label")).alias("punctual")
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("split").orderBy("score"))
        - negatives / 2
    )
    return (
        histogram.withColumn("wins", positives * negatives_below)
        .groupBy("split")
        .agg(
            F.sum(positives + negatives).alias("plans"),
            F.sum(positives).alias("late_plans"),
            F.try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("area_under_roc"),
        )
    )
