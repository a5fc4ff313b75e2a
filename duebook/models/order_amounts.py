"""Predict order amounts from customer and merchant attributes.

The log amount is modelled as a sum of effects, fitted sequentially from coarse to fine: each factor
is fitted to the residuals of the previous ones. The model is one table per factor, so it scales with
the number of customers and is applied with joins.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.times import timestamp_literal
from duebook.operators.joins import null_safe_join
from duebook.schemas import MONEY
from duebook.sources.scratch import checkpointed, materialized
from duebook.sources.store import Store
from duebook.sources.tables import Source, Tables, open_tables

PREDICTIONS = "predicted_amounts"
QUALITY = "order_amount_quality"
BASE_TABLE = "amount_base"

# Smoothing strength per factor: the order count at which a level's effect is shrunk by half.
COARSE_FACTORS = {"category": 1, "limit_band": 10, "merchant_id": 5}
FACTORS = COARSE_FACTORS | {"customer_id": 8}

SMALLEST_AMOUNT = 0.01
LARGEST_AMOUNT = 99_999_999.99


def order_amount_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    test_from: date = date(2026, 1, 1),
) -> DataFrame:
    """Train on orders before `test_from`, save the model, and predict the amount of every order.

    Orders with a null amount get the `split` value 'missing'; the prediction imputes these better than
    a global mean. `order_amount_quality` compares the test set error against a mean baseline.
    """
    amount = F.col("total_amount")
    split = (
        F.when(amount.isNull(), "missing")
        .when((amount <= 0) | F.col("order_date").isNull(), "unused")
        .when(F.col("order_date") < timestamp_literal(test_from), "train")
        .otherwise("test")
    )
    orders = materialized(
        build_order_factors(open_tables(spark, source)).withColumn("split", split)
    )
    with Store(spark, target).update() as txn:
        model = fit_amounts(orders.filter(F.col("split") == "train"), txn.replace)
        predicted = predict_amounts(model, orders).select(
            "order_id", "split", "total_amount", "predicted_amount"
        )
        predictions = txn.replace(PREDICTIONS, predicted)
        txn.replace(QUALITY, _evaluate_predictions(predictions))
    return predictions


def build_order_factors(tables: Tables) -> DataFrame:
    """Return all orders with the model factors and customer `credit_limit`. Null is treated as its own level."""
    orders = tables["loan_orders"]
    credit_limit = F.abs("credit_limit")
    return (
        orders.join(tables["customers"], "customer_id", "left")
        .join(tables["merchants"], "merchant_id", "left")
        .select(
            *orders.columns,
            credit_limit.alias("credit_limit"),
            F.lower("category").alias("category"),
            F.floor(2 * F.log1p(credit_limit)).alias("limit_band"),
        )
    )


def fit_amounts(
    orders: DataFrame, save_table: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Fit the model to orders with positive amounts. `save_table` saves a named table and returns the saved copy."""
    order_count = F.col("orders")
    log_sum = F.col("logs")
    per_order = orders.withColumns({"orders": F.lit(1), "logs": F.log("total_amount")})
    # All coarse factors are fitted from one small aggregate; only the customer factor rescans the orders.
    aggregates = checkpointed(
        per_order.groupBy(*COARSE_FACTORS).agg(
            F.sum(order_count).alias("orders"), F.sum(log_sum).alias("logs")
        )
    )
    model = {
        BASE_TABLE: save_table(
            BASE_TABLE,
            aggregates.agg(
                F.zeroifnull(F.sum(log_sum) / F.sum(order_count)).alias("effect")
            ),
        )
    }
    for factor, smoothing in FACTORS.items():
        train_df = _with_log_amount(
            model, aggregates if factor in COARSE_FACTORS else per_order
        )
        effect = F.sum(log_sum - order_count * F.col("log_amount")) / (
            F.sum(order_count) + smoothing
        )
        model[_effect_table_name(factor)] = save_table(
            _effect_table_name(factor),
            train_df.groupBy(factor).agg(effect.alias("effect")),
        )
    return model


def predict_amounts(model: Tables, orders: DataFrame) -> DataFrame:
    """Add `predicted_amount` to the output of `build_order_factors`. Unseen factor levels have zero effect."""
    amount = F.least(
        F.greatest(F.exp("log_amount"), F.lit(SMALLEST_AMOUNT)), F.lit(LARGEST_AMOUNT)
    )
    return _with_log_amount(model, orders).select(
        *orders.columns, amount.cast(MONEY).alias("predicted_amount")
    )


def _with_log_amount(model: Tables, df: DataFrame) -> DataFrame:
    """Add `log_amount`: the intercept plus the effects of the factors fitted so far."""
    df = df.withColumn("log_amount", model[BASE_TABLE].scalar())
    for factor in FACTORS:
        if _effect_table_name(factor) in model:
            df = null_safe_join(df, model[_effect_table_name(factor)], [factor], "left")
            df = df.withColumn(
                "log_amount", F.col("log_amount") + F.zeroifnull("effect")
            ).drop("effect")
    return df


def _effect_table_name(factor: str) -> str:
    return f"amount_effect_{factor}"


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    amount = F.col("total_amount").cast("double")
    train_mean = (
        predictions.filter(F.col("split") == "train").agg(F.avg(amount)).scalar()
    )
    return (
        predictions.filter(F.col("split") == "test")
        .withColumn("train_mean", train_mean)
        .agg(
            F.count("*").alias("test_orders"),
            F.avg(F.abs(amount - F.col("predicted_amount"))).alias("model_error"),
            F.avg(F.abs(amount - F.col("train_mean"))).alias("mean_error"),
        )
    )
