"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import AS_OF
from duebook.functions.money import total
from duebook.functions.times import timestamp_literal
from duebook.sources.scratch import checkpointed
from duebook.sources.store import Store
from duebook.sources.tables import Source, open_tables

MODEL_TABLE = "segment_model"
MEASURES = ("recency_days", "orders", "amount")


def customer_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with orders into segments, numbered from lowest to highest spend.

    The scaling parameters and centroids are saved as `segment_model`, so `assign_segments` can assign
    new customers to the same segments.
    """
    customers = checkpointed(
        compute_rfm(open_tables(spark, source)["loan_orders"], as_of)
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    scaling = customers.agg(
        F.array(*[F.avg(F.log1p(feature)) for feature in MEASURES]).alias("means"),
        F.array(*[F.stddev_pop(F.log1p(feature)) for feature in MEASURES]).alias(
            "deviations"
        ),
    ).first()
    features_df = customers.select(
        array_to_vector(F.array(*_scaled_features(scaling))).alias("features")
    )
    fitted_centroids = (
        KMeans(k=segments, seed=1, maxIter=30, tol=0.02)
        .fit(features_df)
        .clusterCenters()
    )
    centroids = sorted(
        (centroid.tolist() for centroid in fitted_centroids),
        key=lambda centroid: centroid[MEASURES.index("amount")],
    )

    parameters = {
        "means": F.lit(scaling.means),
        "deviations": F.lit(scaling.deviations),
        "centres": F.lit(centroids),
    }
    with Store(spark, target).update() as txn:
        model = txn.replace(
            MODEL_TABLE,
            spark.range(1, numPartitions=1).withColumns(parameters).drop("id"),
        )
    return assign_segments(model, customers)


def compute_rfm(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, order count and total amount from positive orders before `as_of`."""
    eligible_orders = orders.filter(
        (F.col("total_amount") > 0) & (F.col("order_date") < timestamp_literal(as_of))
    )
    return (
        eligible_orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            total("total_amount").alias("amount"),
        )
    )


def assign_segments(model: DataFrame, rfm_df: DataFrame) -> DataFrame:
    """Add `segment`, the index of the nearest saved centroid, to the output of `compute_rfm`."""
    parameters = model.first()
    features = _scaled_features(parameters)
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in parameters.centres
        ]
    )
    return rfm_df.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _scaled_features(scaling: Row) -> list[Column]:
    """Log-transform and standardize the RFM features. Zero-variance features are set to 0."""
    return [
        (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(MEASURES, scaling.means, scaling.deviations)
    ]
