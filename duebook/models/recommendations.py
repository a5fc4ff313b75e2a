"""Recommend new merchants to customers based on order history.

Customers are modelled as a mixture of a few latent classes, each a distribution over merchants, fitted by
expectation-maximization. The model is a table with one row per merchant, and each iteration only joins and
aggregates visits, so it scales to any number of merchants. No customer pairs or merchant pairs are generated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.times import timestamp_literal
from duebook.operators.frames import union_all
from duebook.operators.joins import null_safe_join
from duebook.operators.running import assign_ids, add_blockwise_totals
from duebook.operators.skew import detect_hot_keys
from duebook.sources.scratch import materialized
from duebook.sources.store import Store
from duebook.sources.tables import Source, open_tables

SUGGESTIONS = "merchant_recommendations"
QUALITY = "recommendation_quality"

NUM_LATENT_CLASSES = 16
PASSES = 10

# Pseudo-count of visits used to smooth each latent class towards overall merchant popularity.
PRIOR_VISITS = 200

# Number of a customer's most likely classes whose top merchants are used as recommendation candidates.
NUM_TOP_CLASSES = 4


def merchant_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    test_from: date = date(2026, 1, 1),
    count: int = 5,
) -> DataFrame:
    """Write `count` recommendations of unvisited merchants for each customer with orders before `test_from`.

    `recommendation_quality` reports the number of hits from `test_from` onwards, compared with a
    baseline that recommends the most popular merchants.
    """
    tables = open_tables(spark, source)
    visits = materialized(
        tables["loan_orders"]
        .select(
            "customer_id",
            "merchant_id",
            (F.col("order_date") < timestamp_literal(test_from)).alias("is_history"),
        )
        .dropna()
        .distinct()
        .join(tables["merchants"], "merchant_id", "left_semi")
        .join(tables["customers"], "customer_id", "left_semi")
    )
    history = visits.filter("is_history").drop("is_history")
    merchants = materialized(
        history.groupBy("merchant_id").agg(
            (F.count("*") / history.count()).alias("popularity")
        )
    )

    with Store(spark, target).update() as txn:
        recommendations = txn.replace(
            SUGGESTIONS,
            _recommend_personalized(
                history, *_fit_latent_classes(history, merchants), count
            ),
        )
        by_method = {
            "model": recommendations,
            "most_popular": _recommend_popular(history, merchants, count),
        }
        txn.replace(
            QUALITY,
            _evaluate_recommendations(by_method, visits.filter("NOT is_history")),
        )
    return recommendations


def _array_per_class(template: str) -> Column:
    """Build an array with one SQL expression per latent class, replacing `#` with the class index."""
    return F.expr(
        f"array({', '.join(template.replace('#', str(class_id)) for class_id in range(NUM_LATENT_CLASSES))})"
    )


def _fit_latent_classes(
    history: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, list[float]]:
    """Return per-class merchant probabilities (`chances`) and class priors proportional to each class's visits."""
    # Hash-based random initialization is reproducible across runs.
    initial_weights = _array_per_class(
        "-popularity * ln((pmod(xxhash64(merchant_id, #), 9999) + 1) / 1e4)"
    )
    weights = merchants.withColumn("weights", initial_weights)
    model = _normalize_weights(weights)[0]
    priors = [1.0] * NUM_LATENT_CLASSES
    is_hot = detect_hot_keys(history, "customer_id")
    for _ in range(PASSES):
        visits = _with_class_probabilities(history, is_hot, model, priors)
        expected_visits = visits.groupBy("merchant_id").agg(
            _array_per_class("sum(tastes[#])").alias("visits")
        )
        weights = _array_per_class(f"visits[#] + {PRIOR_VISITS} * popularity").alias(
            "weights"
        )
        model, totals = _normalize_weights(
            expected_visits.join(merchants, "merchant_id").select(
                "merchant_id", weights
            )
        )
        priors = [max(total - PRIOR_VISITS, 0.0) + 1 for total in totals]
    return model, priors


def _normalize_weights(weights: DataFrame) -> tuple[DataFrame, list[float]]:
    """Normalize merchant `weights` into `chances` that sum to 1 per class, and also return the original sums."""
    weights = materialized(weights)
    (totals,) = weights.agg(_array_per_class("coalesce(sum(weights[#]), 1)")).first()
    probabilities = _array_per_class("weights[#] / totals[#]").alias("chances")
    return (
        weights.withColumn("totals", F.lit(totals)).select(
            "merchant_id", probabilities
        ),
        totals,
    )


def _with_class_probabilities(
    history: DataFrame, is_hot: Column | None, model: DataFrame, priors: list[float]
) -> DataFrame:
    """Add the customer's class probabilities (`tastes`) to each visit.

    Visits of non-hot customers are repartitioned by customer while they are still just two ids, so the
    much wider probability arrays are joined in place. Only the arrays of hot customers are shuffled.
    """
    non_hot_visits = (
        history if is_hot is None else history.filter(~is_hot)
    ).repartition("customer_id")
    visits = non_hot_visits.join(
        _infer_customer_classes(non_hot_visits, model, priors), "customer_id"
    )
    if is_hot is None:
        return visits
    hot_visits = history.filter(is_hot)
    return visits.unionByName(
        null_safe_join(
            hot_visits,
            _infer_customer_classes(hot_visits, model, priors),
            ["customer_id"],
        )
    )


def _infer_customer_classes(
    history: DataFrame, model: DataFrame, priors: list[float]
) -> DataFrame:
    """Compute each customer's posterior class probabilities (`tastes`) and visited merchant count (`used`)."""
    return (
        history.join(
            model.select(
                "merchant_id", _array_per_class("ln(chances[#])").alias("logs")
            ),
            "merchant_id",
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("used"),
            _array_per_class("sum(logs[#])").alias("fits"),
            F.lit(priors).alias("shares"),
        )
        .withColumn("best", F.array_max("fits"))
        .withColumn("odds", _array_per_class("shares[#] * exp(fits[#] - best)"))
        .withColumn(
            "all_odds",
            F.expr(
                " + ".join(
                    f"odds[{class_id}]" for class_id in range(NUM_LATENT_CLASSES)
                )
            ),
        )
        .select(
            "customer_id",
            "used",
            _array_per_class("odds[#] / all_odds").alias("tastes"),
        )
    )


def _recommend_personalized(
    history: DataFrame, model: DataFrame, priors: list[float], count: int
) -> DataFrame:
    """Return each customer's top unvisited merchants, scored by probability under the customer's class mixture."""
    customers = materialized(_infer_customer_classes(history, model, priors))
    by_class = model.select(
        "merchant_id", F.posexplode("chances").alias("taste", "chance")
    )
    class_rankings = add_blockwise_totals(
        by_class, ["taste"], [F.desc("chance"), "merchant_id"], {"place": F.lit(1)}
    )
    top_classes = F.slice(
        F.sort_array(
            _array_per_class("struct(tastes[#] AS chance, # AS taste)"), asc=False
        ),
        1,
        NUM_TOP_CLASSES,
    )
    candidate_ranks = _explode_candidate_ranks(
        customers.withColumn("taste", F.explode(top_classes["taste"])), count
    )
    class_candidates = candidate_ranks.join(
        materialized(class_rankings), ["taste", "place"]
    )
    candidates = _exclude_visited(
        class_candidates.select("customer_id", "merchant_id").distinct(), history
    )
    score = F.expr(
        " + ".join(
            f"tastes[{class_id}] * chances[{class_id}]"
            for class_id in range(NUM_LATENT_CLASSES)
        )
    )
    # Candidates far outnumber customers, so shuffle only their ids and join the merchant probabilities afterwards.
    scored = (
        candidates.join(customers, "customer_id")
        .join(model, "merchant_id")
        .withColumn("score", score)
    )
    return _top_n_per_customer(scored, count)


def _recommend_popular(
    history: DataFrame, merchants: DataFrame, count: int
) -> DataFrame:
    ranking = materialized(
        assign_ids(merchants, "place", [F.desc("popularity"), "merchant_id"])
    )
    candidate_ranks = _explode_candidate_ranks(
        history.groupBy("customer_id").agg(F.count("*").alias("used")), count
    )
    return _top_n_per_customer(
        _exclude_visited(
            candidate_ranks.join(ranking, "place").withColumn(
                "score", F.col("popularity")
            ),
            history,
        ),
        count,
    )


def _explode_candidate_ranks(customers: DataFrame, count: int) -> DataFrame:
    """Explode each row into ranks 1 to `used` + `count`, enough to cover `count` unvisited merchants."""
    return customers.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("used") + count))
    )


def _exclude_visited(candidates: DataFrame, history: DataFrame) -> DataFrame:
    return candidates.join(history, ["customer_id", "merchant_id"], "left_anti")


def _top_n_per_customer(scored: DataFrame, count: int) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "merchant_id")
    )
    ranked = scored.withColumn("position", position)
    return ranked.filter(F.col("position") <= count).select(
        "customer_id", "position", "merchant_id", "score"
    )


def _evaluate_recommendations(
    by_method: dict[str, DataFrame], test_visits: DataFrame
) -> DataFrame:
    recommendations = union_all(
        df.withColumn("method", F.lit(method)) for method, df in by_method.items()
    )
    return (
        recommendations.join(test_visits, ["customer_id", "merchant_id"], "left")
        .groupBy("method")
        .agg(F.count("*").alias("suggestions"), F.count("is_history").alias("hits"))
    )
