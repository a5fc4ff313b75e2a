"""Test that models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.crosscheck import build_crosscheck_sql
from duebook.models import recommendations
from duebook.models.forecast import gmv_forecast
from duebook.models.late_plans import late_plan_model, build_plan_features, score_plans
from duebook.models.order_amounts import (
    order_amount_model,
    build_order_factors,
    predict_amounts,
)
from duebook.models.recommendations import merchant_recommendations
from duebook.models.segments import assign_segments, customer_segments
from duebook.models.unusual_orders import unusual_order_scores
from duebook.sources.store import Store
from duebook.sources.tables import open_tables
from tests.compare import assert_same_rows, query_duckdb, query_duckdb_rows
from tests.settings import settings
from tests.tables import DAY, after_snapshot, values, write_tables


def with_modified_column(
    spark, source_dir: str, table_name: str, column: str, expression: str
):
    tables = open_tables(spark, source_dir)
    modified_col = F.expr(expression).cast(tables[table_name].schema[column].dataType)
    return {**tables, table_name: tables[table_name].withColumn(column, modified_col)}


def test_late_plans_rank_above_on_time_plans(spark, large_sample, target):
    scores_df = late_plan_model(spark, large_sample, target)

    test_pdf = scores_df.where("split = 'test'").toArrow().to_pandas()
    n_late = test_pdf.label.sum()
    n_on_time = (~test_pdf.label).sum()
    auc = (
        test_pdf.probability.rank()[test_pdf.label].sum() - n_late * (n_late + 1) / 2
    ) / (n_late * n_on_time)
    assert auc >= 0.65
    store = Store(spark, target)
    assert store["late_plan_quality"].where(
        "split = 'test'"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)
    rescored_df = score_plans(
        store, build_plan_features(open_tables(spark, large_sample))
    ).join(scores_df, "plan_id", "left_semi")
    assert_same_rows(
        rescored_df.select("plan_id", "probability"),
        scores_df.select("plan_id", "probability"),
    )


def test_late_plan_model_scores_every_plan_without_label_leakage(spark, awkward):
    sql = """
        SELECT plan_id,
               CASE WHEN order_date < '2025-10-01' THEN 'train' WHEN order_date < '2026-04-01' THEN 'test'
                    ELSE 'recent' END AS split,
               count(*) FILTER (installment_status = 'late') > 0 AS label
        FROM payment_plans JOIN loan_orders USING (order_id) JOIN installments USING (plan_id)
        WHERE order_date IS NOT NULL GROUP BY ALL
    """
    scores_df = late_plan_model(spark, awkward)
    assert_same_rows(scores_df.drop("probability"), query_duckdb(awkward, sql))
    assert all(
        0 < probability < 1 for (probability,) in values(scores_df, "probability")
    )

    held_out_ids = ", ".join(
        str(plan_id)
        for (plan_id,) in values(scores_df.where("split != 'train'"), "plan_id")
    )
    all_late_expr = f"if(plan_id IN ({held_out_ids}), 'late', installment_status)"
    rescored_df = late_plan_model(
        spark,
        with_modified_column(
            spark, awkward, "installments", "installment_status", all_late_expr
        ),
    )
    assert_same_rows(rescored_df.drop("label"), scores_df.drop("label"))


def test_order_amount_model_beats_mean_baseline(spark, sample, target):
    predictions_df = order_amount_model(spark, sample, target)

    train, test = (
        predictions_df.where(F.col("split") == split).collect()
        for split in ("train", "test")
    )
    mean = sum(row.total_amount for row in train) / len(train)
    model_mae = float(
        sum(abs(row.total_amount - row.predicted_amount) for row in test) / len(test)
    )
    baseline_mae = float(sum(abs(row.total_amount - mean) for row in test) / len(test))
    assert model_mae <= 0.65 * baseline_mae
    store = Store(spark, target)
    assert tuple(store["order_amount_quality"].first()) == pytest.approx(
        (len(test), model_mae, baseline_mae)
    )
    rescored_df = predict_amounts(
        store, build_order_factors(open_tables(spark, sample))
    )
    assert_same_rows(
        rescored_df.select("order_id", "predicted_amount"),
        predictions_df.select("order_id", "predicted_amount"),
    )


def test_order_amount_model_scores_every_order_without_label_leakage(spark, awkward):
    sql = """
        SELECT order_id,
               CASE WHEN total_amount IS NULL THEN 'missing' WHEN total_amount <= 0 OR order_date IS NULL THEN 'unused'
                    WHEN order_date < '2026-01-01' THEN 'train' ELSE 'test' END AS split,
               total_amount
        FROM loan_orders
    """
    predictions_df = order_amount_model(spark, awkward)
    assert_same_rows(
        predictions_df.where("predicted_amount > 0").drop("predicted_amount"),
        query_duckdb(awkward, sql),
    )

    modified_tables = with_modified_column(
        spark,
        awkward,
        "loan_orders",
        "total_amount",
        "total_amount * if(year(order_date) < 2026, 1, 3)",
    )
    assert_same_rows(
        order_amount_model(spark, modified_tables).drop("total_amount"),
        predictions_df.drop("total_amount"),
    )


def test_forecast_beats_trailing_mean_baseline(spark, large_sample, target):
    sql = f"""
        SELECT category, order_time::DATE, sum(total_amount)
        FROM ({build_crosscheck_sql("clean_facts")}) JOIN merchants USING (merchant_id)
        WHERE category IS NOT NULL GROUP BY ALL
    """
    actual = Counter(
        {
            (category, day): gmv
            for category, day, gmv in query_duckdb_rows(large_sample, sql)
        }
    )

    forecast = gmv_forecast(spark, large_sample, target).collect()

    start = min(row.day for row in forecast)
    categories = {category for category, _ in actual}
    baseline = {
        name: sum(
            actual[name, start - timedelta(days_ago)] for days_ago in range(1, 29)
        )
        / 28
        for name in categories
    }
    assert len(forecast) == 28 * len(categories)
    assert all(row.actual_gmv == actual[row.category, row.day] for row in forecast)
    model_error = sum(abs(float(row.actual_gmv) - row.forecast_gmv) for row in forecast)
    baseline_error = float(
        sum(abs(row.actual_gmv - baseline[row.category]) for row in forecast)
    )
    assert model_error < 0.9 * baseline_error
    assert tuple(Store(spark, target)["gmv_forecast_quality"].first()) == pytest.approx(
        (model_error, baseline_error)
    )


def test_forecast_covers_every_category_with_any_history(spark, awkward):
    sql = f"""
        WITH facts AS (FROM ({build_crosscheck_sql("clean_facts")}) JOIN merchants USING (merchant_id))
        SELECT category, day, sum(if(order_time::DATE = day, total_amount, 0))::DECIMAL(20, 2) AS actual_gmv
        FROM (SELECT *, DATE '2026-06-03' + unnest(range(28))::INT AS day FROM facts WHERE category IS NOT NULL)
        GROUP BY ALL HAVING min(order_time) < '2026-06-03'
    """
    forecast_df = gmv_forecast(spark, awkward).where(
        "forecast_gmv >= 0 AND NOT isnan(forecast_gmv)"
    )
    assert_same_rows(forecast_df.drop("forecast_gmv"), query_duckdb(awkward, sql))


def test_constant_history_gives_constant_forecast_regardless_of_held_out_sales(
    spark, source
):
    orders = [
        (
            days_ago,
            1,
            1,
            100 if days_ago > 28 else 9000,
            after_snapshot(0) - days_ago * DAY,
        )
        for days_ago in range(1, 800)
    ]
    orders += [
        (1000 + days_ago, 1, 2, -50, after_snapshot(0) - days_ago * DAY)
        for days_ago in range(1, 800)
    ]
    orders += [(2000, 1, 3, 50, after_snapshot(0) - DAY)]
    tables = write_tables(
        source,
        customers=[(1,)],
        merchants=[
            (1, None, "Steady"),
            (2, None, "Refunds only"),
            (3, None, "Too new"),
        ],
        loan_orders=orders,
        payment_plans=[(order[0], order[0]) for order in orders],
    )
    forecast = values(gmv_forecast(spark, tables), "category", "forecast_gmv")
    assert (
        forecast == [("Refunds only", 0)] * 28 + [("Steady", pytest.approx(100))] * 28
    )


def test_old_sales_contribute_to_forecast(spark, source):
    orders = [
        (days_ago, 1, 1, 100, after_snapshot(0) - days_ago * DAY)
        for days_ago in range(1, 100)
    ] + [(900, 1, 2, 100, after_snapshot(0) - 900 * DAY)]
    tables = write_tables(
        source,
        customers=[(1,)],
        merchants=[(1, None, "Busy"), (2, None, "Dormant")],
        loan_orders=orders,
        payment_plans=[(order[0], order[0]) for order in orders],
    )
    dormant_forecast = values(
        gmv_forecast(spark, tables).where("category = 'Dormant'"), "forecast_gmv"
    )
    assert len(dormant_forecast) == 28 and all(
        0 < amount < 1 for (amount,) in dormant_forecast
    )


def test_segments_have_low_inertia_and_are_reproducible_from_stored_model(
    spark, either_input, target
):
    sql = """
        SELECT customer_id, (DATE '2026-07-01' - max(order_date)::DATE)::INT AS recency_days, count(*) AS orders,
               sum(total_amount)::DECIMAL(20, 2) AS amount
        FROM loan_orders WHERE customer_id IS NOT NULL AND total_amount > 0 AND order_date < '2026-07-01' GROUP BY ALL
    """
    segments_df = customer_segments(spark, either_input, target)

    assert_same_rows(segments_df.drop("segment"), query_duckdb(either_input, sql))
    rows = np.array(segments_df.drop("customer_id").collect(), dtype=float)
    log_features = np.log1p(rows[:, :3])
    labels = rows[:, 3]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    clusters = [points[labels == segment] for segment in range(5)]
    assert all(len(cluster) for cluster in clusters)
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= 0.35 * (points**2).sum()
    )
    assert_same_rows(
        assign_segments(
            Store(spark, target)["segment_model"], segments_df.drop("segment")
        ),
        segments_df,
    )


def test_identical_customers_share_one_segment(spark, source):
    tables = write_tables(
        source, loan_orders=[(i, i, 1, 10, after_snapshot(-1)) for i in range(3)]
    )
    assert values(customer_segments(spark, tables), "segment") == [(0,)] * 3


def split_visits(source_dir: str) -> tuple[dict[int, set[int]], set[tuple[int, int]]]:
    """Return each customer's merchants before 2026 and the held-out (customer, merchant) pairs from 2026 onward."""
    sql = """
        SELECT DISTINCT customer_id, merchant_id, year(order_date) < 2026
        FROM loan_orders JOIN customers USING (customer_id) JOIN merchants USING (merchant_id)
        WHERE order_date IS NOT NULL
    """
    history, held_out = defaultdict(set), set()
    for customer, merchant, is_history in query_duckdb_rows(source_dir, sql):
        if is_history:
            history[customer].add(merchant)
        else:
            held_out.add((customer, merchant))
    return history, held_out


def most_popular(history: dict[int, set[int]]) -> set[tuple[int, int]]:
    customer_counts = Counter(
        merchant for visited in history.values() for merchant in visited
    )
    ranking = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )
    unvisited = {
        customer: [merchant for merchant in ranking if merchant not in visited]
        for customer, visited in history.items()
    }
    return {
        (customer, merchant)
        for customer in history
        for merchant in unvisited[customer][:5]
    }


def test_recommendations_beat_popularity_baseline(spark, large_sample, target):
    history, held_out = split_visits(large_sample)

    recommended = set(
        values(
            merchant_recommendations(spark, large_sample, target),
            "customer_id",
            "merchant_id",
        )
    )

    hits = len(recommended & held_out)
    baseline_hits = len(most_popular(history) & held_out)
    assert hits > 1.5 * baseline_hits
    metrics_df = Store(spark, target)["recommendation_quality"]
    assert values(metrics_df, "method", "hits") == [
        ("model", hits),
        ("most_popular", baseline_hits),
    ]


def test_recommends_up_to_five_unvisited_merchants_per_customer(
    spark, awkward, many_partitions
):
    history, _ = split_visits(awkward)
    candidates = set().union(*history.values())

    recommended = sorted(merchant_recommendations(spark, awkward).collect())

    assert {row.customer_id for row in recommended} <= set(history)
    for customer, visited in history.items():
        customer_rows = [row for row in recommended if row.customer_id == customer]
        assert [row.position for row in customer_rows] == list(
            range(1, min(5, len(candidates - visited)) + 1)
        )
        assert len(
            {row.merchant_id for row in customer_rows} & candidates - visited
        ) == len(customer_rows)
        assert [row.score for row in customer_rows] == sorted(
            (row.score for row in customer_rows), reverse=True
        )


def test_recommender_collects_only_single_rows_to_driver(spark, awkward, monkeypatch):
    df_class, row_counts = type(spark.range(0)), []
    for method in ("collect", "toArrow", "toPandas"):

        def collect_spy(df, original_method=getattr(df_class, method)):
            result = original_method(df)
            row_counts.append(len(result))
            return result

        monkeypatch.setattr(df_class, method, collect_spy)
    merchant_recommendations(spark, awkward)
    assert max(row_counts) == 1


@pytest.fixture
def regulars(source, monkeypatch) -> str:
    """Write customers with three orders each and a hot customer who visited most merchants; train for two passes."""
    monkeypatch.setattr(recommendations, "PASSES", 2)
    merchant_ids = np.random.default_rng(1).integers(40, size=6000).tolist()
    pairs = [(1 + i // 3, merchant) for i, merchant in enumerate(merchant_ids)] + [
        (0, merchant) for merchant in range(33)
    ]
    return write_tables(
        source,
        customers=[(i,) for i in range(2001)],
        merchants=[(i,) for i in range(40)],
        loan_orders=[(i, *pair, 1, "2025-06-01") for i, pair in enumerate(pairs)],
    )


def test_recommender_avoids_shuffling_preferences_per_pass_and_probabilities_per_candidate(
    spark, regulars, monkeypatch, capsys
):
    df_class = type(spark.range(0))

    def write_spy(df, get_writer=df_class.write.fget):
        df.explain("formatted")
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    # The merchants fit under this broadcast threshold, but the customer preference vectors do not.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        merchant_recommendations(spark, regulars)

    shuffles = re.findall(
        r"\) Exchange\nInput (.*customer_id.*)", capsys.readouterr().out
    )
    shuffles_per_column = Counter(
        name
        for columns in shuffles
        for name in set(re.findall(r"\b(sum|tastes|chances)#", columns))
    )
    assert shuffles_per_column == {"sum": 1, "tastes": 1}


def test_hot_key_handling_does_not_change_recommendations(spark, regulars, request):
    expected_df = merchant_recommendations(spark, regulars)
    request.getfixturevalue("small_keys_are_hot")
    assert_same_rows(merchant_recommendations(spark, regulars), expected_df)


def test_injected_anomalies_score_highest_with_correct_reasons(spark, source):
    orders = [
        (
            n,
            n % 100,
            n % 2,
            (1000 + n % 301) * 10 ** (n % 2),
            after_snapshot(-12) - n % 28 * DAY,
        )
        for n in range(1000)
    ]
    # 11000 is a typical amount for merchant 1, but ten times the typical amount for merchant 0.
    orders += [
        (1000, 2, 0, 11000, after_snapshot(-12)),
        (1001, 2, 0, 1100, "2036-06-01 12:00:00"),
        (1002, *orders[5][1:]),
    ]
    orders += [(1003, 4, 0, 1101, after_snapshot(-12))]
    tables = write_tables(
        source,
        customers=[(i, None, None, None, 50000) for i in range(100)],
        merchants=[(0,), (1,)],
        loan_orders=orders,
        payment_plans=[
            (order[0], order[0], 6 if order[0] < 1003 else 600) for order in orders
        ],
    )
    scores_df = unusual_order_scores(spark, tables)

    assert scores_df.count() == len(orders)
    assert values(
        scores_df.orderBy(F.desc("score")).limit(5), "order_id", "main_reason"
    ) == [
        (5, "repeated"),
        (1000, "amount"),
        (1001, "month"),
        (1002, "repeated"),
        (1003, "duration"),
    ]


def test_every_edge_case_order_gets_one_anomaly_score(spark, awkward):
    scores_df = unusual_order_scores(spark, awkward).where(
        "score >= 0 AND NOT isnan(score)"
    )
    assert_same_rows(
        scores_df.select("order_id"),
        query_duckdb(awkward, "SELECT order_id FROM loan_orders"),
    )
