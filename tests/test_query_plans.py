"""Test that queries avoid unnecessary reads and shuffles when automatic broadcast joins are disabled."""

import re
from collections.abc import Iterator

import pytest

from duebook.analytics.customers import top_customers, top_customers_per_merchant
from duebook.analytics.sales import executive_kpis, monthly_trend
from duebook.cleaning.tables import clean_customers, clean_repayments
from duebook.plans.balances import delinquency_aging
from duebook.plans.delinquency import roll_rates
from duebook.plans.schedule import installment_schedule
from duebook.sources.store import Store
from duebook.warehouse.model import fact_orders
from tests.compare import get_physical_plan
from tests.settings import settings


@pytest.fixture(autouse=True)
def no_table_is_small(spark) -> Iterator[None]:
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (clean_customers, 0),
        (clean_repayments, 2),
        (fact_orders, 2),
        (installment_schedule, 2),
        (delinquency_aging, 3),
        (monthly_trend, 5),
        (roll_rates, 7),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_hash_shuffles_and_no_cross_joins_or_python_udfs(
    spark, awkward, query, shuffles
):
    plan = get_physical_plan(query(spark, awkward))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_executive_kpis_read_no_pii_columns(spark, awkward):
    assert not re.search(
        "full_name|phone_number|city", get_physical_plan(executive_kpis(spark, awkward))
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, awkward):
    assert "TakeOrderedAndProject(limit=10" in get_physical_plan(
        top_customers(spark, awkward)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(top_customers_per_merchant(spark, awkward)),
    )


def test_merged_table_is_scanned_and_prefiltered_without_shuffle(spark, target):
    with Store(spark, target).update() as txn:
        for _ in range(3):
            txn.merge("totals", spark.range(5).selectExpr("id", "id AS total"), ["id"])

    plan = get_physical_plan(Store(spark, target).near("totals", spark.range(2), "id"))

    operators_above_scan = re.findall(
        "Exchange|LeftSemi", plan.partition("FileScan")[0]
    )
    assert operators_above_scan == ["LeftSemi"]
