"""Publish the datasets for the executive, merchant and risk dashboard pages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.analytics import customers, merchants, revenue, sales
from duebook.analytics.star import StarSchema
from duebook.functions.money import total
from duebook.operators.frames import union_all
from duebook.schemas import WAREHOUSE_TABLES
from duebook.session import run_in_parallel
from duebook.sources.scratch import materialized
from duebook.sources.store import Store
from duebook.sources.tables import Source, Tables, open_tables
from duebook.warehouse.model import FACTS


class Dataset(NamedTuple):
    """A report, its dashboard page, and the column summed as a control total to validate the published data."""

    report: Callable[[SparkSession, Source], DataFrame]
    page: int
    control_column: str


DATASETS = {
    "executive_kpis": Dataset(sales.executive_kpis, 1, "gmv"),
    "monthly_trend": Dataset(sales.monthly_trend, 1, "gmv"),
    "merchant_volume": Dataset(merchants.merchant_volume, 2, "gmv"),
    "orders_by_hour": Dataset(sales.orders_by_hour, 2, "orders"),
    "top_customers": Dataset(customers.top_customers, 2, "gmv"),
    "interest_decomposition": Dataset(
        revenue.interest_decomposition, 3, "interest_revenue"
    ),
    "merchant_rank_by_year": Dataset(merchants.merchant_rank_by_year, 3, "revenue"),
    "avg_credit_limit": Dataset(customers.avg_credit_limit, 3, "avg_credit_limit"),
}


def refresh_dashboards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all dashboard datasets in a single update, from a consistent snapshot of the data.

    Returns one row per dataset with its page, row count and control total.
    """
    snapshot = _materialize_star_schema(spark, open_tables(spark, source))
    store = Store(spark, target)
    with store.update() as transaction:
        transaction.replace_all(
            {
                name: dataset.report(spark, snapshot)
                for name, dataset in DATASETS.items()
            }
        )
    return union_all(
        store[name].agg(
            F.lit(name).alias("dataset"),
            F.lit(dataset.page).alias("page"),
            F.count("*").alias("row_count"),
            total(dataset.control_column).alias("control_total"),
        )
        for name, dataset in DATASETS.items()
    )


def _materialize_star_schema(spark: SparkSession, tables: Tables) -> Tables:
    """Snapshot the facts and dimensions so they are computed once and can't change while datasets are written."""
    if isinstance(tables, Store) and FACTS in tables:
        return tables
    star = StarSchema(spark, tables)
    star_tables = {
        FACTS: star.facts(),
        "dim_customers": star.customers(),
        "dim_merchants": star.merchants(),
    }
    writes = [
        partial(materialized, df.select(*WAREHOUSE_TABLES[name].columns))
        for name, df in star_tables.items()
    ]
    return dict(zip(star_tables, run_in_parallel(spark, *writes)))
