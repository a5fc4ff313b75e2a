"""Fact and dimension tables used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cleaning.rules import impute_mean, repair_order_dates
from duebook.cleaning.tables import repair_customers
from duebook.operators.joins import null_safe_join
from duebook.schemas import OPERATIONAL_TABLES, WAREHOUSE_TABLES
from duebook.sources.tables import Source, open_tables
from duebook.warehouse.model import FACT_COLUMNS, FACTS, dim_date, order_facts


class StarSchema:
    """A star schema view over a data source.

    Warehouse tables are read as is. Operational tables are cleaned and transformed into facts on
    the fly, so reports can run against either source.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._tables = open_tables(spark, source)
        self._is_warehouse = FACTS in self._tables

    def customers(self) -> DataFrame:
        """Return the customer dimension, one row per customer."""
        return (
            self._tables["dim_customers"]
            if self._is_warehouse
            else repair_customers(self._tables["customers"])
        )

    def merchants(self) -> DataFrame:
        """Return the merchant dimension, one row per merchant."""
        return self._tables["dim_merchants" if self._is_warehouse else "merchants"]

    def calendar(self) -> DataFrame:
        """Return the date dimension, one row per day."""
        return self._tables["dim_date"] if self._is_warehouse else dim_date(self._spark)

    def facts(self, *attributes: str) -> DataFrame:
        """Return the facts with the requested dimension attributes, which are null where no dimension row matches.

        Only the dimensions needed for those attributes are joined.
        """
        customer_columns, merchant_columns, date_columns = (
            [name for name in attributes if name in table.attributes]
            for table in (
                OPERATIONAL_TABLES["customers"],
                WAREHOUSE_TABLES["dim_merchants"],
                WAREHOUSE_TABLES["dim_date"],
            )
        )
        facts = (
            self._stored_facts(customer_columns)
            if self._is_warehouse
            else self._derived_facts(customer_columns)
        )
        if merchant_columns:
            facts = facts.join(self.merchants(), "merchant_id", "left")
        if date_columns:
            facts = facts.join(
                self.calendar(), F.col("order_date_key") == F.col("date_key"), "left"
            )
        return facts.select(*FACT_COLUMNS, *attributes)

    def _stored_facts(self, customer_columns: list[str]) -> DataFrame:
        facts = self._tables[FACTS]
        return (
            null_safe_join(facts, self.customers(), ["customer_id"], "left")
            if customer_columns
            else facts
        )

    def _derived_facts(self, customer_columns: list[str]) -> DataFrame:
        customers = self.customers() if customer_columns else self._tables["customers"]
        orders = impute_mean(self._tables["loan_orders"], "total_amount")
        # Join customers first so the plan join repartitions by order, removing skew from hot customer keys.
        orders = repair_order_dates(orders, customers, keep=customer_columns)
        return order_facts(orders, self._tables["payment_plans"], *customer_columns)


def star_join(spark: SparkSession, source: Source) -> DataFrame:
    """Return a denormalized table for analysis: each fact with its customer, merchant and date attributes."""
    attributes = (
        WAREHOUSE_TABLES["dim_customers"].attributes
        + WAREHOUSE_TABLES["dim_merchants"].attributes
    )
    return (
        StarSchema(spark, source)
        .facts(*attributes, "year", "quarter", "month", "is_weekend")
        .drop("order_date_key")
    )
