"""Table definitions: column types, maximum string lengths, primary keys and foreign keys.

Parquet enforces none of these, so readers, loaders and quality checks all take them from here.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(4, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` counts Unicode characters; `parent` is the table a foreign key references."""

    name: str
    type: DataType
    max_length: int | None = None
    parent: str | None = None


class Table:
    """A table's ordered column definitions. The first is the primary key; all others are nullable."""

    def __init__(self, *fields: Field):
        self.fields = fields
        self.key = fields[0].name
        self.columns = [field.name for field in fields]
        self.attributes = self.columns[1:]
        self.schema = StructType(
            [StructField(field.name, field.type) for field in fields]
        )
        self.max_lengths = {
            field.name: field.max_length for field in fields if field.max_length
        }
        self.parents = {field.name: field.parent for field in fields if field.parent}

    def columns_of(self, data_type: type[DataType]) -> list[str]:
        """Return the names of the columns with the given data type."""
        return [
            field.name for field in self.fields if isinstance(field.type, data_type)
        ]


OPERATIONAL_TABLES = {
    "customers": Table(
        Field("customer_id", ID),
        Field("full_name", TEXT, max_length=150),
        Field("city", TEXT, max_length=50),
        Field("phone_number", TEXT, max_length=50),
        Field("credit_limit", MONEY),
        Field("signup_date", TIME),
    ),
    "merchants": Table(
        Field("merchant_id", ID),
        Field("merchant_name", TEXT, max_length=100),
        Field("category", TEXT, max_length=50),
        Field("commission_rate", PERCENT),
    ),
    "products": Table(
        Field("product_id", ID),
        Field("merchant_id", ID, parent="merchants"),
        Field("product_name", TEXT, max_length=150),
        Field("price", MONEY),
    ),
    "loan_orders": Table(
        Field("order_id", ID),
        Field("customer_id", ID, parent="customers"),
        Field("merchant_id", ID, parent="merchants"),
        Field("total_amount", MONEY),
        Field("order_date", TIME),
    ),
    "payment_plans": Table(
        Field("plan_id", ID),
        Field("order_id", ID, parent="loan_orders"),
        Field("duration_months", INT),
        Field("interest_rate", PERCENT),
    ),
    "installments": Table(
        Field("installment_id", ID),
        Field("plan_id", ID, parent="payment_plans"),
        Field("due_date", TIME),
        Field("monthly_payment_amount", MONEY),
        Field("installment_status", TEXT, max_length=20),
    ),
    "repayments_log": Table(
        Field("repayment_id", ID),
        Field("installment_id", ID, parent="installments"),
        Field("amount_paid", MONEY),
        Field("payment_date", TIME),
        Field("payment_method", TEXT, max_length=30),
    ),
}

# A feed holds full row versions of its table, each with its extraction timestamp.
FEED_BY_TABLE = {
    "customers": "customer_feed",
    "merchants": "merchant_feed",
    "loan_orders": "order_feed",
    "payment_plans": "plan_feed",
}
FEED_TABLES = {
    feed: Table(*OPERATIONAL_TABLES[name].fields, Field("extracted_at", TIME))
    for name, feed in FEED_BY_TABLE.items()
}

CATALOG_ENTRY = StructType(
    [StructField("product_name", TEXT), StructField("price", TEXT)]
)
UPLOAD_TABLES = {
    "catalog_uploads": Table(
        Field("upload_id", ID),
        Field("merchant_id", ID, parent="merchants"),
        Field("uploaded_at", TIME),
        Field("entries", ArrayType(CATALOG_ENTRY)),
    ),
}

WAREHOUSE_TABLES = {
    "dim_customers": Table(
        Field("customer_id", ID),
        Field("full_name", TEXT, max_length=150),
        Field("city", TEXT, max_length=50),
        Field("credit_limit", MONEY),
    ),
    "dim_merchants": OPERATIONAL_TABLES["merchants"],
    "dim_date": Table(
        Field("date_key", DAY),
        Field("year", INT),
        Field("quarter", INT),
        Field("month", INT),
        Field("month_name", TEXT, max_length=20),
        Field("day", INT),
        Field("day_of_week", INT),
        Field("day_name", TEXT, max_length=20),
        Field("is_weekend", BooleanType()),
    ),
    "fact_orders": Table(
        Field("order_id", ID),
        Field("customer_id", ID, parent="dim_customers"),
        Field("merchant_id", ID, parent="dim_merchants"),
        Field("order_date_key", DAY, parent="dim_date"),
        Field("total_amount", MONEY),
        Field("order_time", TIME),
        Field("duration_months", INT),
        Field("interest_rate", PERCENT),
    ),
}

TABLES = OPERATIONAL_TABLES | FEED_TABLES | UPLOAD_TABLES | WAREHOUSE_TABLES


def topological_generations(names: Collection[str]) -> list[list[str]]:
    """Sort the named tables topologically into generations, each of which references only earlier ones."""
    remaining, generations = list(names), []
    while remaining:
        generations.append(
            [
                name
                for name in remaining
                if set(TABLES[name].parents.values()).isdisjoint(remaining)
            ]
        )
        remaining = [name for name in remaining if name not in generations[-1]]
    return generations
