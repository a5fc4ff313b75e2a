"""Small input tables for tests. All names, phone numbers and corrupted strings are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, TimestampNTZType

from duebook.schemas import (
    FEED_TABLES,
    ID,
    INT,
    MONEY,
    OPERATIONAL_TABLES,
    PERCENT,
    TABLES,
    TEXT,
    TIME,
    UPLOAD_TABLES,
    Field,
)

INPUT_TABLES = [*OPERATIONAL_TABLES, *FEED_TABLES, *UPLOAD_TABLES]
MICROSECOND = timedelta.resolution
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SNAPSHOT = datetime(2026, 7, 1)


def after_snapshot(hours: float) -> datetime:
    """Return the snapshot timestamp offset by `hours`."""
    return SNAPSHOT + hours * HOUR


def as_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the declared schema of table `name`.

    Decimals and timestamps may be given as strings. Omitted trailing values are null.
    """
    parsers = {
        DecimalType: lambda value: Decimal(str(value)),
        TimestampNTZType: lambda value: datetime.fromisoformat(str(value)),
    }
    records = [
        {
            field.name: parsers.get(type(field.type), lambda x: x)(value)
            for field, value in zip(TABLES[name].fields, row)
            if value is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name].schema))


def append_file(base_dir: str | Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a table, with an increasing modification time so streams read files in order."""
    table_dir = Path(base_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file first so a running stream never reads a partial file.
    temp_path = table_dir / ".arriving"
    pq.write_table(as_table(name, rows), temp_path)
    os.utime(temp_path, (SNAPSHOT.timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:04}.parquet")


def write_tables(base_dir: str | Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables, empty unless rows are given, and return the base directory."""
    for name in INPUT_TABLES:
        append_file(base_dir, name, rows_by_table.get(name, []))
    return str(base_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals and timestamps to strings."""
    selected_df = df.select(*(columns or df.columns))
    primitive_types = (int, float, str, type(None))
    rows = selected_df.orderBy(*selected_df.columns).collect()
    return [
        tuple(
            value if isinstance(value, primitive_types) else str(value) for value in row
        )
        for row in rows
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for all input tables, using few distinct values so ties and boundary cases are common."""
    rng = random.Random(seed)

    def pick_or_null(*choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    def pick_foreign_key(max_id: int) -> int | None:
        """Return a nullable id up to `max_id`, or an orphan id just above it. About a third are skewed to id 1."""
        return pick_or_null(1, rng.randint(1, max_id + 2), rng.randint(1, max_id + 2))

    def pick_timestamp(
        base_time: datetime | None, *offsets: timedelta
    ) -> datetime | None:
        return pick_or_null(
            (base_time or SNAPSHOT)
            + rng.choice(offsets)
            + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
        )

    def make_customer(customer_id: int) -> tuple:
        return (
            customer_id,
            pick_or_null(
                "Ada Noor",
                " Ada  NOOR\t",
                "　Bo Lin\xa0",
                "Bo Lin",
                "Cy Om",
                "",
                "é" * 150,
                "😀" * 151,
            ),
            pick_or_null(
                "Port vela",
                "pORT vELA",
                "\nport vela ",
                "none",
                " NONE",
                "",
                " ",
                "élan",
                "ЗЕРВА",
                "x" * 51,
            ),
            pick_or_null(
                "010-555-0101",
                "(010) 5550101",
                "010-ERR-ERR",
                "010-err-5550101",
                "555010",
                "000 0000",
                "",
            ),
            pick_or_null(0, -5000, 300, 20000, "1500.01"),
            pick_timestamp(
                datetime(2025, 3, 9, 1, 30), -400 * DAY, -100 * DAY, 0 * DAY
            ),
        )

    def make_merchant(merchant_id: int) -> tuple:
        return (
            merchant_id,
            pick_or_null("Shop", " Shop", "m" * 101),
            pick_or_null("Travel", "travel", "Toys"),
            pick_or_null(0, "2.55", 8, -1),
        )

    def make_order(order_id: int, base_time: datetime, *offsets: timedelta) -> tuple:
        amount = pick_or_null(0, "-100.01", "0.05", 300, "1000.01", 1500, 160000)
        return (
            order_id,
            pick_foreign_key(40),
            pick_foreign_key(8),
            amount,
            pick_timestamp(base_time, *offsets),
        )

    def make_plan(plan_id: int, order_id: int | None) -> tuple:
        return (
            plan_id,
            order_id,
            pick_or_null(-1, 0, 1, 2, 3, 3, 6, 70),
            pick_or_null(0, "3.75", "14.90", -2),
        )

    def make_feed(make_row, ids: range, num_rows: int) -> list[tuple]:
        extracts = sorted(
            {
                (rng.choice(ids), after_snapshot(rng.randint(1, 24)))
                for _ in range(num_rows)
            }
        )
        versions = [
            (*make_row(row_id, extracted_at), extracted_at)
            for row_id, extracted_at in extracts
        ]
        return rng.sample(
            versions + rng.choices(versions, k=num_rows // 5),
            len(versions) + num_rows // 5,
        )

    # 02:30 on 9 March 2025 doesn't exist in the test session's time zone (DST gap).
    base_times = [
        datetime(2023, 12, 31),
        datetime(2025, 3, 9, 2, 30),
        datetime(2026, 3, 3),
        datetime(2026, 5, 2),
    ]
    base_times += [datetime(2025, 12, 1), datetime(2026, 6, 1), datetime(2036, 1, 1)]
    order_offsets = [0 * DAY, 30 * MINUTE, HOUR, 90 * MINUTE, DAY]
    orders = {
        row_id: make_order(row_id, rng.choice(base_times), *order_offsets)
        for row_id in range(1, 201)
    }
    plans = [make_plan(row_id, pick_foreign_key(200)) for row_id in range(1, 401)]

    installments = []
    for plan_id, order_id, months, _ in plans[:300]:
        order_date = orders[order_id][4] if order_id in orders else None
        for month in range(1, (months or 0) + 1):
            due_date = pick_timestamp(
                order_date, 30 * month * DAY, 30 * month * DAY, 30 * DAY
            )
            amount = pick_or_null(100, 100, 500, 0, -20, 50000, "50000.01", "333.34")
            status = pick_or_null(
                "completed", "active", "late", "Late", "active ", "s" * 21
            )
            installments.append(
                (
                    len(installments) + 1,
                    pick_or_null(1, plan_id, plan_id),
                    due_date,
                    amount,
                    status,
                )
            )

    def make_repayment(repayment_id: int) -> tuple:
        installment_id = pick_foreign_key(len(installments))
        due_date = (
            installments[installment_id - 1][2]
            if installment_id and installment_id <= len(installments)
            else None
        )
        payment_date = pick_timestamp(
            due_date,
            -365 * DAY,
            -360 * DAY,
            -DAY,
            0 * DAY,
            5 * MINUTE,
            10 * MINUTE,
            30 * DAY,
            95 * DAY,
        )
        return (
            repayment_id,
            installment_id,
            pick_or_null(100, 100, 500, -100, 0),
            payment_date,
            pick_or_null("cash", " Cash", "p" * 31),
        )

    def make_catalog_entry() -> dict | None:
        prices = [
            "12",
            " +1.005 ",
            "-0.004",
            "99999999.994",
            "99999999.995",
            "1.",
            ".5",
            "1e3",
            "",
            "١٢",
            "7\n",
        ]
        return pick_or_null(
            {
                "product_name": pick_or_null("Lamp", "", "n" * 150, "n" * 151),
                "price": pick_or_null(*prices),
            }
        )

    event_time_offsets = [0 * HOUR, -HOUR, -HOUR, -3 * HOUR, 5 * HOUR, -120 * DAY]
    return {
        "customers": [make_customer(row_id) for row_id in range(1, 41)],
        "merchants": [make_merchant(row_id) for row_id in range(1, 9)],
        "products": [
            (
                i * 3,
                pick_foreign_key(8),
                pick_or_null("Lamp", "n" * 151),
                pick_or_null(0, 9),
            )
            for i in range(1, 31)
        ],
        "loan_orders": list(orders.values()),
        "payment_plans": plans,
        "installments": installments,
        "repayments_log": [
            make_repayment(2**33 + i) for i in range(2 * len(installments))
        ],
        "customer_feed": make_feed(
            lambda row_id, _: make_customer(row_id), range(30, 46), 80
        ),
        "merchant_feed": make_feed(
            lambda row_id, _: make_merchant(row_id), range(1, 10), 25
        ),
        "order_feed": make_feed(
            lambda row_id, time: make_order(row_id, time, *event_time_offsets),
            range(170, 300),
            250,
        ),
        "plan_feed": make_feed(
            lambda row_id, _: make_plan(row_id, pick_or_null(rng.randint(150, 305))),
            range(370, 520),
            300,
        ),
        "catalog_uploads": [
            (
                i * 7,
                pick_foreign_key(8),
                after_snapshot(1),
                pick_or_null([make_catalog_entry() for _ in range(rng.randint(0, 6))]),
            )
            for i in range(30, 0, -1)
        ],
    }


def generate_extreme_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows with negative and very large ids, off-the-hour extract times and values at type limits."""
    extremes_by_type = {
        MONEY: ["99999999.99", "-99999999.99", "0.01"],
        PERCENT: ["99.99", "-99.99"],
        INT: [120, -(2**31)],
        TIME: [
            "1899-12-31 23:59:59.999999",
            "1969-12-31 23:59:59.5",
            "1970-01-01",
            "2999-12-31",
        ],
        TEXT: [
            "a/b=c%",
            "o'x\"\\",
            "null",
            "None",
            "Unknown",
            "\u200bz",
            "𐐨𐐀 x",
            "\x85é\u2028",
        ],
    }

    def to_extreme_value(field: Field, value, rng: random.Random):
        if value is not None and field.type == ID:
            return (value % 2**33 - 5) * (2**49 + 1)
        if field.name == "extracted_at":
            return (
                after_snapshot(0)
                + (value - after_snapshot(3)) * 1.25
                + value.hour % 3 * MICROSECOND
            )
        return (
            rng.choice(extremes_by_type[field.type])
            if field.type in extremes_by_type and rng.random() < 0.1
            else value
        )

    def to_extreme_row(name: str, row: tuple) -> tuple:
        # Seed from the row's contents so duplicate rows stay identical.
        rng = random.Random(repr(row))
        return tuple(
            to_extreme_value(field, value, rng)
            for field, value in zip(TABLES[name].fields, row)
        )

    return {
        name: [to_extreme_row(name, row) for row in rows]
        for name, rows in generate_edge_case_rows(seed).items()
    }
