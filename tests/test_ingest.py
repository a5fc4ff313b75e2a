import pytest

from duebook.errors import ConstraintError
from duebook.ingest.catalog import load_product_catalog
from duebook.ingest.changes import extract_source_changes
from duebook.ingest.operational import load_operational_tables
from duebook.schemas import FEED_BY_TABLE
from duebook.sources.database import Database
from duebook.sources.feeds import current_table
from duebook.sources.store import Store
from duebook.sources.tables import open_tables
from duebook.warehouse.model import fact_orders
from tests.compare import assert_matches_sql, assert_same_rows
from tests.settings import Outage, outage
from tests.tables import after_snapshot, append_file, values, write_tables


def make_catalog_entries(*products):
    return [
        product and {"product_name": product[0], "price": product[1]}
        for product in products
    ]


def test_rejections_cascade_and_load_resumes_after_failure(spark, source, target):
    tables = write_tables(
        source,
        customers=[(1, "n" * 150), (2, "n" * 151)],
        loan_orders=[(1, 1), (2, 2), (3, None)],
        payment_plans=[(1, 1), (2, 2)],
        installments=[(1, 1), (2, 2), (3, 2, None, None, "s" * 21)],
    )
    with outage(at_publication=3), pytest.raises(Outage):
        load_operational_tables(spark, tables, target)
    assert "loan_orders" in Store(spark, target) and "payment_plans" not in Store(
        spark, target
    )

    assert_matches_sql(
        load_operational_tables(spark, tables, target),
        tables,
        "load_operational_tables",
    )
    store = Store(spark, target)
    assert values(store["loan_orders"], "order_id") == [(1,), (3,)]
    assert values(store["rejected_customers"], "customer_id", "reason") == [
        (2, "too_long")
    ]
    assert values(store["rejected_installments"], "installment_id", "reason") == [
        (2, "orphan"),
        (3, "too_long"),
    ]


def test_duplicate_primary_key_fails_load(spark, source, target):
    with pytest.raises(ConstraintError, match="customer_id"):
        load_operational_tables(
            spark, write_tables(source, customers=[(1, "a"), (1, "b")]), target
        )
    assert not Store(spark, target)


def test_catalog_uploads_load_once_with_sequential_product_ids(spark, source, target):
    tables = write_tables(
        source,
        merchants=[(1,)],
        products=[(10, 1, "Old", 5)],
        catalog_uploads=[
            (
                2,
                1,
                None,
                make_catalog_entries(
                    ("Desk", " 1.005 "),
                    None,
                    ("Rug", "n/a"),
                    ("n" * 151, "1"),
                    ("Vase", None),
                ),
            ),
            (1, None, None, make_catalog_entries(("Lamp", "3"))),
            (3, 9, None, make_catalog_entries(("Stray", "3"))),
        ],
    )
    load_product_catalog(spark, tables, target)
    append_file(
        source, "catalog_uploads", [(0, 1, None, make_catalog_entries(("Late", "4")))]
    )

    assert values(load_product_catalog(spark, tables, target)) == [
        (10, 1, "Old", "5.00", False),
        (11, None, "Lamp", "3.00", True),
        (12, 1, "Desk", "1.01", True),
        (13, 1, "Vase", None, True),
        (14, 1, "Late", "4.00", True),
    ]
    assert values(
        Store(spark, target)["rejected_entries"], "upload_id", "position", "reason"
    ) == [
        (2, 2, "null_entry"),
        (2, 3, "bad_price"),
        (2, 4, "name_too_long"),
        (3, 1, "unknown_merchant"),
    ]


def test_extracted_change_feeds_reconstruct_source_and_are_readable_as_parquet(
    spark, awkward, target
):
    tables = open_tables(spark, awkward)
    noon, midnight = (
        {name: current_table(tables, name, as_of) for name in FEED_BY_TABLE}
        for as_of in (after_snapshot(12), None)
    )
    assert extract_source_changes(spark, tables, target, after_snapshot(0)).isEmpty()
    with outage(published=True), pytest.raises(Outage):
        extract_source_changes(spark, noon, target, after_snapshot(12))

    change_dfs = [
        extract_source_changes(spark, snapshot, target, after_snapshot(hour))
        for snapshot, hour in ((noon, 12), (midnight, 24))
    ]

    assert extract_source_changes(spark, midnight, target, after_snapshot(25)).isEmpty()
    extracted = open_tables(spark, target)
    assert sum(df.count() for df in change_dfs) == sum(
        extracted[feed].count() for feed in FEED_BY_TABLE.values()
    )
    for name, feed in FEED_BY_TABLE.items():
        assert_same_rows(current_table(extracted, name), midnight[name])
        assert_same_rows(
            spark.read.parquet(f"{target}/{feed}.parquet"), extracted[feed]
        )


def test_extract_reports_changed_columns(spark, tmp_path, target):
    old_snapshot = write_tables(
        tmp_path / "earlier", merchants=[(1, "Shop", None, 2), (2,)]
    )
    new_snapshot = write_tables(
        tmp_path / "later", merchants=[(1, "Shop ", None, None), (2,), (3,)]
    )
    extract_source_changes(spark, old_snapshot, target, after_snapshot(0))
    assert values(
        extract_source_changes(spark, new_snapshot, target, after_snapshot(1))
    ) == [
        ("merchants", 1, "updated", "merchant_name,commission_rate"),
        ("merchants", 3, "inserted", None),
    ]


def test_database_repr_hides_credentials():
    # The URL and password are dummy values.
    database = Database(
        "jdbc:postgresql://db.example/lending?password=sesame", {"password": "sesame"}
    )
    assert "sesame" not in repr(database)
