"""Flatten nested merchant catalog uploads into product rows with sequential IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import parse_money
from duebook.operators.frames import compact_partitions
from duebook.operators.running import assign_ids, next_id
from duebook.quality.constraints import too_long
from duebook.schemas import OPERATIONAL_TABLES
from duebook.session import run_in_parallel
from duebook.sources.store import Store
from duebook.sources.tables import Source, open_tables


def flatten_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Explode uploads into one typed row per entry, with its 1-based position and rejection `reason`, if any."""
    tables = open_tables(spark, source)
    merchants = tables["merchants"].select(
        "merchant_id", F.lit(True).alias("is_merchant")
    )
    entries = (
        tables["catalog_uploads"]
        .join(merchants, "merchant_id", "left")
        .select(
            "upload_id",
            "merchant_id",
            "is_merchant",
            F.posexplode("entries").alias("index", "entry"),
        )
        .withColumns(
            {
                "position": F.col("index") + 1,
                "product_name": F.col("entry.product_name"),
                "price_as_sent": F.col("entry.price"),
                "price": parse_money(F.col("entry.price")),
            }
        )
    )
    rejection_reason = (
        F.when(F.col("entry").isNull(), "null_entry")
        .when(F.col("price_as_sent").isNotNull() & F.col("price").isNull(), "bad_price")
        .when(too_long("products")["product_name"], "name_too_long")
        .when(
            F.col("merchant_id").isNotNull() & F.col("is_merchant").isNull(),
            "unknown_merchant",
        )
    )
    return entries.select(
        "upload_id",
        "position",
        "merchant_id",
        "product_name",
        "price_as_sent",
        "price",
        rejection_reason.alias("reason"),
    )


def load_product_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append valid entries from unprocessed uploads to the stored products table.

    The table is initialized from the source's products. New rows get consecutive IDs, ordered by
    upload and position. Invalid entries are written to `rejected_entries` with a rejection reason.
    Returns all stored products, with `is_new` flagging those that came from an upload.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    with store.update() as draft:
        draft.start_from("products", tables["products"])
        uploads = tables["catalog_uploads"]
        if "loaded_uploads" in draft:
            uploads = uploads.join(draft["loaded_uploads"], "upload_id", "left_anti")
        entries = flatten_catalog(
            spark, {"catalog_uploads": uploads, "merchants": tables["merchants"]}
        )
        first_id = next_id(draft["products"], "product_id")
        draft.marks.setdefault("first_uploaded_product", first_id)

        def append_products() -> None:
            valid_df = entries.filter(F.col("reason").isNull()).drop(
                "reason", "price_as_sent"
            )
            new_products = assign_ids(
                valid_df, "product_id", ["upload_id", "position"], first_id
            )
            draft.append(
                "products", new_products.select(*OPERATIONAL_TABLES["products"].columns)
            )

        run_in_parallel(
            spark,
            append_products,
            lambda: draft.append(
                "rejected_entries",
                compact_partitions(entries.dropna(subset="reason").drop("price")),
            ),
            lambda: draft.append("loaded_uploads", uploads.select("upload_id")),
        )
    return store["products"].withColumn(
        "is_new", F.col("product_id") >= store.marks["first_uploaded_product"]
    )
