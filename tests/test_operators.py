import random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.errors import ConstraintError
from duebook.operators.components import connected_components
from duebook.operators.frames import conform_schema
from duebook.operators.id_sets import is_unique, find_unknown_ids
from duebook.operators.joins import key_range_condition, null_safe_join, bloom_prefilter
from duebook.operators.keys import (
    first_per_key,
    last_per_key,
    require_unique_key,
    upsert,
)
from duebook.operators.running import (
    assign_ids,
    next_id,
    rank_descending,
    add_running_totals,
    add_running_totals_by_key,
)
from duebook.schemas import OPERATIONAL_TABLES
from tests.compare import assert_same_rows
from tests.tables import values


@pytest.fixture
def lopsided(spark):
    """Return skewed data: one key holds half the rows and the null key a sixth, with many ties in `time`."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id % 50 END AS key",
        "nullif(pmod(hash(id), 4), 0) AS time",
        "cast(hash(id, 1) % 1000 / 100 AS decimal(10, 2)) AS amount",
    )


def assert_matches_reference_window(df, key=None):
    order_by = [F.desc_nulls_first("time"), "id"]
    sums = {"line": F.lit(1), "balance": F.col("amount")}
    window = Window.partitionBy([key] if key else []).orderBy(*order_by)
    totals_df = (
        add_running_totals_by_key(df, key, order_by, sums)
        if key
        else add_running_totals(df, order_by, sums)
    )
    expected_df = df.select(
        "id",
        F.count("*").over(window).alias("line"),
        F.sum("amount").over(window).alias("sum"),
    )
    assert values(totals_df, "id", "line", "balance") == values(expected_df)


@pytest.mark.parametrize("key", ["key", None])
def test_running_totals_match_window_function(lopsided, many_partitions, key):
    assert_matches_reference_window(lopsided, key)


@pytest.mark.parametrize(
    "rows",
    ["true", "key IS NULL OR id < 20"],
    ids=["many hot keys", "only null is hot"],
)
def test_running_totals_with_hot_keys_match_window_function(
    lopsided, many_partitions, small_keys_are_hot, rows
):
    assert_matches_reference_window(lopsided.filter(rows), "key")


def test_ranks_match_window_function(lopsided, many_partitions):
    expected_df = lopsided.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("amount")))
    )
    assert_same_rows(rank_descending(lopsided, "amount", "rank", ["key"]), expected_df)


def test_ids_are_consecutive_beyond_32_bits(spark, many_partitions):
    numbered_df = assign_ids(
        spark.range(0, 300, 3).repartition(5), "number", ["id"], start=2**40
    )
    assert values(numbered_df) == [(3 * index, 2**40 + index) for index in range(100)]


def test_empty_table_has_no_ids_and_next_id_is_one(spark):
    empty_df = spark.range(0)
    assert assign_ids(empty_df, "number", ["id"]).isEmpty()
    assert next_id(empty_df, "id") == 1
    assert spark.range(5).filter(key_range_condition(empty_df, "id")).isEmpty()


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, NULL), (1, 2, 'b'), (NULL, 3, 'c'), (NULL, 4, NULL) AS rows(key, turn, value)"
    )
    assert values(first_per_key(df, ["key"], "turn")) == [(None, 3, "c"), (1, 1, None)]
    assert values(last_per_key(df, ["key"], "turn")) == [(None, 4, None), (1, 2, "b")]


def test_upsert_overwrites_with_nulls_and_deletes_nothing(spark):
    existing_df = spark.sql("VALUES (1, 'a'), (2, 'b') AS stored(id, value)")
    batch_df = spark.sql("VALUES (2, NULL), (3, 'c') AS batch(id, value)")
    assert values(upsert(existing_df, batch_df, "id")) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


@pytest.mark.parametrize(
    ("words", "most_strays"), [(1 << 21, 0.001), (210, 0.025), (1, 1)]
)
def test_bloom_prefilter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr("duebook.operators.joins.FILTER_WORDS", words)
    table = range(-50_000, 50_000)
    batch = range(-50_000, 50_000, 100)

    filtered_df = bloom_prefilter(
        spark.range(table.start, table.stop),
        spark.range(batch.start, batch.stop, batch.step),
        "id",
    )

    filtered_ids = filtered_df.toArrow()["id"].to_pylist()
    assert set(batch) <= set(filtered_ids)
    assert len(filtered_ids) - len(batch) <= most_strays * len(table)


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.sql("VALUES (NULL), (1) AS l(key)")
    right_df = spark.sql("VALUES (NULL, 'x'), (2, 'y') AS r(key, value)")
    assert values(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, "x"),
        (1, None),
    ]


@pytest.mark.parametrize("keys", ["(1), (1)", "(1), (NULL)"])
def test_require_unique_key_rejects_null_and_duplicate_keys(spark, keys):
    with pytest.raises(ConstraintError):
        require_unique_key(spark.sql(f"VALUES {keys} AS rows(id)"), "id")


def test_id_checks_handle_negative_ids_and_bitmap_word_boundaries(spark):
    def create_id_df(ids):
        return spark.createDataFrame([(value,) for value in ids], "id long")

    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**32, 2**63 - 1]
    assert is_unique(create_id_df(ids), "id")
    assert not is_unique(create_id_df([*ids, 63]), "id")
    for known_ids in (ids[::2], ids[1::2], [None]):
        unknown_df = find_unknown_ids(
            create_id_df([*ids, *ids, None]), create_id_df(known_ids), "id"
        )
        assert values(unknown_df) == [
            (value,) for value in ids if value not in known_ids
        ]


def test_conform_schema_reorders_rounds_and_raises_on_overflow(spark):
    schema = OPERATIONAL_TABLES["products"].schema
    raw_df = spark.sql(
        "SELECT '1.005' AS PRICE, 'x' AS extra, 'Lamp' AS product_name, 2 AS merchant_id, 1 product_id"
    )
    assert values(conform_schema(raw_df, schema)) == [(1, 2, "Lamp", "1.01")]
    with pytest.raises(ArithmeticException):
        conform_schema(raw_df.withColumn("price", F.lit(10**9)), schema).collect()


@pytest.mark.parametrize(
    "edges_per_task", [50, 1 << 19], ids=["many passes", "one pass"]
)
def test_connected_components_handles_long_chains_and_large_stars(
    spark, many_partitions, monkeypatch, edges_per_task
):
    monkeypatch.setattr("duebook.operators.components.EDGES_PER_TASK", edges_per_task)
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 3000)
    chain = nodes[:1500]
    star = nodes[1500:2900]
    pairs = nodes[2900:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]

    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    components = {
        frozenset(row[1])
        for row in labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    }
    assert components == {
        frozenset(chain),
        frozenset(star),
        *map(frozenset, zip(pairs[::2], pairs[1::2])),
    }
    assert labels_df.count() == len(nodes)


def test_key_range_condition_skips_gaps_between_sparse_ids(spark):
    batch_df = spark.range(300).selectExpr("id * id * 5000011 - 7 AS id")
    ids_df = batch_df.union(
        spark.range(1).selectExpr("299L * 299 * 5000011 - 1000 AS id")
    )
    assert values(ids_df.filter(key_range_condition(batch_df, "id"))) == values(
        batch_df
    )
