import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from duebook.llm import near_duplicates
from duebook.llm.arrays import mix64
from duebook.llm.darts import compute_dart_signatures
from duebook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    replace_random_words,
    random_text,
    create_df,
    add_placeholder_columns,
    split_words,
)
from tests.settings import settings
from tests.tables import values


def reference_clusters(texts: list[str | None]) -> list[int]:
    tokenized = [split_words((text or "").lower()) for text in texts]
    shingles = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = (shingles[i] & shingles[j]).total()
        if (
            intersection_size
            and intersection_size / (shingles[i] | shingles[j]).total() >= 0.8
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.001), (40, 1), (40, 1000), (5000, 3)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    signature_a, signature_b = compute_dart_signatures(
        np.tile(mix64(np.arange(elements)), 2),
        weights.ravel(),
        np.full(2, elements),
        4000,
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


@pytest.mark.parametrize("large_star", [8, 1000], ids=["large stars", "no large star"])
def test_clusters_match_brute_force_when_buckets_are_split_into_many_tiles(
    spark, monkeypatch, large_star
):
    monkeypatch.setattr(near_duplicates, "LARGE_STAR_TEXTS", large_star)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    rng = random.Random(1)
    original = random_text(rng, 120)
    chain = [random_text(rng, 100)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(150)]
        + chain
        + EDGE_CASE_TEXTS
        + [original.upper()]
    )
    texts += [random_text(rng, 50) for _ in range(20)] + [
        "la " * 100,
        "la " * 90,
        "la " * 30,
    ]
    rng.shuffle(texts)
    expected = reference_clusters(texts)

    clusters_df = cluster_near_duplicates(create_df(spark, enumerate(texts)))

    assert 40 < len(set(expected)) < 150
    assert values(clusters_df) == [
        (doc_id, label, expected.count(label)) for doc_id, label in enumerate(expected)
    ]


def test_large_clusters_sharing_buckets_skip_tiled_comparison(spark, monkeypatch):
    rng = random.Random(3)
    shared_bucket_counts = []
    original_link_stars = near_duplicates._links_between_stars
    shared_prefix = random_text(rng, 160)
    originals = [f"{shared_prefix} {random_text(rng, 40)}" for _ in range(2)]

    def spy_link_stars(bucket_members_df, *args):
        shared_bucket_counts.append(
            bucket_members_df.select("bucket", "star")
            .distinct()
            .groupBy("bucket")
            .count()
            .filter("count > 1")
            .count()
        )
        return original_link_stars(bucket_members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_between_stars", spy_link_stars)
    documents_df = create_df(
        spark, [(doc_id, f"{originals[doc_id % 2]} {doc_id}") for doc_id in range(3000)]
    )

    assert values(cluster_near_duplicates(documents_df)) == [
        (doc_id, doc_id % 2, 1500) for doc_id in range(3000)
    ]
    assert shared_bucket_counts == [0]


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_or_reused_ids(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 200_000)
    duplicates = [
        (5, long_text),
        (5, long_text),
        (9, replace_random_words(rng, long_text, 50)),
        (None, long_text),
    ]
    rows = [*duplicates, (5, "same id"), (None, "no id"), (7, None), (8, "")]
    documents_df = add_placeholder_columns(create_df(spark, rows), "digest", "row_key")

    deduped_df = drop_near_duplicates(documents_df)

    assert values(
        deduped_df.selectExpr("doc_id", "length(text)", "digest", "row_key").toDF(
            *documents_df.columns
        )
    ) == [
        (doc_id, length, "digest", "row_key")
        for doc_id, length in [(None, 5), (5, 7), (5, len(long_text)), (7, None)]
    ]


def test_duplicate_rows_are_dropped_before_text_shuffle(spark):
    text = random_text(random.Random(4), 60)
    documents_df = create_df(
        spark, [(1, text)] * 5000 + [(2, f"{text} more"), (3, "other")]
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(documents_df)
        plan_lines = get_physical_plan(deduped_df).splitlines()
        assert collect_column(deduped_df, "doc_id") == [1, 3]

    assert any(
        "Exchange" in parent and "partial_first(text" in child
        for parent, child in pairwise(plan_lines)
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_column(cluster_near_duplicates(create_df(spark, [])), "class_id") == []
    )
