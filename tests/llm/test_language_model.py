import math
import random
from collections import Counter

import numpy as np
import pytest

from duebook.llm import language_model
from duebook.llm.language_model import score_documents, train_language_model
from duebook.llm.log_bilinear import LogBilinear, Trainer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    random_text,
    create_df,
    add_placeholder_columns,
    split_words,
)
from tests.tables import values


def tokens_of(text: str | None) -> list:
    return [word.encode().lower() for word in split_words(text)] + [None]


def sequential_text(rng: random.Random) -> str:
    """Generate text in which each word is determined by the previous word."""
    start = rng.randrange(40)
    return " ".join(f"w{(start + offset) % 40}" for offset in range(100))


def test_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(1)
    model = LogBilinear(np.arange(30, 0, -1), dimensions=8)
    Trainer(model, seed=1).learn(rng.integers(30, size=20_000), np.full(200, 100))
    continuations = np.array([[4, 7, token_id] for token_id in range(30)])
    assert np.exp(
        model.log_probabilities(continuations.ravel(), np.full(30, 3))[2::3]
    ).sum() == pytest.approx(1, 1e-5)


def test_counts_and_base_scores_are_exact_for_broadcast_and_joined_words(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 30)
    rng = random.Random(2)
    train_texts = (
        EDGE_CASE_TEXTS + [random_text(rng, 60).title() for _ in range(40)] * 2
    )
    texts = train_texts + [
        random_text(rng, 60),
        "never seen",
        random_text(rng, 200_000),
    ]
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + len(counts) + 1

    model = train_language_model(
        create_df(spark, enumerate(train_texts)), network_words=10, waves=0
    )
    scores_df = score_documents(
        add_placeholder_columns(create_df(spark, enumerate(texts)), "row", "score"),
        model,
    )

    for tokens, row in zip(
        map(tokens_of, texts), sorted(scores_df.collect()), strict=True
    ):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
            1e-9,
        )
        # The untrained network equals the unigram model once the rare-word token's probability is split among its words.
        assert row.score == pytest.approx(row.base_score, 1e-5)


def test_shard_averaging_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    rng = random.Random(3)
    documents_df = create_df(
        spark, [(doc_id, sequential_text(rng)) for doc_id in range(2400)]
    )
    model = train_language_model(documents_df, shard_tokens=61_000, waves=2)
    repartitioned_model = train_language_model(
        documents_df.repartition(5), shard_tokens=61_000, waves=2
    )
    ordered_text = sequential_text(rng)
    shuffled_text = " ".join(rng.sample(ordered_text.split(), 100))

    ordered_ppl, shuffled_ppl = collect_column(
        score_documents(
            create_df(spark, enumerate([ordered_text, shuffled_text])), model
        ),
        "perplexity",
    )

    assert ordered_ppl < 3 and shuffled_ppl > 40
    np.testing.assert_allclose(
        model.network.weights, repartitioned_model.network.weights, atol=1e-5
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(create_df(spark, []))
    assert score_documents(create_df(spark, []), model).isEmpty()
    scores_df = score_documents(create_df(spark, [(None, "a b")] * 2), model)
    assert (
        values(scores_df, "doc_id", "n_tokens", "n_known", "base_score")
        == [(None, 3, 0, 0.0)] * 2
    )
