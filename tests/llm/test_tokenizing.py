import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.pieces import PieceModel
from duebook.llm.segmentation import decode_pieces, log_probabilities, sample_pieces
from duebook.llm.token_counts import (
    PrefixCounter,
    max_prefix_length,
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    random_text,
    create_df,
    add_placeholder_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel()


def prefix_token_counts(model: PieceModel, text: str) -> list[int]:
    return [len(model.library.encode(text[:end])) for end in range(len(text) + 1)]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("ethrsin-= ▁\n\r;é語😀\U0010ffff1", max_size=30), min_size=1, max_size=5
    )
)
def test_prefix_counts_match_tokenizer_for_edge_case_texts(model, texts):
    assert PrefixCounter(model).counts(pa.array(texts)).to_pylist() == [
        prefix_token_counts(model, text) for text in texts
    ]


def test_prefix_counts_match_tokenizer_for_concatenated_pieces(model):
    rng = random.Random(1)
    texts = ["".join(rng.choices(model.spellings, k=6)) for _ in range(1000)]
    assert PrefixCounter(model).counts(pa.array(texts)).to_pylist() == [
        prefix_token_counts(model, text) for text in texts
    ]


def test_counts_and_truncates_tokens_without_reencoding(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "internationalization is unbelievable",
        random_text(random.Random(2), 250_000),
    ]
    counts_df = count_prefix_tokens(
        add_placeholder_columns(create_df(spark, enumerate(texts)), "n_tokens")
    )
    result_df = counts_df.select(
        "doc_id",
        "n_tokens",
        tokens_in_prefix(9),
        max_prefix_length(3),
        truncate_to_tokens(3),
    )

    for (
        doc_id,
        n_tokens,
        n_prefix_tokens,
        prefix_length,
        truncated,
    ) in result_df.collect():
        text = texts[doc_id] or ""
        assert (n_tokens, n_prefix_tokens) == (
            len(model.library.encode(text)),
            len(model.library.encode(text[:9])),
        )
        assert prefix_length == max(
            end
            for end, count in enumerate(prefix_token_counts(model, text[:60]))
            if count <= 3
        )
        assert truncated == text[:prefix_length]


@pytest.mark.parametrize("alpha", [0.0, 0.5])
def test_sampled_pieces_decode_to_original_text(spark, model, alpha):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(3), 250_000)]
    rows = decode_pieces(
        sample_pieces(create_df(spark, enumerate(texts)), alpha=alpha, verify=True)
    ).collect()
    assert [row.lossless for row in rows] == [True] * len(texts)
    assert all(
        row.decoded == model.library.decode(row.piece_ids) == (row.text or "")
        for row in rows
    )


def test_verification_detects_round_trip_mismatch(spark, model, monkeypatch):
    monkeypatch.setattr(
        "duebook.llm.segmentation._bytes_of",
        lambda _: pa.array([b"?"] * len(model.spellings)),
    )
    assert collect_column(
        sample_pieces(create_df(spark, [(1, "text"), (2, None)]), verify=True),
        "lossless",
    ) == [False, True]


def test_sampled_segmentations_match_exact_distribution(spark, model):
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(model.spellings)}
    log_weights = 0.1 * log_probabilities(model)

    def iter_segmentations(text: str) -> Iterator[tuple[int, ...]]:
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if text[:end] in piece_to_id:
                yield from (
                    (piece_to_id[text[:end]], *rest)
                    for rest in iter_segmentations(text[end:])
                )

    weights = {
        piece_ids: np.exp(log_weights[list(piece_ids)].sum())
        for piece_ids in iter_segmentations(" the the")
    }
    sampled_df = sample_pieces(
        spark.range(40_000).selectExpr("id AS doc_id", "'the the' AS text"), alpha=0.1
    )
    observed_counts = Counter(
        {
            tuple(piece_ids): count
            for piece_ids, count in sampled_df.groupBy("piece_ids").count().collect()
        }
    )

    assert observed_counts.keys() <= weights.keys()
    assert (
        sum(
            abs(
                observed_counts[piece_ids] / 40_000
                - weights[piece_ids] / sum(weights.values())
            )
            for piece_ids in weights
        )
        < 0.04
    )


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark):
    text = random_text(random.Random(4), 200)
    batched = collect_column(
        sample_pieces(
            create_df(spark, [(1, "other"), (2, text), (3, text), (3, text)])
        ),
        "piece_ids",
    )
    single, reseeded = (
        collect_column(
            sample_pieces(create_df(spark, [(3, text)]), seed=seed), "piece_ids"
        )[0]
        for seed in (0, 1)
    )
    assert batched[1] != batched[2] == batched[3] == single != reseeded


def test_handles_null_keys_null_pieces_and_empty_input(spark):
    assert sample_pieces(create_df(spark, [(None, None)])).first().piece_ids == []
    assert (
        sample_pieces(create_df(spark, [])).isEmpty()
        and count_prefix_tokens(create_df(spark, [])).isEmpty()
    )
    pieces_df = create_df(
        spark, [(1, None), (2, [1, None, 258, 2])], "doc_id long, piece_ids array<int>"
    )
    assert collect_column(decode_pieces(pieces_df), "decoded") == ["", "�"]
