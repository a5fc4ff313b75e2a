"""All addresses and numbers in these tests are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebook.llm.personal_data import (
    KINDS,
    PATTERNS,
    find_personal_data,
    find_pattern_spans,
    train_tagger,
)
from duebook.llm.tagger import Tagger, viterbi_decode, find_span_candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    random_text,
    create_df,
    add_placeholder_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def example(rng: random.Random, n_prefix_words: int) -> tuple[str, list[tuple]]:
    """Return a text containing one PII value that no regex matches, along with its labelled span."""
    kind = rng.choice(["email", "phone"])
    prefix = random_text(rng, n_prefix_words) + " "
    value = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    if kind == "email":
        value = f"{random_text(rng, 1)} [at] {random_text(rng, 1)} [dot] org"
    return f"{prefix}{value} {random_text(rng, 6)}", [
        (kind, len(prefix), len(prefix) + len(value))
    ]


@given(
    st.lists(
        st.sampled_from(
            ["a", "@", ".", "1", "25", "1.2.", "+", "-", " ", "(", "é", "b.c"]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference(text):
    for kind, pattern in PATTERNS.items():
        expected = [
            match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)
        ]
        assert [
            match.span() for match in pattern.finditer(text) if match[1]
        ] == expected


def test_invalid_matches_are_dropped_without_retry():
    text = "😀 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (202) 555-0147, +1 555, -@-.-"
    matches = [(kind, text[start:end]) for kind, start, end in find_pattern_spans(text)]
    assert dict(matches) == dict(
        ip="10.0.0.255",
        card="4111 1111 1111 1111",
        phone="+1 (202) 555-0147",
        email="-@-.-",
    )
    assert len(matches) == 4
    assert find_pattern_spans("1" * 500_000 + ".1.1.1 @") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tagger = Tagger(kinds=2, hidden=3, embedding=2)
    for param in tagger.parameters:
        param[:] = rng.normal(0, 0.5, param.shape)
    input_ids = rng.integers(97, 100, (6, 2))
    tags = rng.integers(5, size=(6, 2))
    for param, grad in zip(
        tagger.parameters, tagger.loss_and_slopes(input_ids, tags)[1]
    ):
        delta = 0.003 * rng.normal(size=param.shape)
        original = param.copy()
        losses = []
        for sign in (1, -1, 0):
            param[:] = original + sign * delta
            losses.append(tagger.loss_and_slopes(input_ids, tags)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (grad * delta).sum(), rel=0.02, abs=1e-5
        )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_best_path_and_candidates_cover_its_spans(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(7, 3)) * 3 + [3, 0, 0]
    transitions = rng.normal(size=(3, 3))

    def score_path(path: tuple[int, ...]) -> float:
        return emissions[range(7), path].sum() + sum(
            transitions[tag_pair] for tag_pair in pairwise((0, *path, 0))
        )

    best_path = max(product(range(3), repeat=7), key=score_path)
    assert viterbi_decode(
        np.vstack([emissions[:2], emissions]), np.array([0, 2]), transitions
    )[2:].tolist() == list(best_path)
    assert set(np.flatnonzero(best_path)) <= set(
        find_span_candidates(emissions[:, :, None], transitions)
    )


def test_tagger_detects_unseen_values_across_window_boundaries(spark):
    rng = random.Random(2)
    malformed_examples = [
        (None, None),
        ("short", [("phone", 2, 99), ("name", 0, 1), (None, None, None), None]),
    ]
    examples = [example(rng, rng.randint(1, 25)) for _ in range(1500)]
    tagger = train_tagger(
        create_df(spark, examples + malformed_examples, LABELLED_SCHEMA), steps=250
    )
    texts, labels = zip(*(example(rng, n_words) for n_words in range(20, 220)))

    documents_df = create_df(
        spark, enumerate([*texts, *EDGE_CASE_TEXTS, random_text(rng, 250_000)])
    )
    predicted_spans = collect_column(find_personal_data(documents_df, tagger), "spans")

    assert (
        np.mean(
            [
                spans == [(*label, False)]
                for spans, (label,) in zip(predicted_spans, labels)
            ]
        )
        > 0.95
    )
    assert not any(predicted_spans[len(texts) :])


def test_patterns_detect_and_mask_pii_without_training_labels(spark):
    tagger = train_tagger(create_df(spark, [], LABELLED_SCHEMA))
    text = "mail 10.0.0.1@example.org, or +44 20 7946 0958!"
    documents_df = add_placeholder_columns(
        create_df(spark, [(None, text)] * 2), "spans"
    )

    rows = find_personal_data(documents_df, tagger).collect()

    assert [[span.kind for span in row.spans] for row in rows] == [
        ["email", "ip", "phone"]
    ] * 2
    assert {row.masked for row in rows} == {"mail <email>, or <phone>!"}
    assert find_personal_data(create_df(spark, []), Tagger(len(KINDS))).isEmpty()
