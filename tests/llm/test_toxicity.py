"""All insults and sentences in these tests are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.string_kernel import DECAY, KernelMachine, kernel_matrix, encode_words
from duebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    random_text,
    create_df,
    add_placeholder_columns,
)

INSULTS = ["nitwit", "blockhead", "dimwit", "wretch"]
LABEL_SCHEMA = "doc_id long, toxic int"


def feature_rows(text: str) -> np.ndarray:
    unique_rows, inverse_indices, _ = encode_words(pa.array([text]))
    return unique_rows[inverse_indices]


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        weights = Counter()
        for (first, a), (_, b), (last, c) in combinations(enumerate(f" {word} "), 3):
            weights[a + b + c] += DECAY ** (last - first - 2)
        return weights

    right_features = extract_features(right)
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in extract_features(left).items()
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    sentences = [
        f"{random_text(rng, 6)} {rng.choice(INSULTS) * is_toxic} {random_text(rng, 4)}."
        for _, is_toxic in labels
    ]
    labels += [(600, 1), (601, 0), (602, None)]
    return train_toxicity(
        create_df(spark, enumerate(sentences + EDGE_CASE_TEXTS)),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_kernel_and_margins_match_reference_subsequence_kernel():
    words = ["a", "nitwit", "nit7wit", "banana", "blöckhead", "aaaaaaaaaaaaaa"]
    gram_matrix = np.array(
        [[reference_kernel(left, right) for right in words] for left in words]
    )
    rows = feature_rows(" ".join(words))
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    coefficients = np.arange(-2.0, 4.0)
    np.testing.assert_allclose(kernel_matrix(rows, rows), expected, atol=1e-5)
    margins = KernelMachine(rows, coefficients, 0.5).margins(rows)
    np.testing.assert_allclose(margins, expected @ coefficients + 0.5, atol=1e-4)


def test_separated_letters_are_merged_only_within_a_text():
    assert (feature_rows("N.i.t-w*it n i t w i t") == feature_rows("nitwit")).all()
    assert encode_words(pa.array(["a", "b", "", "?!", "c d ee"]))[2].tolist() == [
        1,
        1,
        0,
        0,
        2,
    ]


def test_classifies_unseen_texts_including_obfuscated_insults(spark, model):
    rng = random.Random(2)
    obfuscated = [
        "NITWIT!",
        "n i t w i t",
        "d.i.m.w.i.t",
        "blockkhead",
        "blocxkhead",
        "nitxwit",
        "wreetch",
        "dim0wit",
    ]
    toxic_texts = [
        f"{random_text(rng, 20)} {insult} {random_text(rng, 5)}"
        for insult in INSULTS + obfuscated
    ]
    toxic_texts.append(f"{random_text(rng, 250_000)} blockhead")
    clean_texts = (
        [random_text(rng, 40) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + [random_text(rng, 250_000)]
    )

    scores = collect_column(
        score_toxicity(
            add_placeholder_columns(
                create_df(spark, enumerate(toxic_texts + clean_texts)), "score"
            ),
            model,
        ),
        "score",
    )

    assert (
        0 <= max(scores[len(toxic_texts) :]) < 0.5
        and 0.7 <= min(scores[: len(toxic_texts)]) <= 1
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25)],
    ids=["no labels", "one label"],
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, score):
    documents_df = create_df(spark, [(1, "some words"), (2, None)])
    constant_model = train_toxicity(
        documents_df, create_df(spark, labels, LABEL_SCHEMA)
    )
    assert collect_column(
        score_toxicity(documents_df, constant_model), "score"
    ) == pytest.approx([score] * 2)
    assert score_toxicity(create_df(spark, []), constant_model).isEmpty()
