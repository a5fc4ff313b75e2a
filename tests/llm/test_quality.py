import random
from collections import Counter

import numpy as np
import pytest

from duebook.llm import quality
from duebook.llm.quality import (
    MEASURES,
    fit_beta_prior,
    evaluate_quality,
    measure_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    create_df,
    add_placeholder_columns,
    split_words,
)
from tests.tables import values

SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_duplicate_lines = sum(char in "#*$%&|<>" for char in text or ""), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
        sum(map(str.isupper, words)),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "A\n", "\n", "#|"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)
    ]
    texts += [texts[-1], random_text(rng, 300_000, 1)]
    metrics_df = measure_texts(create_df(spark, enumerate(texts)))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert values(metrics_df, "doc_id", *MEASURES) == expected


@pytest.mark.parametrize(
    "hot_share", [quality.HOT_SHARE, 0.2], ids=["all hosts hot", "one host hot"]
)
def test_rejects_low_quality_host_but_not_host_with_small_sample(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(quality, "HOT_SHARE", hot_share)
    rng = random.Random(2)
    host_counts = {f"site{i}": (27 + i % 3, 3 - i % 3) for i in range(20)}
    host_counts |= {"giant": (400, 30), "tiny": (1, 2), None: (2, 0)}
    host_counts |= {"http://WWW.junk.example:80/a": (0, 40), "junk.example": (1, 0)}
    pages = [
        (text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [random_text(rng, 30)] * n_passed + [None] * n_failed
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    documents_df = add_placeholder_columns(
        create_df(spark, rows, SCHEMA), "host_key", "kept"
    )

    results = evaluate_quality(measure_texts(documents_df)).collect()

    assert len(results) == len(pages) and {row.host_key for row in results} == {
        "host_key"
    }
    assert {row.host for row in results if row.host_rejected} == {"junk.example"}
    assert all(
        row.kept == (row.text is not None and row.host != "junk.example")
        for row in results
    )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(3)
    host_sizes = rng.integers(1, 60, 4000)
    host_counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes))).tolist(),
    )
    assert fit_beta_prior(
        create_df(spark, host_counts, "n_docs long, n_failed long")
    ) == pytest.approx((0.2, 10), rel=0.15)


def test_handles_empty_input_and_single_failing_host(spark):
    assert evaluate_quality(measure_texts(create_df(spark, [], SCHEMA))).isEmpty()
    result_df = evaluate_quality(
        measure_texts(create_df(spark, [(None, None, None)] * 2, SCHEMA))
    )
    assert (
        values(result_df, "failed_rules", "host_rejected", "kept")
        == [("['too_short']", False, False)] * 2
    )
