import random

import pytest

from duebook.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    replace_random_words,
    random_text,
    create_df,
    add_placeholder_columns,
    split_words,
)
from tests.tables import values


def reference_line_dedup(texts: list[str | None], threshold: float) -> list[str | None]:
    seen = []

    def should_keep(line: str) -> bool:
        words = set(split_words(line.lower()))
        is_new = not words or all(
            len(words & seen_words) / len(words | seen_words) < threshold
            for seen_words in seen
        )
        seen.append(words)
        return is_new

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.8, 2048), (0.8, 4), (0.5, 16)]
)
def test_line_dedup_matches_all_pairs_reference(
    spark, monkeypatch, threshold, block_size
):
    monkeypatch.setattr("duebook.llm.set_join.ENTRIES_PER_TASK", 5000)
    rng = random.Random(1)
    templates = [
        random_text(rng, n_words, n_syllables)
        for n_words in (4, 5, 9, 20, 60, 500)
        for n_syllables in (1, 2, 4)
    ]

    def make_line() -> str:
        template = rng.choice(templates)
        return replace_random_words(
            rng, template, rng.randint(0, 1 + len(template) // 40)
        ) + rng.choice(["", "", " extra", "\r"])

    texts = (
        ["\n".join(make_line() for _ in range(rng.randint(1, 8))) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    deduped_df = remove_repeated_lines(
        create_df(spark, reversed(list(enumerate(texts, start=-50)))),
        threshold,
        block_size,
    )
    assert collect_column(deduped_df, "text") == reference_line_dedup(texts, threshold)


def test_handles_ties_duplicate_rows_null_ids_and_long_text(spark):
    long_text = "\n".join(f"line{i}" for i in range(30_000))
    rows = [
        (None, "a b c d\nlast"),
        *[(1, "a b c d\n\nD C B A e")] * 2,
        (2, f"{long_text}\n{long_text}"),
        (3, None),
    ]
    deduped_df = remove_repeated_lines(
        add_placeholder_columns(
            create_df(spark, rows), "document", "kept_lines", "n_lines"
        )
    )
    assert values(
        deduped_df, "doc_id", "text", "n_lines", "n_removed_lines", "document"
    ) == [
        (None, "last", 2, 1, "document"),
        *[(1, "a b c d\n", 2, 1, "document")] * 2,
        (2, long_text, 60_000, 30_000, "document"),
        (3, None, 0, 0, "document"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_df(spark, [])).isEmpty()
