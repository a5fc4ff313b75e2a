"""All benchmark items in these tests are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.decontamination import PassageIndex, find_contamination
from duebook.llm.edit_distance import substring_edit_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    random_text,
    create_df,
    add_placeholder_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "é" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_index_finds_all_matches_up_to_max_edit_distance(error_rate):
    rng = random.Random(1)
    items = ["".join(rng.choices("abcé", k=length)) for length in (20, 64, 65, 140)]
    index = PassageIndex(
        [(item_id, item, True) for item_id, item in enumerate(items)], error_rate
    )
    for item_id, item in enumerate(items):
        max_edits = int(error_rate * len(item))
        padding = [
            "".join(rng.choices("abc", k=rng.choice([0, 15]))) for _ in range(41)
        ]
        variants = [
            add_typos(rng, item, rng.randint(0, 2 * max_edits + 1)) for _ in padding
        ]
        texts = list(map("".join, zip(padding, variants, padding[1:])))
        distances = dict(
            enumerate(reference_edit_distance(item, text) for text in texts)
        )
        actual = {
            text_idx: matches[item_id][1]
            for text_idx, matches in index.quotations(texts).items()
            if item_id in matches
        }
        assert (
            actual
            == {
                text_idx: distance
                for text_idx, distance in distances.items()
                if distance <= max_edits
            }
            != {}
        )


@pytest.mark.parametrize(
    "block_chars", [1 << 20, 200], ids=["one block", "several blocks"]
)
def test_detects_contamination_despite_case_punctuation_typos_and_missing_lines(
    spark, block_chars
):
    rng = random.Random(2)
    question = "Which river runs past the old mill of Vela?"
    first_line = random_text(rng, 30)
    second_line = random_text(rng, 30)
    items = [
        (1, question),
        (1, question),
        (2, f"{first_line}\n{second_line}"),
        (3, "one"),
        (4, None),
        (None, "?" * 50),
    ]
    texts = [
        "WHICH river -- runs past the old\nmill of vela",
        f"{random_text(rng, 250_000)} Which rivr runs past the olde mill of Vela?",
        f"{question} {first_line} {second_line}",
        f"before {second_line} after",
        question[:25],
        question[25:],
        *EDGE_CASE_TEXTS,
    ]
    documents_df = add_placeholder_columns(
        create_df(spark, enumerate(texts)), "matches"
    )

    result_df = find_contamination(
        documents_df, create_df(spark, items, ITEM_SCHEMA), block_chars=block_chars
    )

    expected = [
        [(1, 0, True)],
        [(1, 2, True)],
        [(1, 0, True), (2, 0, True)],
        [(2, 0, False)],
    ]
    assert collect_column(result_df, "matches") == expected + [[]] * (
        len(texts) - len(expected)
    )


def test_detects_item_with_missing_middle_lines(spark):
    lines = [
        "A farmer has seventeen sheep and",
        random_text(random.Random(3), 40),
        "how many of them are left then?",
    ]
    documents_df = create_df(spark, [(1, f"{lines[0]}\n{lines[2]}")])
    items_df = create_df(spark, [(7, "\n".join(lines))], ITEM_SCHEMA)
    assert collect_column(find_contamination(documents_df, items_df), "matches") == [
        [(7, 0, False)]
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert collect_column(
        find_contamination(
            create_df(spark, [(1, "text")]), create_df(spark, [], ITEM_SCHEMA)
        ),
        "contaminated",
    ) == [False]
    assert find_contamination(
        create_df(spark, []), create_df(spark, [(1, "short")], ITEM_SCHEMA)
    ).isEmpty()
