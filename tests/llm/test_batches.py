import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    with_batch_columns,
    split_batches,
    sanitized_text,
)
from duebook.llm.words import Words, hash_words
from tests.llm.corpus import create_df, add_placeholder_columns, split_words

TEXTS = st.lists(st.text("abAéÉ\0 \t\n\xa0", max_size=40), min_size=1, max_size=6)


def test_split_batches_respects_size_limits_and_preserves_rows():
    texts = ["x" * 300_000] * 9 + ["y" * 2 * SLICE_BYTES] + [""] * 3 * SLICE_ROWS
    batches = list(split_batches([pa.array(texts)]))
    assert pa.concat_arrays(batches).to_pylist() == texts
    assert all(
        len(batch) == 1 or batch.nbytes <= SLICE_BYTES and len(batch) <= SLICE_ROWS
        for batch in batches
    )


@given(TEXTS)
def test_words_and_hashes_match_regex_reference(texts):
    batch = pa.array(["skipped", *texts])[1:]
    expected = [word for text in texts for word in split_words(text)]
    words = Words.of(batch)
    hashes, lengths = hash_words(batch)

    assert words.distinct.take(words.ids).to_pylist() == expected
    assert (
        words.lengths.tolist()
        == lengths.tolist()
        == [len(split_words(text)) for text in texts]
    )
    lowercase_words = [word.lower() for word in expected]
    assert (
        len(set(zip(lowercase_words, hashes, strict=True)))
        == len(set(lowercase_words))
        == len(set(hashes))
    )


def test_with_batch_columns_overwrites_same_name_column_and_preserves_others(spark):
    df = add_placeholder_columns(
        create_df(spark, [(1, "")]), "computed", "Length", "a.b"
    )
    df = df.withColumn("text", F.unhex(F.lit("61ff")).cast("string"))
    result_df = with_batch_columns(
        df,
        lambda text: {"length": pc.utf8_length(text)},
        "length int",
        text=sanitized_text(),
    )
    assert result_df.drop("text").first().asDict() == {
        "doc_id": 1,
        "computed": "computed",
        "length": 2,
        "a.b": "a.b",
    }
