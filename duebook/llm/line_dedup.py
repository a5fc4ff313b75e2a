"""Remove exact and near-duplicate lines across the corpus, such as menus, notices and copied passages."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    with_batch_columns,
    materialize,
    sanitized_text,
    unique_column_name,
)
from duebook.llm.set_join import find_unmatched_lines
from duebook.llm.words import as_strings


def remove_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, block_size: int = 2048
) -> DataFrame:
    """Remove lines that duplicate an earlier line from each `text`, and add `n_lines` and `n_removed_lines`.

    Two lines are duplicates if the Jaccard similarity of their lowercased word sets is at least `threshold`.
    Lines are ordered by `doc_id` (nulls last), then by position in the text. A removed line can still cause
    later lines to be removed. Blank lines are kept but not counted, and a null text stays null.
    Rows with the same `doc_id` and text are treated as one document and get the same result. Rows that share
    only `doc_id` are separate documents, ordered by text hash.
    """
    texts_df = documents.select(
        _document_sort_key().alias("key"), sanitized_text().alias("text")
    )
    key_col = unique_column_name(documents, "document")
    kept_lines_col = unique_column_name(documents, "kept_lines")
    unique_lines = find_unmatched_lines(texts_df, threshold, block_size).groupBy(
        F.col("key").alias(key_col)
    )
    unique_lines = materialize(
        unique_lines.agg(F.collect_list("number").alias(kept_lines_col))
    )
    joined_df = documents.withColumn(key_col, _document_sort_key()).join(
        unique_lines, key_col, "left"
    )
    text = F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
    schema = "text string, n_lines long, n_removed_lines long"
    return with_batch_columns(
        joined_df, _filter_lines, schema, text=text, kept=F.col(kept_lines_col)
    ).drop(key_col, kept_lines_col)


def _document_sort_key() -> Column:
    """Build a binary key that sorts in document order. Flipping the sign bit puts negative IDs first."""
    unsigned_id = F.zeroifnull(F.col("doc_id").cast("long")).bitwiseXOR(-(2**63))
    parts = [
        (F.col("doc_id").isNull().cast("int"), 2),
        (unsigned_id, 16),
        (F.xxhash64("text"), 16),
    ]
    return F.unhex(
        F.concat(*[F.lpad(F.hex(part), digits, "0") for part, digits in parts])
    )


def _filter_lines(text: pa.Array, kept: pa.Array) -> dict:
    filtered_texts = []
    line_counts = []
    removed_counts = []
    for doc_text, line_numbers in zip(as_strings(text), kept.to_pylist()):
        lines, kept_line_numbers = (doc_text or b"").split(b"\n"), set(
            line_numbers or ()
        )
        kept_lines = [
            line
            for line_number, line in enumerate(lines)
            if line_number in kept_line_numbers or not line.strip()
        ]
        filtered_texts.append(doc_text and b"\n".join(kept_lines))
        removed_counts.append(len(lines) - len(kept_lines))
        line_counts.append(len(kept_line_numbers) + removed_counts[-1])
    return {
        "text": filtered_texts,
        "n_lines": line_counts,
        "n_removed_lines": removed_counts,
    }
