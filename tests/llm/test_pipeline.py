import random

import corpus_pipeline
from duebook.llm.segmentation import decode_pieces
from tests.llm.corpus import random_text, create_df, add_placeholder_columns
from tests.tables import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["kept", "row", "matches", "n_lines"]


def write_corpus(
    spark, corpus_dir, texts: list[str | None], benchmark_text: str
) -> str:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    add_placeholder_columns(
        create_df(spark, rows + rows[:1], DOCUMENT_SCHEMA), *CONFLICTING_COLUMNS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_filter_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    first_text, second_text, boilerplate, benchmark_text = (
        random_text(rng, n_words) for n_words in (200, 100, 12, 30)
    )
    words = first_text.split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, len(words), 20)
    )
    rejected_texts = [
        None,
        "spam " * 50,
        first_text,
        rewrapped,
        f"{random_text(rng, 80)} {benchmark_text}",
    ]
    texts = [
        f"{boilerplate}\n{first_text}",
        f"{second_text}\n{boilerplate}",
        *rejected_texts,
    ]

    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, benchmark_text)
    )

    assert encoded_df.columns[:-3] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert encoded_df.filter("NOT lossless OR n_pieces != size(piece_ids)").isEmpty()
    assert values(
        decode_pieces(encoded_df), "doc_id", "decoded", "n_chars", *CONFLICTING_COLUMNS
    ) == [
        (0, texts[0], len(texts[0]), *CONFLICTING_COLUMNS),
        (1, second_text, len(second_text), *CONFLICTING_COLUMNS),
    ]


def test_corpus_without_valid_documents_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [None, ""], "unused")
    ).isEmpty()
