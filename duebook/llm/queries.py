"""Queries that run each corpus operator with its default parameters on the tables in a folder.

The folder contains `documents` (doc_id, text, source, ...), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import (
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    quality,
    segmentation,
    token_counts,
    toxicity,
    warc,
)
from duebook.llm.batches import sanitized_text
from duebook.sources.scratch import materialized, new_scratch_path

CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds; `held_out` flags the remaining fold."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a segmentation of each document and check whether it decodes to the original text."""
    sampled = segmentation.sample_pieces(
        read_table(spark, folder, "documents"), verify=True
    )
    return sampled.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit in the context window."""
    return token_counts.count_prefix_tokens(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )


def benchmark_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched items and minimum edit distance."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.array_min("matches.distance").alias("distance"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a toxicity model trained on two thirds of the labels; `held_out` flags the rest."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = toxicity.train_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host statistics and `kept` flag."""
    measured = quality.measure_texts(read_table(spark, folder, "documents"))
    evaluated = quality.evaluate_quality(
        materialized(measured.select("doc_id", "source", *quality.MEASURES))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(quality.base_rules()))).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to a new session scratch directory and return the records read back from it."""
    output_path = new_scratch_path(spark)
    warc.write_warc(read_table(spark, folder, "pages"), output_path)
    records = warc.read_warc(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and the number of lines removed."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")
