"""From raw documents to token ids that are ready for training.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <corpus dir> <target dir>

The corpus directory must contain `documents.parquet` and `benchmark.parquet`. Each stage processes the full output
of the previous one and is checkpointed to the shared directory, so an executor failure recomputes at most part of
one stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.decontamination import find_contamination
from duebook.llm.line_dedup import remove_repeated_lines
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.quality import evaluate_quality, measure_texts
from duebook.llm.queries import read_table
from duebook.llm.segmentation import sample_pieces
from duebook.llm.words import WORD_CHARACTER
from duebook.session import build_session
from duebook.sources.scratch import materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return _filter_and_unpack(
        evaluate_quality(measure_texts(_pack_rows(docs, "doc_id", "text", "source"))),
        F.col("kept"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines (keeping the first occurrence), update `n_chars` and drop documents that lose every word."""
    packed_df = _pack_rows(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_lines(packed_df)
    is_changed = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("row.n_chars"))
        )
    return _filter_and_unpack(
        deduped_df.withColumn("row", row),
        ~is_changed | F.col("text").rlike(WORD_CHARACTER),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark table in `sf_dir`."""
    flagged_df = find_contamination(
        _pack_rows(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unpack(flagged_df, ~F.col("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding sampled `piece_ids`, their count `n_pieces` and a `lossless` round-trip flag."""
    output_columns = {
        "piece_ids": F.col("piece_ids"),
        "n_pieces": F.size("piece_ids").cast("long"),
        "lossless": F.col("lossless"),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return (
        sample_pieces(_pack_rows(docs, "doc_id", "text"), verify=True)
        .withColumn("row", row)
        .select("row.*")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    The quality stage drops null and empty texts, and the near-dedup stage drops duplicate rows. Extra columns
    pass through all stages regardless of their names. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs and pack all columns into a `row` struct, so its outputs can't overwrite them."""
    return docs.select(*input_columns, F.struct("*").alias("row"))


def _filter_and_unpack(packed_df: DataFrame, condition: Column) -> DataFrame:
    return packed_df.filter(condition).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.target
    )
