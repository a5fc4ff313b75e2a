"""Score documents with a neural language model trained on the full corpus.

Texts are tokenized into ASCII-lowercased words followed by an end token. The network's vocabulary holds the most
frequent words and one `RARE` symbol for all others. That symbol's probability is distributed using add-one smoothed
counts, which cover every corpus word and stay in a DataFrame keyed by 64-bit hash. Scores are therefore probabilities
over all training tokens plus one unknown token, like those of the add-one unigram baseline reported alongside them.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import to_list_array, lengths_to_offsets
from duebook.llm.batches import (
    with_batch_columns,
    ship_library,
    split_batches,
    materialize,
    sanitized_text,
)
from duebook.llm.log_bilinear import END_SYMBOL, LogBilinear, Trainer
from duebook.llm.words import as_strings, hash_words

RARE, FIRST_WORD = END_SYMBOL + 1, END_SYMBOL + 2

# Broadcast the counts of this many frequent words. All other counts are looked up with a join.
BROADCAST_WORDS = 1 << 18

# Number of batch slices a task pre-aggregates before emitting partial word counts.
SLICES_PER_COUNT = 16

# Maximum number of network replicas averaged by one task.
FAN_IN = 8


@dataclass(frozen=True)
class FrequentWords:
    """Hashes and counts of a bounded number of the most frequent corpus words, in descending order of count."""

    words: pd.Index
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the corpus counts needed for scoring."""

    network: LogBilinear
    network_words: int
    frequent: Broadcast[FrequentWords]
    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    rare_mass: int


def train_language_model(
    documents: DataFrame,
    network_words: int = 128 * 128 - FIRST_WORD,
    dimensions: int = 32,
    context_size: int = 3,
    shard_tokens: int = 1 << 22,
    waves: int = 3,
) -> LanguageModel:
    """Count all tokens in the documents and train the network for one epoch.

    Documents are hash-partitioned into shards of about `shard_tokens` and processed in up to `waves` rounds. The first
    round trains on one shard. Each later round trains many shards in parallel from the same weights and averages the
    results. The model is independent of input partitioning. Duplicate rows are counted each time, and with an empty
    corpus every token is unknown.
    """
    texts_df = documents.select(
        F.xxhash64("doc_id", sanitized_text()).alias("key"),
        sanitized_text().alias("text"),
    )
    counts_df = materialize(_count_words(texts_df))
    num_texts = texts_df.count()
    num_words, distinct_words = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    num_tokens = num_words + num_texts
    distinct_tokens = distinct_words + (num_texts > 0)

    frequent_words = _select_frequent_words(
        counts_df, max(BROADCAST_WORDS, network_words)
    )
    smoothed_counts = frequent_words.counts[:network_words] + 1
    rare_mass = num_words + distinct_words + 1 - int(smoothed_counts.sum())
    network = LogBilinear(
        np.concatenate([[num_texts + 1, rare_mass], smoothed_counts]),
        dimensions,
        context_size,
    )
    frequent_words_bc = documents.sparkSession.sparkContext.broadcast(frequent_words)
    model = LanguageModel(
        network,
        network_words,
        frequent_words_bc,
        counts_df,
        num_texts,
        num_tokens,
        distinct_tokens,
        rare_mass,
    )

    num_shards = math.ceil(num_tokens / shard_tokens)
    sharded_df = materialize(
        _encode_texts(texts_df, frequent_words_bc, network_words)
    ).withColumn("shard", F.pmod("key", num_shards).cast("int"))
    round_ends = (
        np.linspace(num_shards, min(num_shards, 1), waves).round().astype(int).tolist()
    )
    for start, end in pairwise(sorted({0, *round_ends})):
        round_df = sharded_df.where(F.col("shard").between(start, end - 1))
        network.weights = _average_weights(
            _train_replicas(round_df, end - start, network),
            end - start,
            network.weights,
        )
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each document.

    Both scores are log10 probabilities of the full text: `base_score` from the add-one unigram model, `score` from
    the network. `perplexity` is the network's per-token perplexity. A null or empty text has only the end token.
    """
    network_bc = documents.sparkSession.sparkContext.broadcast(model.network)
    frequent_words_bc = model.frequent
    network_words = model.network_words
    num_texts = model.texts
    log_rare_mass = math.log10(model.rare_mass)

    def score_batch(text: pa.Array) -> dict:
        word_hashes, ranks, lengths = _tokenize(text, frequent_words_bc.value)
        network_log_probs = network_bc.value.log_probabilities(
            _ranks_to_symbols(ranks, network_words), lengths
        ) / math.log(10)
        # Words missing from the broadcast table get a count of 0 here. The join below adds their actual counts.
        log_counts = np.log10(
            np.concatenate([[num_texts, 0], frequent_words_bc.value.counts]) + 1
        )[ranks]
        rare_log_probs = (log_counts - log_rare_mass) * (
            _ranks_to_symbols(ranks, network_words) == RARE
        )
        starts = lengths_to_offsets(lengths)[:-1]
        needs_lookup = ranks == RARE
        return {
            "n_tokens": lengths,
            "log_mass": np.add.reduceat(log_counts, starts),
            "score": np.add.reduceat(network_log_probs + rare_log_probs, starts),
            "unlisted": to_list_array(
                word_hashes[needs_lookup], np.add.reduceat(needs_lookup, starts)
            ),
        }

    schema = "n_tokens long, log_mass double, score double, unlisted array<long>"
    partial_scores_df = with_batch_columns(
        documents.select("doc_id", "text"), score_batch, schema, text=sanitized_text()
    ).drop("text")
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    matched_df = partial_scores_df.select(
        "row", F.explode("unlisted").alias("word")
    ).join(model.counts, "word")
    adjustments_df = matched_df.groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("more")
    )
    num_tokens = F.col("n_tokens")
    score = F.col("score") + F.col("more")
    base_score = (
        F.col("log_mass")
        + F.col("more")
        - num_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
    )
    joined_df = (
        partial_scores_df.withColumn("unlisted", F.size("unlisted"))
        .join(adjustments_df, "row", "left")
        .fillna(0, ["found", "more"])
    )
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (num_tokens - F.col("unlisted") + F.col("found") - int(num_texts == 0)).alias(
            "n_known"
        ),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / num_tokens).alias("perplexity"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each distinct `word` hash."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_hashes = (
            hash_words(batch["text"], pc.ascii_lower)[0].view(np.int64)
            for batch in split_batches(batches)
        )
        while word_hashes := list(islice(slice_hashes, SLICES_PER_COUNT)):
            yield pa.record_batch(
                list(np.unique(np.concatenate(word_hashes), return_counts=True)),
                ["word", "count"],
            )

    ship_library(texts.sparkSession)
    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _select_frequent_words(counts: DataFrame, limit: int) -> FrequentWords:
    """Return the words above the lowest count threshold that keeps at most `limit` words.

    The threshold comes from a histogram, which avoids sorting or collecting the full vocabulary.
    """
    histogram_df = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(limit + 1)
    )
    count_values, bin_sizes = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    threshold = int(count_values[np.cumsum(bin_sizes) > limit].max(initial=0))
    top_words = (
        counts.where(F.col("count") > threshold)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return FrequentWords(
        pd.Index(top_words["word"].to_numpy()), top_words["count"].to_numpy()
    )


def _tokenize(
    texts: pa.Array, frequent_words: FrequentWords
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, ranks (`END_SYMBOL` for end tokens, `RARE` for infrequent words) and tokens per text."""
    hashes, lengths = hash_words(texts, pc.ascii_lower)
    word_hashes = hashes.view(np.int64)
    ends = np.cumsum(lengths)
    return (
        np.insert(word_hashes, ends, 0),
        np.insert(
            frequent_words.words.get_indexer(word_hashes) + FIRST_WORD, ends, END_SYMBOL
        ),
        lengths + 1,
    )


def _ranks_to_symbols(ranks: np.ndarray, network_words: int) -> np.ndarray:
    return np.where(ranks < FIRST_WORD + network_words, ranks, RARE)


def _encode_texts(
    texts: DataFrame, frequent_words_bc: Broadcast[FrequentWords], network_words: int
) -> DataFrame:
    """Replace `text` with a binary `symbols` column of packed int32 symbol IDs."""

    def encode_batch(text: pa.Array) -> dict:
        _, ranks, lengths = _tokenize(text, frequent_words_bc.value)
        sequences = np.split(
            _ranks_to_symbols(ranks, network_words).astype(np.int32),
            np.cumsum(lengths)[:-1],
        )
        return {"symbols": [sequence.tobytes() for sequence in sequences]}

    return with_batch_columns(
        texts, encode_batch, "symbols binary", text=F.col("text")
    ).drop("text")


def _train_replicas(
    texts: DataFrame, num_shards: int, network: LogBilinear
) -> DataFrame:
    """Train one replica per shard for a single pass and return their weights. Shard IDs must be consecutive."""
    network_bc = texts.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, num_tokens = None, 0
        for batch in split_batches(batches):
            shard_id = batch["shard"][0].as_py()
            trainer = trainer or Trainer(copy.deepcopy(network_bc.value), seed=shard_id)
            sequences = [
                np.frombuffer(packed, np.int32)
                for packed in as_strings(batch["symbols"])
            ]
            lengths = np.array([len(sequence) for sequence in sequences])
            trainer.learn(np.concatenate(sequences), lengths)
            num_tokens += lengths.sum()
        if trainer:
            weights = trainer.model.weights.tobytes()
            yield pa.record_batch(
                {
                    "copy": [shard_id % num_shards],
                    "tokens": [num_tokens],
                    "weights": [weights],
                }
            )

    sorted_df = texts.repartitionById(num_shards, "shard").sortWithinPartitions("key")
    return sorted_df.mapInArrow(
        train_partition, "copy long, tokens long, weights binary"
    )


def _average_weights(
    replicas: DataFrame, count: int, previous_weights: np.ndarray
) -> np.ndarray:
    """Average the replicas' weights with a tree aggregation, weighting each replica by its token count."""

    def average_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by("copy").to_pylist()
        num_tokens = sum(row["tokens"] for row in rows)
        mean = sum(
            np.frombuffer(row["weights"], np.float32) * (row["tokens"] / num_tokens)
            for row in rows
        )
        return pa.table(
            {
                "copy": [rows[0]["parent"]],
                "tokens": [num_tokens],
                "weights": [mean.tobytes()],
            }
        )

    while count > 1:
        grouped = replicas.withColumn(
            "parent", F.floor(F.col("copy") / FAN_IN)
        ).groupBy("parent")
        replicas = grouped.applyInArrow(average_group, replicas.schema)
        count = math.ceil(count / FAN_IN)
    averaged_rows = replicas.collect()
    return (
        np.frombuffer(averaged_rows[0].weights, np.float32).reshape(
            previous_weights.shape
        )
        if averaged_rows
        else previous_weights
    )
