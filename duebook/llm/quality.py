"""Document quality filtering based on text heuristics and per-host failure rates.

Rules catch obviously low-quality text. Hosts with high failure rates also serve low-quality text that the rules
miss, so all their documents are rejected. To reduce sampling noise for small hosts, each failure rate is shrunk
towards the mean across hosts, using a beta prior fitted to all hosts (empirical Bayes).
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)
from duebook.llm.batches import with_batch_columns, sanitized_text, unique_column_name
from duebook.llm.words import WORD_CHARACTER, Words
from duebook.sources.scratch import materialized

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)

# Minimum and maximum prior strength, as a pseudo-count of documents, regardless of the variance between hosts.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)

# A host with at least this fraction of all documents is a hot key. There can be at most 4,096 such hosts.
HOT_SHARE = 1 / 4096


def base_rules() -> dict[str, Column]:
    """Return the rejection conditions on document metrics that apply to every corpus."""
    return {
        "too_short": F.col("n_words") < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    }


def prose_rules() -> dict[str, Column]:
    """Return the base rules plus rules for menus, leftover markup, excessive uppercase and duplicate lines."""
    return base_rules() | {
        "symbols": 100 * F.col("n_symbols") > 25 * F.col("n_words"),
        "shouting": 100 * F.col("n_upper_words") > 60 * F.col("n_words"),
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    }


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules; all are 0 for a null or empty text.

    - `n_words`: words, and `word_chars`: total characters in those words
    - `n_symbols`: characters among `#*$%&|<>`
    - `n_lines`: lines containing a word, and `n_dup_lines`: those that duplicate an earlier line
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text
    - `n_upper_words`: words whose letters are all uppercase
    """
    return with_batch_columns(
        documents,
        _compute_measures,
        ", ".join(f"{name} long" for name in MEASURES),
        text=sanitized_text(),
    )


def evaluate_hosts(documents: DataFrame, min_pass_ratio: float = 0.5) -> DataFrame:
    """Aggregate `failed_rules` by `host` into document counts, a smoothed failure rate and a rejection flag.

    A host is rejected if its smoothed pass rate is below `min_pass_ratio` times the mean pass rate across
    hosts. The only host of a single-host corpus is therefore never rejected.
    """
    failed_count = F.count_if(F.size("failed_rules") > 0)
    hosts = materialized(
        documents.groupBy("host").agg(
            F.count("*").alias("n_docs"), failed_count.alias("n_failed")
        )
    )
    mean, strength = fit_beta_prior(hosts)
    smoothed_rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": 1 - smoothed_rate < min_pass_ratio * (1 - mean),
        }
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return its mean and strength (alpha + beta).

    Hosts are weighted equally, so a very large host doesn't dominate the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    # Estimate the intraclass correlation by removing the variance explained by sampling noise.
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def evaluate_quality(
    measured: DataFrame,
    host_column: str = "source",
    rules: Mapping[str, Column] | None = None,
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Add `failed_rules`, `host`, `host_failure_rate`, `host_rejected` and `kept` to the output of `measure_texts`.

    A document is kept if it passes every rule and its host isn't rejected. `host_column` holds URLs or plain
    hostnames; case, port and "www." are ignored, and null maps to the host "". Duplicate rows are all counted.
    The input is scanned twice: once to evaluate the hosts and once to join the results back to the documents.
    """
    failures = [
        F.when(condition, name) for name, condition in (rules or prose_rules()).items()
    ]
    checked = measured.withColumns(
        {
            "failed_rules": F.array_compact(F.array(*failures)),
            "host": _extract_host(host_column),
        }
    )
    evaluated = _join_host_verdicts(checked, evaluate_hosts(checked, min_pass_ratio))
    return evaluated.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def _extract_host(column: str) -> Column:
    source = F.lower(F.trim(sanitized_text(column)))
    return F.regexp_replace(
        F.coalesce(F.try_parse_url(source, F.lit("HOST")), source), r"^www\.", ""
    )


def _join_host_verdicts(documents: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join host results, avoiding skew: broadcast hot hosts, then salt their keys in the join for the other hosts."""
    key, hot_column, cold_column = (
        unique_column_name(documents, name)
        for name in ("host_key", "hot_verdict", "cold_verdict")
    )
    columns = ("host_failure_rate", "host_rejected")
    is_hot = F.col("n_docs") >= HOT_SHARE * (hosts.agg(F.sum("n_docs")).first()[0] or 0)

    def select_verdicts(condition: Column, name: str) -> DataFrame:
        return hosts.where(condition).select(
            F.md5("host").alias(key), F.struct(*columns).alias(name)
        )

    joined = documents.join(
        F.broadcast(select_verdicts(is_hot, hot_column)),
        F.md5("host") == F.col(key),
        "left",
    ).drop(key)
    salted_key = F.when(F.col(hot_column).isNull(), F.md5("host")).otherwise(
        F.xxhash64("doc_id", *MEASURES).cast("string")
    )
    joined = joined.join(
        select_verdicts(~is_hot, cold_column), salted_key == F.col(key), "left"
    )
    return joined.withColumns(
        {name: F.coalesce(hot_column, cold_column)[name] for name in columns}
    ).drop(key, hot_column, cold_column)


def _compute_measures(text: pa.Array) -> dict:
    words = Words.of(text)
    offsets = lengths_to_offsets(words.lengths)

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(per_word)[offsets])

    lines = pc.split_pattern(text, "\n")
    has_word = pc.match_substring_regex(lines.values, WORD_CHARACTER).to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_ids = lines.values.dictionary_encode().indices.to_numpy()[has_word]
    is_duplicate = pd.Index(text_indices << 32 | line_ids).duplicated()
    return {
        "n_words": words.lengths,
        "word_chars": sum_per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.ids]
        ),
        "n_symbols": pc.count_substring_regex(text, SYMBOL_PATTERN),
        "n_dup_lines": np.bincount(text_indices[is_duplicate], minlength=len(text)),
        "n_repeat_words": sum_per_text(_repeated_window_mask(words)),
        "n_lines": np.bincount(text_indices, minlength=len(text)),
        "n_upper_words": sum_per_text(
            pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)[words.ids]
        ),
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts = concat_ranges(
        lengths_to_offsets(words.lengths)[:-1],
        np.maximum(words.lengths - REPEAT_WINDOW + 1, 0),
    )
    # Hash each word with its text's index so that windows from different texts never match.
    window_hashes = rolling_hashes(
        mix64(parent_indices(words.lengths) << 32 | words.ids), REPEAT_WINDOW
    )[starts]
    repeated_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
