"""Toxicity scoring with a string-kernel support vector machine (SVM).

A sentence takes the margin of its most toxic word, and a text is scored from its top-k word margins, so insults are
detected regardless of text length. Training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002).
All sentences of a clean text are labelled clean. In a toxic text, sentences containing character n-grams typical of
toxic texts are labelled toxic. The SVM is fitted to the highest-scoring word of each of those sentences, and each
subsequent pass adds the highest-scoring clean sentences (hard negative mining).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from duebook.llm.batches import with_batch_columns, flat_map_batches, sanitized_text
from duebook.llm.string_kernel import (
    BOUNDARY,
    ASCII_ALPHANUMERICS,
    WIDTH,
    KernelMachine,
    kernel_matrix,
    rows_from_arrow,
    rows_to_arrow,
    encode_words,
)
from duebook.sources.scratch import materialized

SENTENCE_END_PATTERN = r"[.!?]\s+|\n"

# Limits for each training pass: top-scoring sentences per text, and words per label.
SENTENCES_PER_TEXT = 8
WORDS_PER_PASS = 3000
NUM_MISSPELLINGS = 8

# Cues are character n-grams of these lengths, including word boundary markers.
CUE_LENGTHS = (4, 6, 8)
MAX_CUES = 1 << 16

# Number of highest word margins used to score a text.
TOP_K_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and the logistic calibration (slopes, then intercept) that maps a text's top margins to a score."""

    machine: KernelMachine
    calibration: list[float]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_landmarks: int = 512,
    cost: float = 10.0,
    n_passes: int = 3,
) -> ToxicityModel:
    """Train a model on texts (sentences or whole documents) marked 1 or 0 in `labels` (`doc_id`, `toxic`).

    At most `max_rows` labelled ids are used, sampled by hash. Null labels and ids are ignored, and an id
    with conflicting labels is treated as toxic. Texts are deduplicated. If either class has no examples,
    the model predicts a constant score.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled = documents.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = materialized(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    n_toxic, n_examples = examples.agg(F.count_if("toxic"), F.count("*")).first()
    prior_log_odds = math.log((n_toxic + 1) / (n_examples - n_toxic + 1))
    empty_svm = KernelMachine(np.empty((0, WIDTH), np.uint8), np.empty(0), 0.0)
    constant_model = ToxicityModel(empty_svm, [0] * TOP_K_WORDS + [prior_log_odds])
    if n_toxic in (0, n_examples):
        return constant_model

    cues = _Cues(examples, n_toxic / n_examples)
    sentences = _find_most_toxic_sentences(examples, cues.evidence)
    candidates = sentences[sentences.toxic & (sentences.margin > 0)]
    if candidates.empty:
        return constant_model
    # Accept a weak cue only if it is the strongest evidence in some toxic text; otherwise treat it as incidental.
    top_margins = candidates.margin[candidates.place == 0]
    is_required = candidates.margin.isin(top_margins) & (
        candidates.margin >= cues.significant
    )
    accepted_words = candidates.word[
        is_required | (candidates.margin >= top_margins.median() / 2)
    ]
    toxic_counts = accepted_words.value_counts().head(WORDS_PER_PASS)
    clean_counts = pd.Series()
    for passes_left in reversed(range(n_passes)):
        hard_negatives = (
            sentences.word[~sentences.toxic]
            .value_counts(sort=False)
            .head(WORDS_PER_PASS)
        )
        clean_counts = (
            clean_counts.combine_first(hard_negatives)
            if len(clean_counts)
            else hard_negatives
        )
        svm = _fit_kernel_machine(toxic_counts, clean_counts, n_landmarks, cost)
        if passes_left:
            sentences = _find_most_toxic_sentences(examples, svm.margins)
    scored_rows = _with_margins(examples, svm).select("margins", "toxic").collect()
    margins, is_toxic = map(np.array, zip(*sorted(scored_rows)))
    return ToxicityModel(
        svm, _fit_platt_scaling(*_augment_with_single_insults(margins, is_toxic))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the top-k word `margins`. The score depends only on the row's full text.

    For null, empty or short texts, missing words get the margin of a word with zero similarity to every landmark.
    """
    *slopes, intercept = model.calibration
    logit = (
        sum(slope * F.col("margins")[rank] for rank, slope in enumerate(slopes))
        + intercept
    )
    return _with_margins(documents, model.machine).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )


def _with_margins(documents: DataFrame, svm: KernelMachine) -> DataFrame:
    svm_bc = documents.sparkSession.sparkContext.broadcast(replace(svm))

    def compute_top_margins(text: pa.Array) -> dict:
        words, word_ids, lengths = encode_words(text)
        margins = svm_bc.value.margins(words)[word_ids]
        top_margins = np.full((len(text), TOP_K_WORDS), svm_bc.value.bias)
        for row, text_margins in zip(
            top_margins, np.split(margins, np.cumsum(lengths))
        ):
            row[: len(text_margins)] = np.sort(text_margins)[::-1][:TOP_K_WORDS]
        return {
            "margins": to_list_array(
                top_margins.ravel(), np.full(len(text), TOP_K_WORDS)
            )
        }

    return with_batch_columns(
        documents, compute_top_margins, "margins array<double>", text=sanitized_text()
    )


class _Cues:
    """Character n-grams that occur almost exclusively in toxic texts, with their log-likelihood ratios."""

    def __init__(self, examples: DataFrame, toxic_rate: float):
        def sum_ngram_evidence(text: pa.Array, toxic: pa.Array) -> dict:
            words, word_ids, lengths = encode_words(text)
            ngrams, ngram_counts = self._runs(words)
            ngram_ids, unique_ngrams = pd.factorize(ngrams)
            ngram_ids = ngram_ids[
                concat_ranges(
                    lengths_to_offsets(ngram_counts)[word_ids], ngram_counts[word_ids]
                )
            ]
            text_ngrams = np.sort(
                np.repeat(parent_indices(lengths), ngram_counts[word_ids]) << 32
                | ngram_ids
            )
            text_ngrams = text_ngrams[np.diff(text_ngrams, prepend=-1) != 0]
            evidence = np.where(
                toxic.to_numpy(zero_copy_only=False), toxic_llr, clean_llr
            )[text_ngrams >> 32]
            return {
                "run": unique_ngrams,
                "evidence": np.bincount(text_ngrams & 0xFFFFFFFF, evidence),
            }

        # Hypothesis: texts containing a cue are clean at one tenth of the base rate.
        toxic_llr = math.log((1 - (1 - toxic_rate) / 10) / toxic_rate)
        clean_llr = math.log(1 / 10)
        ngrams = flat_map_batches(
            examples,
            sum_ngram_evidence,
            "run long, evidence double",
            text=F.col("text"),
            toxic=F.col("toxic"),
        )
        totals = (
            ngrams.groupBy("run")
            .agg(F.round(F.sum("evidence"), 6).alias("evidence"))
            .where("evidence > 0")
        )
        top_cues = totals.orderBy(F.desc("evidence"), "run").limit(MAX_CUES).toArrow()
        self._cues = pd.Index(top_cues["run"].to_numpy())
        self._evidence = np.append(top_cues["evidence"].to_numpy(), 0.0)
        self.significant = math.log(len(self._evidence))

    def evidence(self, words: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each word's strongest cue."""
        (ngrams, ngram_counts), max_evidence = self._runs(words), np.zeros(len(words))
        np.maximum.at(
            max_evidence,
            parent_indices(ngram_counts),
            self._evidence[self._cues.get_indexer(ngrams)],
        )
        return max_evidence

    @staticmethod
    def _runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' character n-grams, each packed into an integer, and the n-gram count per word."""
        windows = (
            sliding_window_view(np.pad(words, ((0, 0), (0, 7))), 8, axis=1)
            .copy()
            .view("<i8")
        )
        masks = np.array([(1 << 8 * length - 1) - 1 for length in CUE_LENGTHS])
        in_bounds = (
            np.add.outer(range(WIDTH), CUE_LENGTHS)
            <= np.count_nonzero(words, axis=1)[:, None, None]
        )
        return (windows & masks)[in_bounds], in_bounds.sum(axis=(1, 2))


def _find_most_toxic_sentences(
    examples: DataFrame, margin_fn: Callable[[np.ndarray], np.ndarray]
) -> pd.DataFrame:
    """Return the top-scoring sentences of each text, sorted by descending margin.

    Each row has the text's `toxic` label, the sentence's rank in the text (`place`), and its top `word` and `margin`.
    """

    def select_top_sentences(text: pa.Array, toxic: pa.Array) -> dict:
        sentences = pc.split_pattern_regex(text, SENTENCE_END_PATTERN)
        words, word_ids, lengths = encode_words(sentences.values)
        margins = margin_fn(words)
        sort_order = np.lexsort((*words.view(np.uint64).T, margins))
        top_words = np.maximum.reduceat(
            np.argsort(sort_order)[word_ids],
            lengths_to_offsets(lengths)[:-1][lengths > 0],
        )
        text_ids = pc.list_parent_indices(sentences).to_numpy()[lengths > 0]
        top_words = sort_order[top_words[np.lexsort((-top_words, text_ids))]]
        ranks = concat_ranges(0, np.bincount(text_ids))
        is_top_k = ranks < SENTENCES_PER_TEXT
        return {
            "toxic": toxic.take(text_ids[is_top_k]),
            "place": ranks[is_top_k],
            "word": rows_to_arrow(words[top_words[is_top_k]]),
            "margin": margins[top_words[is_top_k]],
        }

    schema = "toxic boolean, place int, word binary, margin double"
    rows = flat_map_batches(
        examples, select_top_sentences, schema, text=F.col("text"), toxic=F.col("toxic")
    ).toArrow()
    return rows.sort_by([("margin", "descending"), ("word", "ascending")]).to_pandas()


def _fit_kernel_machine(
    toxic_counts: pd.Series, clean_counts: pd.Series, n_landmarks: int, cost: float
) -> KernelMachine:
    """Fit the SVM on count-weighted words. Landmarks are the most frequent toxic words and the nearest clean words."""
    toxic, clean = (
        rows_from_arrow(pa.array(counts.index.tolist(), pa.binary()))
        for counts in (toxic_counts, clean_counts)
    )
    top_toxic = toxic[: (n_landmarks + 1) // 2]
    nearest = np.argsort(-kernel_matrix(clean, top_toxic).max(axis=1), kind="stable")[
        : n_landmarks - len(top_toxic)
    ]
    variant_indices = np.repeat(np.arange(len(top_toxic)), NUM_MISSPELLINGS)
    toxic_costs, clean_costs = (
        cost * np.sqrt(counts.to_numpy(float))
        for counts in (toxic_counts, clean_counts)
    )
    return KernelMachine.fit(
        words=np.vstack([toxic, _generate_misspellings(toxic[variant_indices]), clean]),
        signs=np.repeat([1, -1], [len(toxic) + len(variant_indices), len(clean)]),
        costs=np.concatenate(
            [toxic_costs, toxic_costs[variant_indices] / 2, clean_costs]
        ),
        landmarks=np.vstack([top_toxic, clean[nearest]]),
    )


def _generate_misspellings(words: np.ndarray) -> np.ndarray:
    """Insert one random character into each word, so the SVM learns how much a typo should affect the margin."""
    rng = np.random.default_rng(0)
    positions = rng.integers(2, np.count_nonzero(words, axis=1))
    misspelled = np.take_along_axis(
        words, np.arange(WIDTH) - (np.arange(WIDTH) > positions[:, None]), axis=1
    )
    misspelled[np.arange(len(words)), positions] = (
        BOUNDARY + 1 + rng.integers(len(ASCII_ALPHANUMERICS), size=len(words))
    )
    return misspelled


def _augment_with_single_insults(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add synthetic positives so that a single clear insult is enough for a high score.

    Each combines a toxic text's top margin, if positive, with the median margins of the clean texts.
    """
    synthetic = np.tile(
        np.roll(np.median(margins[~is_toxic], axis=0), 1),
        (np.count_nonzero(is_toxic), 1),
    )
    synthetic[:, 0] = margins[is_toxic, 0]
    synthetic = synthetic[synthetic[:, 0] > 0]
    return np.vstack([margins, synthetic]), np.pad(
        is_toxic, (0, len(synthetic)), constant_values=True
    )


def _fit_platt_scaling(margins: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit Platt scaling with weak L2 regularization and balanced class weights."""
    features = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(TOP_K_WORDS + 1)
    weights = len(margins) / 2 / np.bincount(is_toxic)[is_toxic.astype(int)]
    for _ in range(30):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.eye(
            len(coefs)
        )
        coefs -= np.linalg.solve(
            hessian, features.T @ (weights * (probs - is_toxic)) + coefs
        )
    return coefs.tolist()
