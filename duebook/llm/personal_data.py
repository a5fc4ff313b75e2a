"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

Regular expressions match the standard formats. A tagger trained on labelled spans detects what they miss, such as
"ann [at] example [dot] org" or a phone number without a country code. Spans from both must pass the same
plausibility check, since a neural network cannot reliably validate a checksum.
"""

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import with_batch_columns, flat_map_batches, sanitized_text
from duebook.llm.tagger import OVERLAP, Tagger, encode_and_pad
from duebook.llm.words import as_strings

# Group 1 captures the match. If it fails at the start of a run it fails throughout the run, so the second
# alternative consumes the run to keep the search linear.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
KINDS = list(PATTERNS)
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Stride between training windows, which are shorter than inference windows to speed up training.
TRAINING_STRIDE = 48

# A literal or obfuscated at sign followed by a literal or obfuscated dot, each between name parts.
EMAIL_LIKE_PATTERN = re.compile(
    r"(?>.*?\w.*?(?:@|\Wat\W))(?>.*?\w.*?(?:\.|\Wdot\W)).*\w", re.IGNORECASE
)
MAX_EMAIL_CHARS = 320


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value has the structure, length and checksum required for its PII kind."""
    if kind == "email":
        is_standard = "@" in value and PATTERNS["email"].fullmatch(value)
        return bool(
            is_standard
            or len(value) <= MAX_EMAIL_CHARS
            and EMAIL_LIKE_PATTERN.match(value)
        )
    digit_groups = re.findall("[0-9]+", value)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
    digits = "".join(digit_groups)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each pattern's plausible leftmost matches, sorted by start, then `KINDS` order."""
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if match[1]
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_plausible(kind, match[1])
        ),
        key=_span_start,
    )


def train_tagger(
    labelled: DataFrame, max_windows: int = 40_000, steps: int = 500, seed: int = 0
) -> Tagger:
    """Train a tagger on rows of `text` and `spans` (`kind`, plus `start` and exclusive `end` character offsets).

    Texts are split into short windows, and at most `max_windows` distinct windows are sampled by hash: half
    with spans and half without. Spans with a null field, an unknown kind or out-of-bounds offsets are
    ignored. If there are no valid spans, the returned tagger detects nothing.
    """
    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    windows = flat_map_batches(
        labelled,
        _build_training_windows,
        "window binary, has_span boolean",
        text=sanitized_text(),
        spans=spans,
    )
    positives, negatives = (
        windows.filter(condition)
        .distinct()
        .orderBy(F.xxhash64("window"))
        .limit(max_windows // 2)
        .toArrow()["window"]
        for condition in ("has_span", "not has_span")
    )
    tagger = Tagger(len(KINDS), seed=seed)
    if len(positives):
        samples = np.frombuffer(
            b"".join(positives.to_pylist() + negatives.to_pylist()), np.uint8
        )
        tagger.train(
            *samples.reshape(-1, 2, TRAINING_STRIDE + OVERLAP).swapaxes(0, 1), steps
        )
    return tagger


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII `spans` of each full text, sorted by start, and a `masked` text with spans replaced by `<kind>`.

    Each span has a `kind`, `start` and exclusive `end` character offsets, and a `by_pattern` flag for regex matches.
    All regex spans are kept, even if two kinds overlap; tagger spans are added only if they overlap no regex span.
    A null or empty text has no spans.
    """

    def detect_and_mask(text: pa.Array) -> dict:
        texts = as_strings(text)
        may_match = pc.match_substring_regex(text, "[0-9@]").to_pylist()
        tagger_spans = [[] for _ in texts]
        for text_index, start, end, kind in tagger.spans(texts):
            if is_plausible(KINDS[kind], texts[text_index][start:end]):
                tagger_spans[text_index].append((KINDS[kind], start, end))
        spans = [
            _merge_spans(find_pattern_spans(doc_text) if should_scan else [], predicted)
            for doc_text, should_scan, predicted in zip(texts, may_match, tagger_spans)
        ]
        return {"spans": spans, "masked": list(map(_mask_spans, texts, spans))}

    return with_batch_columns(
        documents,
        detect_and_mask,
        f"spans {SPANS_TYPE}, masked string",
        text=sanitized_text(),
    )


def _span_start(span: tuple) -> int:
    return span[1]


def _merge_spans(pattern_spans: list[tuple], tagger_spans: list[tuple]) -> list[tuple]:
    running_max_end = list(
        accumulate((end for _, _, end in pattern_spans), max, initial=0)
    )
    non_overlapping = [
        span
        for span in tagger_spans
        if running_max_end[bisect_left(pattern_spans, span[2], key=_span_start)]
        <= span[1]
    ]
    return sorted(
        [(*span, True) for span in pattern_spans]
        + [(*span, False) for span in non_overlapping],
        key=_span_start,
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_training_windows(text: pa.Array, spans: pa.Array) -> dict:
    """Split texts into training windows, each serialized as its symbols followed by their tags."""
    texts = as_strings(text)
    symbols, offsets = encode_and_pad(texts, TRAINING_STRIDE)
    tags = np.zeros_like(symbols)
    for doc_text, offset, labels in zip(texts, offsets, spans.to_pylist()):
        for kind, start, end in (label.values() for label in labels or ()):
            if (
                kind in KINDS
                and None not in (start, end)
                and 0 <= start < end <= len(doc_text)
            ):
                tags[offset + start : offset + end] = 2 * KINDS.index(kind) + 2
                tags[offset + start] -= 1
    windows = sliding_window_view(
        np.stack([symbols, tags]), (2, TRAINING_STRIDE + OVERLAP)
    )[0, ::TRAINING_STRIDE]
    return {
        "window": [window.tobytes() for window in windows],
        "has_span": windows[:, 1].any(axis=1),
    }
