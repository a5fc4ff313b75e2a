"""Detect benchmark contamination with fuzzy matching that tolerates typos and punctuation changes.

A passage allowed k edits is split into k + 1 segments, so any match contains at least one segment unchanged (the
pigeonhole principle). An Aho-Corasick automaton finds all segments in one scan, and Myers' algorithm verifies the hits.
The same principle keeps verification cheap (Navarro and Baeza-Yates, 1999): segments are grouped into sections that
fit in a machine word, and a match must contain a section of g segments with fewer than g edits. This filter is
vectorized over thousands of hits and rejects nearly all false positives.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    from_code_points,
)
from duebook.llm.batches import with_batch_columns, sanitized_text
from duebook.llm.edit_distance import (
    iter_edit_distances,
    substring_edit_distance,
    build_match_masks,
)
from duebook.llm.words import as_strings, translate_code_points

SECTION_CHARS = 64
SPACE = ord(" ")
MAX_HITS_IN_MEMORY = 1 << 13
MATCHES_TYPE = "array<struct<item_id: long, distance: int, whole: boolean>>"

# The section filter compares code points modulo this size. Collisions can only lower the edit distance.
SECTION_ALPHABET_SIZE = 128


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_item_chars: int = 20,
    min_line_chars: int = 50,
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of each matched `item_id` and its minimum edit `distance`.

    Texts are normalized by case-folding and collapsing each run of non-alphanumeric characters to one space.
    An item of n normalized characters matches if a substring of the text is within floor(`error_rate` * n) edits.
    Upstream cleaning may have removed some of an item's lines, so a single line, or the first and last lines
    joined, also matches if it has at least `min_line_chars`; `whole` is then false. Items that are null, empty or
    shorter than `min_item_chars` are ignored to avoid false positives. Duplicate items are reported once,
    and null or empty texts are never flagged.

    Documents are not shuffled. The benchmark is broadcast in blocks of about `block_chars`, one per scan.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    scanned_df = documents.withColumn("matches", F.array().cast(MATCHES_TYPE))
    for block_id in range(num_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id"), num_blocks) == block_id
        ).collect()
        index = PassageIndex(
            _extract_passages(block_items, min_item_chars, min_line_chars), error_rate
        )
        scanned_df = _scan_documents(
            scanned_df, documents.sparkSession.sparkContext.broadcast(index)
        )
    return scanned_df.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def normalize_texts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalized texts and the offset of each text."""
    texts = [text.casefold() for text in texts]
    code_points = translate_code_points(
        to_code_points("".join(texts)),
        lambda char: ord(char) if char.isalnum() else SPACE,
        np.uint32,
    )
    offsets = lengths_to_offsets([len(text) for text in texts])
    is_dropped = np.zeros(len(code_points) + 1, bool)
    is_dropped[1:-1] = (code_points[1:] == SPACE) & (code_points[:-1] == SPACE)
    is_dropped[offsets] = False
    return code_points[~is_dropped[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_dropped), offsets
    )


class PassageIndex:
    """Segment and section index for fuzzy matching of passages, given as (item_id, text, is_whole) tuples."""

    def __init__(
        self, passages: Iterable[tuple[int | None, str, bool]], error_rate: float
    ):
        self.passages = list(passages)
        self.budgets = [
            min(int(error_rate * len(text)), len(text) - 1)
            for _, text, _ in self.passages
        ]
        postings, sections = defaultdict(list), []
        for passage_idx, ((_, text, _), max_edits) in enumerate(
            zip(self.passages, self.budgets)
        ):
            segments = list(
                pairwise(len(text) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            segments_per_section = max(
                SECTION_CHARS // math.ceil(len(text) / len(segments)), 1
            )
            for group in np.array_split(
                segments, math.ceil(len(segments) / segments_per_section)
            ):
                section_start = group[0, 0]
                for start, end in group:
                    postings[text[start:end]].append(
                        (len(sections), end - 1 - section_start)
                    )
                sections.append(
                    (
                        passage_idx,
                        section_start,
                        min(group[-1, 1] - section_start, SECTION_CHARS),
                        len(group) - 1,
                    )
                )
        self._pieces = list(postings)
        # Each posting is (section index, offset of the segment's last character within that section).
        self._first_use = lengths_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        # Each section is (passage index, start offset in the passage, length, maximum edits).
        self._sections = np.array(sections)

    def quotations(self, texts: Iterable[str]) -> dict[int, dict]:
        """Return the matched items as {text index: {item_id: (is_partial, edit distance)}}."""
        code_points, offsets = normalize_texts(texts)
        joined_text = from_code_points(code_points)
        matches = defaultdict(dict)
        for (text_idx, passage_idx), starts in self._likely_starts(
            joined_text, code_points, offsets
        ).items():
            (item_id, pattern, is_whole), max_edits = (
                self.passages[passage_idx],
                self.budgets[passage_idx],
            )
            for low, high in _merge_intervals(
                (start - max_edits, start + len(pattern) + max_edits)
                for start in sorted(starts)
            ):
                distance = substring_edit_distance(
                    pattern,
                    joined_text[
                        max(low, offsets[text_idx]) : min(high, offsets[text_idx + 1])
                    ],
                )
                if distance <= max_edits:
                    matches[text_idx][item_id] = min(
                        matches[text_idx].get(item_id, (True, math.inf)),
                        (not is_whole, distance),
                    )
        return matches

    def _likely_starts(
        self, joined_text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text index, passage index) to candidate start offsets from segment hits that pass the section filter."""
        starts = defaultdict(set)
        symbols = (code_points % SECTION_ALPHABET_SIZE).astype(np.uint8)
        hits = self._automaton.iter(joined_text) if self.passages else iter(())
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, MAX_HITS_IN_MEMORY)), np.int64
            )
        ):
            posting_starts = self._first_use[batch[1::2]]
            posting_counts = self._first_use[batch[1::2] + 1] - posting_starts
            hit_ends, (section_idx, offset_in_section) = (
                np.repeat(batch[::2], posting_counts),
                self._uses[concat_ranges(posting_starts, posting_counts)].T,
            )
            passage_idx, section_start, length, max_edits = self._sections[
                section_idx
            ].T
            window_starts, mask_offsets = (
                hit_ends - offset_in_section - max_edits,
                section_idx * SECTION_ALPHABET_SIZE,
            )
            steps = range((length + 2 * max_edits).max())
            match_masks = (
                self._masks.take(
                    mask_offsets + symbols.take(window_starts + step, mode="clip")
                )
                for step in steps
            )
            min_distances = length.astype(np.uint64)
            for distances in iter_edit_distances(match_masks, length.astype(np.uint64)):
                np.minimum(min_distances, distances, out=min_distances)
            for hit in np.flatnonzero(min_distances <= max_edits):
                text_idx = np.searchsorted(offsets, hit_ends[hit], side="right") - 1
                starts[text_idx, passage_idx[hit]].add(
                    hit_ends[hit] - offset_in_section[hit] - section_start[hit]
                )
        return starts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_idx, segment in enumerate(self._pieces):
            automaton.add_word(segment, segment_idx)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _masks(self) -> np.ndarray:
        masks = np.zeros((len(self._sections), SECTION_ALPHABET_SIZE), np.uint64)
        for row, (passage_idx, start, length, _) in zip(masks, self._sections):
            symbols = (
                to_code_points(self.passages[passage_idx][1][start : start + length])
                % SECTION_ALPHABET_SIZE
            )
            for symbol, mask in build_match_masks(symbols.tolist()).items():
                row[symbol] = mask
        return masks


def _extract_passages(
    items: Iterable[tuple], min_item_chars: int, min_line_chars: int
) -> Iterator[tuple]:
    for item_id, text in items:
        code_points, offsets = normalize_texts([text, *text.split("\n")])
        full_text, *lines = (
            from_code_points(code_points[start:end]).strip()
            for start, end in pairwise(offsets)
        )
        if len(full_text) >= max(min_item_chars, 1):
            yield item_id, full_text, True
            parts = [*lines, f"{lines[0]} {lines[-1]}".strip()]
            yield from (
                (item_id, part, False)
                for part in parts
                if max(min_line_chars, 1) <= len(part) < len(full_text)
            )


def _scan_documents(
    documents: DataFrame, index_bc: Broadcast[PassageIndex]
) -> DataFrame:
    def scan_batch(text: pa.Array, earlier: pa.Array) -> dict:
        matches = earlier.to_pylist()
        for text_idx, item_matches in index_bc.value.quotations(
            as_strings(text)
        ).items():
            for item_id, (is_partial, distance) in item_matches.items():
                matches[text_idx].append(
                    {"item_id": item_id, "distance": distance, "whole": not is_partial}
                )
        return {"matches": matches}

    return with_batch_columns(
        documents,
        scan_batch,
        f"matches {MATCHES_TYPE}",
        text=sanitized_text(),
        earlier=F.col("matches"),
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals. Both their starts and their ends must be in ascending order."""
    merged = []
    for low, high in intervals:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
