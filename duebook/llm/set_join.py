"""An exact set-similarity join (PPJoin: Xiao, Wang, Lin and Yu, 2008) that finds the lines without an earlier match.

Each line is treated as a set of lower-cased words, sorted by ascending corpus frequency. Similar sets must share
a word in their short prefixes, so lines are only compared within the posting lists of those words. Candidate
pairs are pruned by a length filter, a positional filter and a bitmap filter (Sandes, Teodoro and Melo, 2020).
The filters have no false negatives, and the remaining pairs are verified on their actual words.

Lines with identical words are deduplicated, keeping the first. One earlier match is enough to exclude a line, so
the join never enumerates all similar pairs:

1. Long posting lists are split into blocks, each of which includes the list's earliest line. Each line is verified
   against its best earlier candidate across its blocks. This resolves nearly all lines in a large cluster.
2. Each remaining line is verified against its other candidates, and joined with the posting lists where it had
   multiple candidates and with those that were split.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from duebook.llm.batches import (
    SLICE_ROWS,
    with_batch_columns,
    flat_map_batches,
    ship_library,
    split_batches,
    materialize,
)
from duebook.llm.words import as_strings, hash_words
from duebook.operators.joins import bloom_prefilter

# Number of hash buckets for word counts. Any word order is exact; rarest-first only keeps posting lists short.
NUM_COUNTERS = 1 << 20

# A word's code is its frequency level followed by its hash. Together with a line index, it fills 64 bits.
LEVEL_BITS = 6
HASH_BITS = 64 - LEVEL_BITS - (SLICE_ROWS - 1).bit_length()

# A line's entry in one block of a word's posting list.
ENTRY_DTYPE = np.dtype(
    [
        ("block", "i8"),
        ("id", "i8"),
        ("size", "i4"),
        ("position", "i4"),
        ("low", "i8"),
        ("high", "i8"),
    ]
)
ENTRIES_PER_TASK = 1 << 19

# Maximum number of posting lists to split, longest first. Any other list holds at most 1/262,144 of all entries.
MAX_SPLIT_LISTS = 1 << 18

# Filter tolerance, so that rounding never drops a pair that lies exactly on the threshold.
EPSILON = 1e-6


def find_unmatched_lines(
    texts: DataFrame, threshold: float = 0.8, block_size: int = 2048
) -> DataFrame:
    """Return the `key` and `number` of each line whose Jaccard similarity to every earlier line is below `threshold`.

    `texts` has a `text` column and a fixed-length binary sort `key`; equal keys must have equal texts.
    Lines without words are excluded. The texts are scanned four times, but only the lines to verify are shuffled.
    The result doesn't depend on `block_size`.
    """
    duplicate_groups = _build_line_sets(texts, threshold).groupBy(
        "fingerprint", "size", "low", "high"
    )
    deduplicated = duplicate_groups.agg(
        F.min("place").alias("place"), F.first("prefix").alias("prefix")
    ).drop("fingerprint")
    sets = materialize(
        deduplicated.orderBy("place").withColumn("id", F.monotonically_increasing_id())
    )
    locations = sets.select("id", "place")
    entries = sets.select("*", F.posexplode("prefix").alias("position", "word"))

    # Only sufficiently frequent words can have a posting list longer than one block.
    min_frequent_code = int(_frequency_level(block_size)) << HASH_BITS
    frequent = entries.where(
        (F.element_at("prefix", -1) >= min_frequent_code)
        & (F.col("word") >= min_frequent_code)
    )
    list_stats = frequent.groupBy("word").agg(
        F.ceil(F.count("*") / block_size).alias("blocks"), F.min("id").alias("earliest")
    )
    split_lists = F.broadcast(
        materialize(
            list_stats.where("blocks > 1")
            .orderBy(F.desc("blocks"))
            .limit(MAX_SPLIT_LISTS)
        )
    )

    candidates = materialize(
        _find_candidate_matches(
            sets, split_lists.toPandas().set_index("word"), threshold
        )
    )
    best_pairs = materialize(
        candidates.groupBy("id").agg(F.min_by("match", "distance").alias("match"))
    )
    initial_matches = _verify_pairs(best_pairs, locations, texts, threshold)

    remaining, split_entries = (
        df.join(initial_matches, "id", "left_anti")
        for df in (candidates, frequent.join(split_lists, "word"))
    )
    probes = materialize(
        remaining.where("rivals > 0")
        .select(*ENTRY_DTYPE.names)
        .union(_assign_blocks(split_entries, in_all=True))
    )
    blocks = bloom_prefilter(
        _assign_blocks(entries.join(split_lists, "word", "left"), in_all=False),
        probes,
        "block",
    )
    pairs = _find_candidate_pairs(probes, blocks, threshold).union(
        remaining.select("id", "match")
    )
    extra_matches = _verify_pairs(
        materialize(pairs.subtract(best_pairs)), locations, texts, threshold
    )
    return _unpack_line_locations(
        locations.join(initial_matches.union(extra_matches), "id", "left_anti")
    ).select("key", "number")


def _build_line_sets(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the filter signature and `place` (text key plus line number) of each line that contains words."""
    levels_bc = texts.sparkSession.sparkContext.broadcast(
        _frequency_level(_count_hashed_words(texts))
    )

    def explode_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = pc.split_pattern(batch["text"], "\n")
        counts = lines.value_lengths().to_numpy()
        line_numbers = (
            pa.array(concat_ranges(0, counts).astype(">i4").view("i4"))
            .view(pa.binary(4))
            .cast(pa.binary())
        )
        locations = pc.binary_join_element_wise(
            batch["key"].take(parent_indices(counts)), line_numbers, b""
        )
        return pa.record_batch({"place": locations, "line": lines.values})

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(map(explode_lines, split_batches(batches))):
            hashes, word_counts = hash_words(batch["line"])
            signatures = _compute_prefix_signatures(
                hashes, word_counts[word_counts > 0], levels_bc.value, threshold
            )
            yield pa.record_batch(
                {"place": batch["place"].filter(word_counts > 0), **signatures}
            )

    schema = "place binary, fingerprint long, size long, low long, high long, prefix array<long>"
    return texts.mapInArrow(compute_signatures, schema)


def _unpack_line_locations(lines: DataFrame) -> DataFrame:
    """Unpack `place` into `key` and `number` columns."""
    key_expr = "substring(place, 1, length(place) - 4)"
    number_expr = "int(conv(hex(substring(place, -4)), 16, 10))"
    return lines.withColumns({"key": F.expr(key_expr), "number": F.expr(number_expr)})


def _count_hashed_words(texts: DataFrame) -> np.ndarray:
    """Count words by hash bucket within each partition, then combine the counts by tree aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.float32)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                (hash_words(batch["text"])[0] % NUM_COUNTERS).view(np.int64),
                np.float32(1),
            )
        yield pa.record_batch({"counts": [counts.tobytes()]})

    ship_library(texts.sparkSession)
    partition_counts = (
        texts.select("text").mapInArrow(count_partition, "counts binary").rdd
    )
    arrays = partition_counts.map(lambda row: np.frombuffer(row.counts, np.float32))
    return np.zeros(NUM_COUNTERS) + arrays.treeAggregate(0, np.add, np.add, depth=4)


def _frequency_level(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(1.5 * np.log2(counts + 1), (1 << LEVEL_BITS) - 1).astype(np.uint8)


def _compute_prefix_signatures(
    hashes: np.ndarray, word_counts: np.ndarray, levels: np.ndarray, threshold: float
) -> dict:
    """Compute each line's fingerprint, distinct word count, 128-bit parity bitmap and prefix of rarest word codes."""
    code_bits = LEVEL_BITS + HASH_BITS
    fingerprints = np.add.reduceat(mix64(hashes), lengths_to_offsets(word_counts)[:-1])
    codes = (
        levels[(hashes % NUM_COUNTERS).view(np.int64)].astype(np.uint64) << HASH_BITS
        | hashes >> 64 - HASH_BITS
    )
    members = np.sort(parent_indices(word_counts).view(np.uint64) << code_bits | codes)
    members = np.append(members[:1], members[1:][members[1:] != members[:-1]])
    sizes, codes = (
        np.bincount((members >> code_bits).view(np.int64)),
        members.view(np.int64) & (1 << code_bits) - 1,
    )

    starts = lengths_to_offsets(sizes)[:-1]
    in_high = codes >> 6 & 1
    low, high = (
        np.bitwise_xor.reduceat(in_half << (codes & 63), starts)
        for in_half in (1 - in_high, in_high)
    )
    prefix_lengths = np.minimum(
        sizes - np.ceil(threshold * sizes - EPSILON).astype(np.int64) + 1, sizes
    )
    prefixes = to_list_array(
        codes[concat_ranges(starts, prefix_lengths)], prefix_lengths
    )
    return {
        "fingerprint": fingerprints.view(np.int64),
        "size": sizes,
        "low": low,
        "high": high,
        "prefix": prefixes,
    }


def _find_candidate_matches(
    sets: DataFrame, split_lists: pd.DataFrame, threshold: float
) -> DataFrame:
    """Return entries with an earlier candidate `match` in their block. Each shuffled row packs many entries."""
    split_lists_bc = sets.sparkSession.sparkContext.broadcast(split_lists)
    n_entries = (
        sets.agg(F.sum(F.floor((1 - threshold) * F.col("size")) + 1)).first()[0] or 1
    )
    n_tasks = math.ceil(n_entries / ENTRIES_PER_TASK)

    def pack_entries(prefix: pa.Array, **columns: pa.Array) -> dict:
        lengths = prefix.value_lengths().to_numpy()
        entries = np.empty(lengths.sum(), ENTRY_DTYPE)
        entries["block"], entries["position"] = prefix.flatten(), concat_ranges(
            0, lengths
        )
        for name, values in columns.items():
            entries[name] = np.repeat(values.to_numpy(), lengths)
        entries = _distribute_to_blocks(entries, split_lists_bc.value)
        task_ids = (mix64(entries["block"]) % n_tasks).astype(
            np.min_scalar_type(n_tasks)
        )
        target_tasks, counts = np.unique(task_ids, return_counts=True)
        payload = entries.take(np.argsort(task_ids, kind="stable")).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(counts * ENTRY_DTYPE.itemsize)),
            pa.py_buffer(payload),
        ]
        return {
            "task": target_tasks,
            "entries": pa.Array.from_buffers(pa.large_binary(), len(counts), buffers),
        }

    inputs = {name: F.col(name) for name in ("id", "size", "low", "high", "prefix")}
    packed = flat_map_batches(
        sets, pack_entries, "task int, entries binary", **inputs
    ).repartitionById(n_tasks, "task")
    schema = "block long, id long, size int, position int, low long, high long, match long, distance long, rivals long"
    return packed.mapInArrow(partial(_select_best_candidates, threshold), schema)


def _distribute_to_blocks(entries: np.ndarray, split_lists: pd.DataFrame) -> np.ndarray:
    """Salt each entry of a split posting list into one block, and replicate the earliest entry to all its blocks."""
    list_indices = split_lists.index.get_indexer(entries["block"])
    split_indices = np.flatnonzero(list_indices >= 0)
    n_blocks, earliest_ids = (
        split_lists[["blocks", "earliest"]]
        .to_numpy(np.int64)[list_indices[split_indices]]
        .T
    )
    n_copies = np.where(entries["id"][split_indices] == earliest_ids, n_blocks - 1, 0)
    copies = np.repeat(entries[split_indices], n_copies)
    copies["block"] ^= concat_ranges(1, n_copies)
    salts = (
        mix64(entries["id"][split_indices] ^ entries["block"][split_indices]).view(
            np.int64
        )
        % n_blocks
    )
    entries["block"][split_indices] ^= np.where(n_copies, 0, salts)
    return np.concatenate([entries, copies]) if len(copies) else entries


def _assign_blocks(entries: DataFrame, in_all: bool) -> DataFrame:
    """Assign entries to one or all blocks of their posting list. Block key collisions only add comparisons."""
    salt = F.zeroifnull(F.pmod(F.xxhash64("id"), "blocks"))
    salted = entries.withColumn(
        "number",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if in_all else salt,
    )
    return salted.withColumn("block", F.col("word").bitwiseXOR(F.col("number"))).select(
        *ENTRY_DTYPE.names
    )


def _min_overlap(
    size_sum: np.ndarray | Column, threshold: float
) -> np.ndarray | Column:
    """Return the minimum number of words two similar sets must share, given the sum of their sizes."""
    return size_sum * (threshold / (1 + threshold)) - EPSILON


def _select_best_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each entry, select the closest earlier entry in its block that passes all filters; count others that pass."""
    entries = np.frombuffer(
        b"".join(
            payload for batch in batches for payload in as_strings(batch["entries"])
        ),
        ENTRY_DTYPE,
    )
    entries = entries.take(
        np.argsort(pd.factorize(entries["block"])[0] << 32 | entries["size"])
    )
    ids = entries["id"]
    max_overlap = entries["size"] - entries["position"]
    low = entries["low"].astype(np.uint64)
    high = entries["high"].astype(np.uint64)
    block = np.append(entries["block"], -1)
    size = np.append(entries["size"], 0)
    matches, distances, n_alternatives = np.full(
        (3, len(ids)), [[0], [np.iinfo(np.int64).max], [-1]]
    )
    # Scan each entry's block in size order until the required overlap exceeds the entry's remaining words.
    shorter = np.arange(len(ids))
    for step in count(1):
        min_overlap = _min_overlap(size[shorter] + size[shorter + step], threshold)
        active = (block[shorter] == block[shorter + step]) & (
            max_overlap[shorter] >= min_overlap
        )
        shorter = shorter[active]
        min_overlap = min_overlap[active]
        if not len(shorter):
            break
        longer = shorter + step
        distance = np.bitwise_count(low[shorter] ^ low[longer]) + np.bitwise_count(
            high[shorter] ^ high[longer]
        )
        is_candidate = (max_overlap[longer] >= min_overlap) & (
            distance <= size[shorter] + size[longer] - 2 * min_overlap
        )
        pairs = (shorter[is_candidate], longer[is_candidate])
        distance = distance[is_candidate]
        for left, right in (pairs, pairs[::-1]):
            is_later = ids[right] < ids[left]
            n_alternatives[left] += is_later
            is_better = is_later & (distance < distances[left])
            matches[left[is_better]], distances[left[is_better]] = (
                ids[right[is_better]],
                distance[is_better],
            )
    columns = {name: entries[name] for name in ENTRY_DTYPE.names}
    columns |= {"match": matches, "distance": distances, "rivals": n_alternatives}
    yield pa.record_batch(
        {name: column[n_alternatives >= 0] for name, column in columns.items()}
    )


def _find_candidate_pairs(
    probes: DataFrame, blocks: DataFrame, threshold: float
) -> DataFrame:
    """Pair each probe's `id` with every earlier `match` in its blocks that passes all filters."""
    left = lambda name: F.col(f"one.{name}")
    right = lambda name: F.col(f"other.{name}")
    size_sum = left("size") + right("size")
    min_overlap = _min_overlap(size_sum, threshold)
    distance = sum(
        F.bit_count(left(half).bitwiseXOR(right(half))) for half in ("low", "high")
    )
    filters = [
        side("size") - side("position") >= min_overlap for side in (left, right)
    ] + [distance <= size_sum - 2 * min_overlap]
    join_conditions = [left("block") == right("block"), right("id") < left("id")]
    pairs = probes.alias("one").join(blocks.alias("other"), join_conditions + filters)
    return pairs.select(left("id"), right("id").alias("match")).distinct()


def _verify_pairs(
    pairs: DataFrame, locations: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the (`id`, `match`) pairs whose lines have a Jaccard similarity of at least `threshold`."""

    def check_similarity(id_text: pa.Array, match_text: pa.Array) -> dict:
        sides = (
            as_strings(pc.utf8_lower(side).cast(pa.binary()))
            for side in (id_text, match_text)
        )
        word_sets = (
            (set(left.split()), set(right.split())) for left, right in zip(*sides)
        )
        return {
            "similar": [
                len(left & right) / len(left | right) >= threshold
                for left, right in word_sets
            ]
        }

    pair_locations = materialize(
        _unpack_line_locations(
            bloom_prefilter(
                locations,
                pairs.select(F.explode(F.array("id", "match")).alias("id")),
                "id",
            )
        )
    )
    lines = bloom_prefilter(texts, pair_locations, "key").select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    join_keys = ["key", "number"]
    joined = pairs
    pair_lines = materialize(
        bloom_prefilter(lines, pair_locations, *join_keys)
        .join(pair_locations, join_keys)
        .dropDuplicates(join_keys)
    )
    for id_col in ("id", "match"):
        joined = joined.join(
            pair_lines.select(
                F.col("id").alias(id_col), F.col("text").alias(f"{id_col}_text")
            ),
            id_col,
        )
    compared = with_batch_columns(
        joined,
        check_similarity,
        "similar boolean",
        id_text=F.col("id_text"),
        match_text=F.col("match_text"),
    )
    return materialize(compared.where("similar").select("id", "match"))
