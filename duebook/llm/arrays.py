"""NumPy helpers for hashing and for ragged arrays (many short sequences stored in one flat array)."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + INCREMENT
    hashes ^= hashes >> 30
    hashes *= FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniform floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `window_size` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= FIRST_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence lengths, without copying the values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert Unicode code points to a string. Inverse of `to_code_points`."""
    return code_points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")
