"""Utilities for representing text as flat NumPy arrays and computing 64-bit hashes of it."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
# Sentinel that terminates each text in an array of code points.
END = 0
# Rolling hash multiplier: 2^64 divided by the golden ratio, which gives an odd number.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values + ROLLING_HASH_BASE
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window, or an empty array if the input is shorter than the window."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for offset in range(1, window_size):
        hashes *= ROLLING_HASH_BASE
        hashes += values[offset : offset + num_windows]
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    """Convert an array of Unicode code points to a string."""
    return code_points.tobytes().decode("utf-32-le")


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map code points through `func` using a lookup table, calling it once per distinct character."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [
        func(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table[code_points]


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, replacing invalid sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_normalized_code_points(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> np.ndarray:
    """Convert UTF-8 texts to lowercase code points, each text padded with a space on both sides and ending in `END`.

    Characters for which `keep_char` returns false are replaced with spaces.
    """
    padded = [f" {text}  " for text in decode_utf8(texts)]
    code_points = map_code_points(
        to_code_points("".join(padded)),
        lambda char: ord(char.lower()[0]) if keep_char(char) else SPACE,
    )
    code_points[np.cumsum([len(text) for text in padded], dtype=np.intp) - 1] = END
    return code_points


def hash_words(
    code_points: np.ndarray, prefix_lengths: Sequence[int] = ()
) -> list[np.ndarray]:
    """Hash the words of each text from `to_normalized_code_points`, following each hash with its prefixes' hashes."""
    in_word = code_points > SPACE
    starts, ends = find_true_spans(in_word)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    position_weights = mix(np.arange(lengths.max(initial=0), dtype=np.uint64))
    char_weights = position_weights[
        np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    ]
    cumulative_sums = np.zeros(len(char_weights) + 1, np.uint64)
    np.cumsum(char_weights * code_points[in_word], out=cumulative_sums[1:])
    span_lengths = np.column_stack(
        [lengths, *(np.minimum(lengths, length) for length in prefix_lengths)]
    )
    hashes = mix(
        cumulative_sums[offsets[:, None] + span_lengths]
        - cumulative_sums[offsets, None]
    )
    return [
        text_hashes.ravel()
        for text_hashes in np.split(
            hashes, np.searchsorted(starts, np.flatnonzero(code_points == END))
        )[:-1]
    ]


def to_lists(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of signed or unsigned 64-bit integers to an `array<bigint>` column."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, np.int64), *(row.view(np.int64) for row in rows)]
    )
    return pa.ListArray.from_arrays(offsets, values)


def from_lists(column: pa.Array) -> list[np.ndarray]:
    """Convert an array column to one NumPy array per row. Null rows become empty arrays."""
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return np.split(column.flatten().to_numpy(), ends)[:-1]
