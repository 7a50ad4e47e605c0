"""Deletion neighbourhoods of a line (Bocek, Hunt and Stiller, 2007), and a bounded edit distance."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np

from speclake.llm.arrays import mix, to_code_points


def iter_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (hashes, gaps) for the variants of a line with up to `max_edits` characters deleted.

    Each variant has one row of gaps, where a *gap* is the number of remaining characters before a deleted one. The
    hash is a weighted sum of the characters, so two prefix sums give all single deletions at once, and a line of n
    characters takes about n^`max_edits` steps.
    """
    char_hashes = mix(to_code_points(line).astype(np.uint64))
    weights = mix(~np.arange(len(char_hashes), dtype=np.uint64)) | 1
    yield (char_hashes * weights).sum(keepdims=True), np.empty((1, 0), np.int32)
    yield from _iter_deletions(char_hashes, weights, (), max_edits)


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if first == second:
        return True
    if not max_edits or abs(len(first) - len(second)) > max_edits:
        return False
    prefix_len = len(commonprefix([first, second]))
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(
            first[prefix_len + left :], second[prefix_len + right :], max_edits - 1
        )
        for left, right in edit_offsets
    )


def _iter_deletions(
    char_hashes: np.ndarray,
    weights: np.ndarray,
    gaps: tuple[int, ...],
    remaining_edits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    positions = np.arange(gaps[-1] if gaps else 0, len(char_hashes), dtype=np.int32)
    if not remaining_edits or not len(positions):
        return
    prefix_sums, shifted_sums = np.zeros((2, len(char_hashes)), np.uint64)
    np.cumsum(char_hashes[:-1] * weights[: len(char_hashes) - 1], out=prefix_sums[1:])
    np.cumsum(char_hashes[1:] * weights[: len(char_hashes) - 1], out=shifted_sums[1:])
    hashes = prefix_sums[positions] + (shifted_sums[-1:] - shifted_sums[positions])
    yield hashes, np.column_stack(
        [*(np.full_like(positions, gap) for gap in gaps), positions]
    )
    for pos in positions.tolist() if remaining_edits > 1 else ():
        yield from _iter_deletions(
            np.delete(char_hashes, pos), weights, (*gaps, pos), remaining_edits - 1
        )
