"""Greedy string tiling of two word sequences by running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from speclake.llm.arrays import find_true_spans, rolling_hashes

INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A contiguous sequence of words common to the text and the pattern."""

    text_start: int
    pattern_start: int
    length: int


def greedy_string_tiling(
    text: np.ndarray, pattern: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match as a tile until no match of at least `min_match` words remains.

    Tiles never overlap and may occur in any order in either sequence. Ties are broken by earliest position in the
    text, then in the pattern. Long matches are found first, and the search length is halved when none remain.
    """
    text_unmarked = np.ones(len(text), bool)
    pattern_unmarked = np.ones(len(pattern), bool)
    tiles = []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        heap = _find_maximal_matches(
            text, text_unmarked, pattern, pattern_unmarked, search_length
        )
        heapq.heapify(heap)
        while heap:
            neg_len, text_pos, pattern_pos = heapq.heappop(heap)
            text_span = slice(text_pos, text_pos - neg_len)
            pattern_span = slice(pattern_pos, pattern_pos - neg_len)
            unmarked = text_unmarked[text_span] & pattern_unmarked[pattern_span]
            if unmarked.all():
                text_unmarked[text_span] = pattern_unmarked[pattern_span] = False
                tiles.append(Tile(text_pos, pattern_pos, -neg_len))
            elif unmarked.any():
                for start, end in zip(
                    *map(np.ndarray.tolist, find_true_spans(unmarked))
                ):
                    if end - start >= search_length:
                        heapq.heappush(
                            heap, (start - end, text_pos + start, pattern_pos + start)
                        )
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    text: np.ndarray,
    text_unmarked: np.ndarray,
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    search_length: int,
) -> list[tuple[int, int, int]]:
    """Return (-length, text start, pattern start) for each maximal unmarked match of at least `search_length` words."""
    # Also index windows by their preceding word: if that matches too, they are part of a match that starts earlier.
    window_index = defaultdict(lambda: defaultdict(list))
    for pattern_pos, window_hash, prev_word in _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    ):
        window_index[window_hash][prev_word].append(pattern_pos)
    matches = []
    for text_pos, window_hash, prev_word in (
        _hash_unmarked_windows(text, text_unmarked, search_length)
        if window_index
        else ()
    ):
        for pattern_prev_word, positions in window_index.get(window_hash, {}).items():
            for pattern_pos in (
                positions if prev_word is None or prev_word != pattern_prev_word else ()
            ):
                max_len = min(len(text) - text_pos, len(pattern) - pattern_pos)
                text_span = slice(text_pos, text_pos + max_len)
                pattern_span = slice(pattern_pos, pattern_pos + max_len)
                is_match = (
                    (text[text_span] == pattern[pattern_span])
                    & text_unmarked[text_span]
                    & pattern_unmarked[pattern_span]
                )
                if (
                    length := max_len if is_match.all() else int(is_match.argmin())
                ) >= search_length:
                    matches.append((-length, text_pos, pattern_pos))
    return matches


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> list[tuple[int, int, int | None]]:
    """Return (start, hash, preceding unmarked word or None) for each window of `width` unmarked words."""
    windows = []
    for start, end in zip(*find_true_spans(unmarked)):
        segment = words[start:end]
        windows += zip(
            range(start, end),
            rolling_hashes(segment, width).tolist(),
            [None, *segment.tolist()],
        )
    return windows
