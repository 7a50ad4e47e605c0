"""Noisy-channel deobfuscation of words such as `1d10t`, `i d i o t` and `idiooot`.

Each observed character has a few candidate decodings, each with a channel probability. The candidates form a lattice,
and Viterbi decoding finds the most likely path under the channel model and a character language model trained on the
corpus. Most text is unambiguous and skips decoding.
"""

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from speclake.llm.arrays import (
    END,
    SPACE,
    distinct,
    to_normalized_code_points,
    from_code_points,
    map_code_points,
    to_code_points,
    find_true_spans,
)
from speclake.llm.batches import count_keys, to_utf8

# Maps leetspeak digits and symbols to the letters they can represent. An asterisk inside a word masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Characters that separate the letters of a spelled-out word.
SEPARATORS = " .-_"

# Channel costs, as negative log probabilities. A symbol is usually punctuation after a word, but rarely inside one.
LEET, LEET_TRAILING, SIGN_INSIDE = 1.0, 3.0, 6.0
JOIN_SPELLED, SPLIT_SPELLED = 0.2, 2.0
DROP_REPEAT_COST = 0.5
# A symbol can be dropped as noise only within this distance of a letter. If every digit of a long number could be
# dropped, every context seen so far would remain an active Viterbi state.
NOISE_REACH = 2

ORDER = 4
SYMBOL_BITS = 6
# Pseudocount given to the lower-order model when interpolating n-gram probabilities.
SMOOTHING = 4.0
MAX_CACHE_SIZE = 200_000

_LEET_CHAR_PATTERN = f"[{re.escape(''.join(LEETSPEAK))}]"
_AMBIGUOUS_PATTERN = re.compile(rf"{_LEET_CHAR_PATTERN}+|(.)\1\1+")


class CharacterModel(NamedTuple):
    """The sorted `ORDER`-grams of a corpus and their cumulative counts, starting at 0.

    Each n-gram is bit-packed into an integer, so n-grams that share a prefix are contiguous and the prefix can be
    counted with two binary searches.
    """

    grams: np.ndarray
    totals: np.ndarray


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Count character n-grams over the full `text` of all documents. 64 symbols give at most 2^24 distinct n-grams."""

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        symbols = map_code_points(
            to_normalized_code_points(batch["text"], str.isalpha), _encode_char
        )
        symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)]
        ngrams = np.zeros(max(len(symbols) - ORDER + 1, 0), np.uint32)
        for offset in range(ORDER):
            ngrams = ngrams << SYMBOL_BITS | symbols[offset : offset + len(ngrams)]
        return ngrams

    counts = (
        count_keys(documents.select(to_utf8("text").alias("text")), extract_ngrams)
        .toArrow()
        .sort_by("key")
    )
    return CharacterModel(
        counts["key"].to_numpy(), np.append(0, np.cumsum(counts["count"].to_numpy()))
    )


class Decoder:
    """Deobfuscates texts with a character model, caching counts, probabilities and decoded paths."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._counts = {}
        self._probabilities = {}
        self._paths = {}

    def restore(self, texts: pa.Array) -> np.ndarray:
        """Return the most likely decoding of UTF-8 texts.

        The output has the format of `to_normalized_code_points`, with non-letters replaced by spaces.
        """
        for cache in (self._counts, self._probabilities, self._paths):
            if len(cache) > MAX_CACHE_SIZE:
                cache.clear()
        code_points = to_normalized_code_points(
            texts,
            lambda char: char.isalpha() or char in LEETSPEAK or char in SEPARATORS,
        )
        char_classes = map_code_points(code_points, _classify_char, np.uint8)
        code_points[char_classes == ord("_")] = SPACE
        observed = from_code_points(code_points)
        code_points[char_classes == ord("$")] = SPACE
        starts, ends = _find_ambiguous_spans(code_points, char_classes)
        spans = [
            observed[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        # A decoding is never longer than its span, so it can be padded and written back in place.
        decoded_by_span = {
            span: self._restore_span(span).ljust(len(span)) for span in set(spans)
        }
        restored = to_code_points("".join(map(decoded_by_span.get, spans)))
        code_points[
            np.repeat(ends - np.cumsum(ends - starts), ends - starts)
            + np.arange(len(restored))
        ] = restored
        return code_points

    def _restore_span(self, span: str) -> str:
        """Decode a word or a spelled-out run. All paths converge `ORDER - 1` letters after the last ambiguity."""
        ambiguous_ranges = (
            [match.span() for match in _AMBIGUOUS_PATTERN.finditer(span)]
            if " " not in span
            else [(0, len(span))]
        )
        start = ambiguous_ranges[0][0]
        end = ambiguous_ranges[-1][1]
        window = (
            f" {span[:start]}"[1 - ORDER :],
            span[start:end],
            f"{span[end:]} "[: ORDER - 1],
        )
        if (path := self._paths.get(window)) is None:
            path = self._viterbi(*window)
            if end - start < 64:
                self._paths[window] = path
        return span[:start] + path + span[end:]

    def _viterbi(self, left_context: str, observed: str, right_context: str) -> str:
        """Return the most likely decoding of `observed` between two plain contexts. States are n-gram contexts."""
        beam: dict[str, tuple[float, tuple]] = {left_context: (0.0, ())}
        for candidates in build_lattice(left_context, observed, right_context) + [
            [(char, 0.0)] for char in right_context
        ]:
            next_beam = {}
            for context, (cost, path) in beam.items():
                for char, channel_cost in candidates:
                    next_context, lm_cost = self.step(context, char)
                    if (
                        cost + channel_cost + lm_cost
                        < next_beam.get(next_context, (math.inf,))[0]
                    ):
                        next_beam[next_context] = cost + channel_cost + lm_cost, (
                            path,
                            char,
                        )
            beam = next_beam
        path = min(beam.values(), key=lambda entry: entry[0])[1]
        chars = []
        while path:
            path, char = path
            chars.append(char)
        return "".join(reversed(chars[len(right_context) :]))

    def step(self, context: str, char: str) -> tuple[str, float]:
        """Return the next context and the negative log probability of `char`. Contexts reset at word boundaries."""
        if not char or char == context == " ":
            return context, 0.0
        return " " if char == " " else (context + char)[1 - ORDER :], -math.log(
            self._probability(context + char)
        )

    def _probability(self, ngram: str) -> float:
        if ngram not in self._probabilities:
            lower_order_prob = (
                self._probability(ngram[1:]) if len(ngram) > 1 else 2.0**-SYMBOL_BITS
            )
            self._probabilities[ngram] = (
                self._count(ngram) + SMOOTHING * lower_order_prob
            ) / (self._count(ngram[:-1]) + SMOOTHING)
        return self._probabilities[ngram]

    def _count(self, prefix: str) -> int:
        if prefix not in self._counts:
            start_key = sum(
                _encode_char(char) << SYMBOL_BITS * (ORDER - 1 - pos)
                for pos, char in enumerate(prefix)
            )
            low, high = self._model.grams.searchsorted(
                [start_key, start_key + (1 << SYMBOL_BITS * (ORDER - len(prefix)))]
            )
            self._counts[prefix] = int(
                self._model.totals[high] - self._model.totals[low]
            )
        return self._counts[prefix]


def build_lattice(
    left_context: str, observed: str, right_context: str
) -> list[list[tuple[str, float]]]:
    """Return the candidate decodings (a letter, a space or a deletion) and their costs for each observed character."""
    letter_positions = [
        pos
        for pos, char in enumerate(left_context[-1] + observed + right_context[0], -1)
        if char.isalpha()
    ]
    near_letters = {
        pos + offset
        for pos in letter_positions
        for offset in range(-NOISE_REACH, NOISE_REACH + 1)
    }
    lattice = []
    for pos, char in enumerate(observed):
        if char == " ":
            candidates = [("", JOIN_SPELLED), (" ", SPLIT_SPELLED)]
        elif char not in LEETSPEAK:
            candidates = [(char, 0.0)]
        elif letter_positions[0] < pos < letter_positions[-1]:
            noise = [("", SIGN_INSIDE)] if pos in near_letters else []
            candidates = [
                (" ", SIGN_INSIDE),
                *noise,
                *((letter, LEET) for letter in LEETSPEAK[char]),
            ]
        elif char == "*":
            candidates = [(" ", 0.0)]
        else:
            cost = (
                LEET if pos < letter_positions[0] or char.isdigit() else LEET_TRAILING
            )
            candidates = [(" ", 0.0), *((letter, cost) for letter in LEETSPEAK[char])]
        if pos and char == observed[pos - 1]:
            candidates.append(("", DROP_REPEAT_COST))
        lattice.append(candidates)
    return lattice


def _encode_char(char: str) -> int:
    """Encode non-letters as 0 and a-z as 1-26, and hash any other letter into the remaining 37 codes."""
    if not char.isalpha():
        return 0
    return ord(char) - ord("a") + 1 if "a" <= char <= "z" else 27 + ord(char) % 37


def _classify_char(char: str) -> int:
    """Return the class code of a character: `a` for letters, `$` for leetspeak symbols and `_` for separators."""
    return (
        END
        if ord(char) == END
        else ord("$" if char in LEETSPEAK else "_" if char in SEPARATORS else "a")
    )


def _find_ambiguous_spans(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the spans that need decoding.

    These are words with a leetspeak symbol or a tripled letter, and spelled-out runs of three or more characters.
    """
    is_letter, is_leet, is_separator = (
        char_classes == ord(char_class) for char_class in "a$_"
    )
    in_word = is_letter | is_leet
    is_single_char = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    between_single_chars = (
        is_separator & np.roll(is_single_char, 1) & np.roll(is_single_char, -1)
    )
    is_spelled_gap = between_single_chars & (
        np.roll(between_single_chars, 2) | np.roll(between_single_chars, -2)
    )
    is_repeat = is_letter & (code_points == np.roll(code_points, 1))
    starts, ends = find_true_spans(in_word | is_spelled_gap)
    next_to_letter = np.roll(is_letter, 1) | np.roll(is_letter, -1)
    ambiguous_positions = np.flatnonzero(
        (is_leet | is_spelled_gap) & next_to_letter | is_repeat & np.roll(is_repeat, 1)
    )
    span_indices = distinct(np.searchsorted(ends, ambiguous_positions, side="right"))
    return starts[span_indices], ends[span_indices]
