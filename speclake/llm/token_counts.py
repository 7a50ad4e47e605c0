"""Byte-level BPE token counting, using vectorized merges over ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges the lowest-ranked pair
of every pre-token at once. Pre-tokens with no mergeable pair left are removed, and their symbol count is final.
"""

import json
import re
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from speclake.llm.arrays import (
    decode_utf8,
    map_code_points,
    find_run_starts,
    to_code_points,
)
from speclake.llm.batches import apply_text_udf

# The byte-level pre-tokenization regex, restricted to ASCII. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)
# Pre-tokens are deduplicated per batch, so larger batches save work. This size uses about 70 MB of memory.
BATCH_BYTES = 1 << 21


class Vocabulary(NamedTuple):
    """BPE merge table. The merge of rank `r` maps `pairs[r]`, encoded as `left << 32 | right`, to `merged[r]`."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_tokens: list[str]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` JSON file. Raise `ValueError` for other tokenizer types."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    token_ids = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    return Vocabulary(
        np.array([token_ids[char] for char in _byte_level_alphabet()], np.int64),
        pd.Index(
            [token_ids[left] << 32 | token_ids[right] for left, right in merges],
            dtype=np.int64,
        ),
        np.array([token_ids[left + right] for left, right in merges], np.int64),
        sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        ),
    )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of `text` without truncation, or 0 if the text is null or empty.

    No BOS or EOS token is added, and a special token that appears in the text counts as one token. Rows are counted
    independently, in a single pass without a shuffle.
    """
    special_token_pattern = re.compile(
        "|".join(map(re.escape, vocabulary.special_tokens)) or "(?!)"
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        segments = [special_token_pattern.split(text) for text in decode_utf8(texts)]
        pre_tokens, segment_offsets = _pre_tokenize(list(chain.from_iterable(segments)))
        encoded = pre_tokens.dictionary_encode()
        token_counts = count_merged_tokens(encoded.dictionary.to_pylist(), vocabulary)
        cumulative_counts = np.append(
            0, np.cumsum(token_counts[encoded.indices.to_numpy()])
        )
        non_special_counts = np.diff(
            cumulative_counts[segment_offsets[np.cumsum([0, *map(len, segments)])]]
        )
        return pa.array(
            non_special_counts + [len(text_segments) - 1 for text_segments in segments]
        )

    return documents.withColumn(
        "n_tokens", apply_text_udf("text", count_batch, "bigint", BATCH_BYTES)
    )


def count_merged_tokens(pre_tokens: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in each non-empty pre-token after all BPE merges are applied."""
    no_merge_rank = len(vocabulary.merged)

    def lookup_ranks(positions: np.ndarray) -> np.ndarray:
        pair_ranks = vocabulary.pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where(pair_ranks < 0, no_merge_rank, pair_ranks).astype(np.int32)

    symbols = vocabulary.byte_symbols[np.frombuffer(b"".join(pre_tokens), np.uint8)]
    ranks = lookup_ranks(np.arange(len(symbols)))
    symbol_counts = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
    active = np.arange(len(pre_tokens))
    while len(active):
        lengths = symbol_counts[active]
        starts = np.cumsum(lengths) - lengths
        ranks[starts + lengths - 1] = no_merge_rank
        min_ranks = np.minimum.reduceat(ranks, starts)
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != no_merge_rank
        positions = _drop_overlapping_pairs(
            np.flatnonzero((ranks == target_ranks) & keep_mask)
        )
        symbols[positions] = vocabulary.merged[ranks[positions]]
        keep_mask[positions + 1] = False
        # Only the pairs on either side of a merged symbol need their rank recomputed.
        ranks[positions] = ranks[positions - 1] = -1
        active = active[min_ranks != no_merge_rank]
        symbol_counts[active] = np.add.reduceat(keep_mask, starts, dtype=np.int64)[
            min_ranks != no_merge_rank
        ]
        symbols, ranks = symbols[keep_mask], ranks[keep_mask]
        stale_positions = np.flatnonzero(ranks < 0)
        ranks[stale_positions] = lookup_ranks(stale_positions)
    return symbol_counts


def _pre_tokenize(segments: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as bytes, and the index of each segment's first pre-token followed by the total count."""
    text = "".join(segments)
    ascii_text = map_code_points(
        to_code_points(text), _ascii_equivalent, np.uint8
    ).tobytes()
    matches = [
        PRE_TOKEN_PATTERN.findall(ascii_text, *span)
        for span in pairwise(np.cumsum([0, *map(len, segments)]))
    ]
    char_offsets = np.append(
        0, np.cumsum(np.fromiter(map(len, chain.from_iterable(matches)), np.int64))
    )
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[char_offsets]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.cumsum([0, *map(len, matches)])


def _ascii_equivalent(char: str) -> int:
    """Return the code of an ASCII letter, digit, punctuation mark or tab that pre-tokenizes the same way as `char`.

    The set of letters changes with each Unicode version, so classification is delegated to the `tokenizers` library.
    """
    if char.isascii():
        return ord(char)
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return ord(
        next(
            (
                candidate
                for candidate in "x0!"
                if len(pre_tokenize(candidate + char)) == 1
            ),
            "\t",
        )
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of consecutive positions (as in `aaaa`)."""
    index = np.arange(len(positions))
    starts = find_run_starts(positions - index)
    return positions[
        (index - np.repeat(starts, np.diff(starts, append=len(positions)))) & 1 == 0
    ]


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
