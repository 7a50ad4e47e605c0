"""Benchmark decontamination by greedy string tiling, which detects a test item even if its passages were reordered.

Every tile consists of *seeds*, word n-grams of length `min_match`. Documents and items are joined on their seeds, and
each pair that shares enough of them is tiled. Only document words that belong to a candidate seed are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.llm.arrays import (
    distinct,
    to_normalized_code_points,
    from_lists,
    to_lists,
    rolling_hashes,
    hash_words,
)
from speclake.llm.batches import (
    Columns,
    map_batches,
    split_text_batches,
    text_key,
    to_utf8,
)
from speclake.llm.sieve import join_findings, unpack_documents
from speclake.llm.tiling import greedy_string_tiling
from speclake.operators.joins import HotKeys, join_lookup
from speclake.sources.scratch import materialize, materialize_result

# Tasks prefilter seeds with a Bloom filter of at most this many 64-bit words (32 MB). Saturating the filter only
# lets more false positives through to the exact join.
MAX_FILTER_WORDS = 1 << 22
TILES_TYPE = "array<struct<doc_start: bigint, item_start: bigint, length: bigint>>"


class Tiling(NamedTuple):
    """A document leaks an item if tiles of `min_match` words or more cover at least `threshold` of the item's words.

    Words are lowercased runs of letters and digits. Items with fewer than `min_match` words never match.
    """

    min_match: int = 4
    threshold: float = 0.5


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Add a `contaminated` flag and the `item_id`, `coverage` and `tiles` of the leaked item with the highest coverage.

    `benchmark` must have `item_id` and `text` columns. Tile offsets are zero-based word positions, and texts are never
    truncated. Coverage ties go to the smallest item id. Clean documents get coverage 0 and null `item_id` and `tiles`.
    Null and empty texts are clean, as is every document if the benchmark is empty. Results depend only on the text,
    so duplicates are tiled once.
    """
    joined = join_findings(
        documents,
        text_key("text"),
        _materialize_best_leaks(documents, benchmark, tiling),
    )
    match_cols = {name: F.col(name) for name in ("item_id", "tiles")}
    flag_cols = {
        "contaminated": F.col("coverage").isNotNull(),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
    }
    return unpack_documents(joined, flag_cols | match_cols)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return the rows that `flag_contamination` considers clean, unchanged."""
    leaks = _materialize_best_leaks(documents, benchmark, tiling).select(
        "text_key", "coverage"
    )
    return unpack_documents(
        join_findings(documents, text_key("text"), leaks).where(
            F.col("coverage").isNull()
        ),
        {},
    )


def _materialize_best_leaks(
    documents: DataFrame, benchmark: DataFrame, tiling: Tiling
) -> DataFrame:
    if tiling.min_match < 1 or not 0 < tiling.threshold <= 1:
        raise ValueError(
            "Tiling needs a positive minimum match and a threshold in (0, 1]."
        )
    return materialize_result(lambda: _find_leaks(documents, benchmark, tiling))


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, tiling: Tiling
) -> DataFrame:
    items = materialize(_prepare_benchmark_items(benchmark, tiling.min_match))
    excerpts = materialize(
        _extract_excerpts(
            documents, _build_seed_bloom_filter(items), tiling.min_match
        ).dropDuplicates(["text_key"])
    )
    pairs = materialize(_find_candidate_pairs(excerpts, items, tiling))
    with_words = join_lookup(pairs, excerpts.drop("seeds"), ["text_key"])
    hot_items = HotKeys(pairs, ["item_key"])
    with_words = join_lookup(
        with_words, items.drop("seeds"), ["item_key"], hot=hot_items, salt_by="text_key"
    )
    leaks = _compute_tile_coverage(with_words, tiling.min_match).where(
        F.col("coverage") >= tiling.threshold
    )
    sort_key = F.struct(
        -F.col("coverage"), F.col("item_id").isNull(), "item_id", "tiles"
    )
    best_leaks = leaks.groupBy("text_key").agg(
        F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias("best")
    )
    return best_leaks.select("text_key", "best.*")


def _tokenize(texts: pa.Array) -> list[np.ndarray]:
    return hash_words(to_normalized_code_points(texts, str.isalnum))


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Compute the word hashes and seeds of each distinct benchmark text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _tokenize(batch["text"])
            seeds = [
                distinct(rolling_hashes(item_words, min_match)) for item_words in words
            ]
            yield batch["item_key"], batch["item_id"], to_lists(words), to_lists(seeds)

    texts = benchmark.groupBy(to_utf8("text").alias("text")).agg(
        F.min(F.col("item_id").cast("bigint")).alias("item_id")
    )
    schema = (
        "item_key binary, item_id bigint, item_words array<bigint>, seeds array<bigint>"
    )
    return map_batches(
        texts.withColumn("item_key", text_key("text")), process_batches, schema
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of a single 64-bit word."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    num_words = min(2 << seeds.count().bit_length(), MAX_FILTER_WORDS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (8, 16, 24)
        )
    )
    nonzero_words = (
        seeds.groupBy(F.shiftrightunsigned("seed", 32) % num_words)
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    filter_words = np.zeros(num_words, np.int64)
    filter_words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return filter_words.view(np.uint64)


def _extract_excerpts(
    documents: DataFrame, seed_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Extract each text's `seeds` that pass the Bloom filter, with the `words` they cover and their `positions`.

    Texts with no such seeds are dropped.
    """

    def extract_excerpt(
        words: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        seeds = rolling_hashes(words, min_match)
        blocks = seed_filter[(seeds >> 32).view(np.int64) & (len(seed_filter) - 1)]
        starts = np.flatnonzero(
            blocks >> (seeds >> 8 & 63)
            & blocks >> (seeds >> 16 & 63)
            & blocks >> (seeds >> 24 & 63)
            & 1
        )
        if not len(starts):
            return None
        positions = distinct((starts[:, None] + np.arange(min_match)).ravel())
        # Replace each omitted range with a sentinel word that matches no item, so that no tile spans the gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        return (
            distinct(seeds[starts]),
            np.insert(words[positions], gaps, 0),
            np.insert(positions, gaps, -1),
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            excerpts = [
                extract_excerpt(words)
                for chunk in split_text_batches([batch])
                for words in _tokenize(chunk["text"])
            ]
            if matched_rows := [row for row, excerpt in enumerate(excerpts) if excerpt]:
                yield batch["text_key"].take(matched_rows), *map(
                    to_lists, zip(*filter(None, excerpts))
                )

    texts = documents.select(
        text_key("text").alias("text_key"), to_utf8("text").alias("text")
    )
    schema = "text_key binary, seeds array<bigint>, words array<bigint>, positions array<bigint>"
    return map_batches(texts, process_batches, schema)


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, tiling: Tiling
) -> DataFrame:
    """Return the (text, item) pairs that share enough seeds to possibly reach the coverage threshold."""
    text_seeds = excerpts.select("text_key", F.explode("seeds").alias("seed"))
    probes = materialize(
        _select_probe_seeds(
            items, materialize(text_seeds.groupBy("seed").count()), tiling
        )
    )
    match_counts = (
        join_lookup(text_seeds, probes, ["seed"])
        .groupBy("text_key", "item_key", "needed")
        .count()
    )
    return match_counts.where(F.col("count") >= F.col("needed")).select(
        "text_key", "item_key"
    )


def _select_probe_seeds(
    items: DataFrame, frequencies: DataFrame, tiling: Tiling
) -> DataFrame:
    """Select each item's `seed` join keys and the number of matches `needed` for a leak.

    A common phrase would cause a many-to-many join explosion. To avoid it, an item's most frequent seeds, covering up
    to half of the words required for a leak, are excluded from the join and assumed to match every text. This
    introduces no false negatives.
    """
    seed_length = tiling.min_match

    def select_item_probes(
        words: np.ndarray, matched_seeds: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, int]:
        seeds = rolling_hashes(words.view(np.uint64), seed_length).view(np.int64)
        count_by_seed = dict(zip(matched_seeds.tolist(), counts.tolist()))
        starts = sorted(
            np.flatnonzero(np.isin(seeds, matched_seeds)),
            key=lambda start: count_by_seed[seeds[start]],
        )
        required_words = tiling.threshold * len(words)
        assumed_covered = set()
        while starts and len(assumed_covered) + seed_length <= required_words / 2:
            start = starts.pop()
            assumed_covered.update(range(start, start + seed_length))
        return seeds[starts], int(required_words - len(assumed_covered)) // seed_length

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            seeds, min_seed_matches = zip(
                *map(select_item_probes, *map(from_lists, batch.columns[1:]))
            )
            yield batch["item_key"], min_seed_matches, to_lists(seeds)

    seed_counts = join_lookup(
        items.select("item_key", F.explode("seeds").alias("seed")),
        frequencies,
        ["seed"],
    )
    seeds_by_item = seed_counts.groupBy("item_key").agg(
        F.collect_list(F.struct("seed", "count")).alias("found")
    )
    input_df = items.join(seeds_by_item, "item_key").select(
        "item_key", "item_words", "found.seed", "found.count"
    )
    probes = map_batches(
        input_df, process_batches, "item_key binary, needed bigint, seeds array<bigint>"
    )
    return probes.select("item_key", "needed", F.explode("seeds").alias("seed"))


def _compute_tile_coverage(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_pair(
        words: np.ndarray, positions: np.ndarray, item_words: np.ndarray
    ) -> tuple[float, list[tuple]]:
        tiles = greedy_string_tiling(
            words.view(np.uint64), item_words.view(np.uint64), min_match
        )
        document_tiles = sorted(
            (int(positions[start]), item_start, length)
            for start, item_start, length in tiles
        )
        return sum(tile.length for tile in tiles) / len(item_words), document_tiles

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["text_key"], batch["item_id"], *zip(
                *map(tile_pair, *map(from_lists, batch.columns[2:]))
            )

    input_df = pairs.select("text_key", "item_id", "words", "positions", "item_words")
    return map_batches(
        input_df,
        process_batches,
        f"text_key binary, item_id bigint, coverage double, tiles {TILES_TYPE}",
    )
