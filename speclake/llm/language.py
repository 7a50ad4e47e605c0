"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored bit-sliced: each
cell holds one bit per language, so the AND of an n-gram's cells is a bitmask of the languages that contain it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.llm.arrays import (
    END,
    SPACE,
    to_normalized_code_points,
    mix,
    rolling_hashes,
)
from speclake.llm.batches import count_keys, apply_text_udf, to_utf8
from speclake.session import collect_bounded
from speclake.sources.scratch import materialize, release

UNDETERMINED = "und"
NGRAM_SIZES = (2, 4)
NUM_BLOOM_HASHES = 3
# During counting, the low byte of an n-gram's hash stores its language index. Bloom probes use the higher bits.
MAX_LANGUAGES = 256
FIRST_CELL_SHIFT, STRIDE_SHIFT = 8, 36


class LanguageFilters(NamedTuple):
    """Bit `i % 8` of `slices[i // 8, cell]` belongs to the Bloom filter of `languages[i]`."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    documents: DataFrame,
    *,
    cell_bits: int = 21,
    min_share: float = 2e-6,
    rival_ratio: float = 0.25
) -> LanguageFilters:
    """Fit one Bloom filter per language on the full `text` of all documents with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least `min_share` and
    at least `rival_ratio` times its relative frequency in any other language. Without these thresholds, quotations
    and mislabelled documents in a large corpus would put every n-gram into every filter. The model uses 2^`cell_bits`
    bits per language, regardless of corpus size.
    """
    labelled_docs = documents.select(
        to_utf8("text").alias("text"), F.col("lang").cast("string")
    ).dropna(subset="lang")
    language_rows = collect_bounded(
        labelled_docs.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows)

    def extract_tagged_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.uint64)
        )
        return np.concatenate(
            [
                hashes >> 8 << 8 | language_ids[row_indices]
                for hashes, row_indices in _hash_ngrams(batch["text"])
            ]
        )

    counts = materialize(
        count_keys(labelled_docs, extract_tagged_ngrams).withColumn(
            "language", F.col("key").bitwiseAND(255)
        )
    )
    slices = _build_bit_sliced_filters(
        _select_characteristic_ngrams(counts, min_share, rival_ratio),
        len(languages),
        1 << cell_bits,
    )
    release(counts)
    fill_ratios = [
        np.count_nonzero(slices[i // 8] & (1 << i % 8)) / slices.shape[1]
        for i in range(len(languages))
    ]
    return LanguageFilters(languages, slices, np.array(fill_ratios) ** NUM_BLOOM_HASHES)


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language matching the most n-grams of the full `text`, and `score`, the fraction matched.

    Hit rates are corrected for each filter's false positive rate, so a saturated filter has no advantage. Ties go to
    the first language in code point order. Null texts and texts without letters get `und` and 0, as does every text
    if the model has no languages. Predictions depend only on the text, so duplicate rows and null ids need no special
    handling.
    """

    def predict_languages(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if filters.languages:
            hits, totals = _count_hits(texts, filters)
            has_ngrams = totals > 0
            fp_rates = filters.false_positive_rates
            hit_rates = (
                hits[has_ngrams] / totals[has_ngrams, None] - fp_rates
            ) / np.maximum(1 - fp_rates, 1e-9)
            labels[has_ngrams] = np.array(filters.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_ngrams] = hit_rates.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )

    prediction = apply_text_udf(
        "text", predict_languages, "language string, score double"
    )
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the texts' n-gram hashes and the row index of each hash."""
    code_points = to_normalized_code_points(texts, str.isalpha)
    code_points = code_points[
        np.append(True, (code_points[1:] != SPACE) | (code_points[:-1] != SPACE))
    ]
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.flatnonzero(code_points == END), prepend=-1)
    )
    for size in NGRAM_SIZES:
        within_row = row_indices[:-size] == row_indices[size:]
        yield mix(rolling_hashes(code_points[:-1], size)[within_row]), row_indices[
            :-size
        ][within_row]


def _select_characteristic_ngrams(
    counts: DataFrame, min_share: float, rival_ratio: float
) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    shares = counts.join(F.broadcast(totals), "language").withColumn(
        "share", F.col("count") / F.col("total")
    )
    max_share = F.max("share").over(Window.partitionBy(F.shiftright("key", 8)))
    frequent_ngrams = shares.where(F.col("share") >= min_share).withColumn(
        "highest", max_share
    )
    return frequent_ngrams.where(F.col("share") >= rival_ratio * F.col("highest"))


def _build_bit_sliced_filters(
    ngrams: DataFrame, num_languages: int, num_cells: int
) -> np.ndarray:
    first_cell = F.shiftrightunsigned("key", FIRST_CELL_SHIFT)
    stride = F.shiftrightunsigned("key", STRIDE_SHIFT)
    cell_indices = F.array(
        *[
            (first_cell + probe * stride) % num_cells
            for probe in range(NUM_BLOOM_HASHES)
        ]
    )
    masks = (
        ngrams.select("language", F.explode(cell_indices).alias("cell"))
        .groupBy(
            (F.shiftright("language", 3) * num_cells + F.col("cell")).alias("place")
        )
        .agg(
            F.bit_or(F.expr("shiftleft(1, int(language % 8))"))
            .cast("smallint")
            .alias("mask")
        )
        .toArrow()
    )
    slices = np.zeros((-(-num_languages // 8), num_cells), np.uint8)
    slices.put(masks["place"].to_numpy(), masks["mask"].to_numpy())
    return slices


def _count_hits(
    texts: pa.Array, filters: LanguageFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    num_rows, (num_planes, num_cells) = len(texts), filters.slices.shape
    mask_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    hits = np.zeros((num_rows, num_planes, 8))
    totals = np.zeros(num_rows)
    for hashes, row_indices in _hash_ngrams(texts):
        first_cell, stride = (hashes >> FIRST_CELL_SHIFT).view(np.int64), (
            hashes >> STRIDE_SHIFT
        ).view(np.int64)
        cell_indices = [
            (first_cell + probe * stride) & (num_cells - 1)
            for probe in range(NUM_BLOOM_HASHES)
        ]
        for plane, bitmasks in enumerate(filters.slices):
            masks = np.bitwise_and.reduce(
                [bitmasks.take(cell) for cell in cell_indices]
            )
            histogram = np.bincount(
                row_indices * 256 + masks, minlength=num_rows * 256
            ).reshape(num_rows, 256)
            hits[:, plane] += histogram @ mask_to_bits
        totals += histogram.sum(axis=1)
    return hits.reshape(num_rows, -1)[:, : len(filters.languages)], totals
