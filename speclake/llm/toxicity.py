"""Obfuscation-resistant toxicity scoring: texts are deobfuscated, then scored by a bag-of-words linear model."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.llm.arrays import (
    END,
    distinct,
    from_lists,
    from_code_points,
    to_lists,
    hash_words,
)
from speclake.llm.batches import count_keys, apply_text_udf, to_utf8
from speclake.llm.deobfuscation import CharacterModel, Decoder, fit_character_model

# Prefixes of these lengths are features alongside the full word, to generalize to forms missing from the labelled data.
STEM_LENGTHS = (4, 6, 8)
# Feature selection thresholds: the minimum odds ratio, and the chi-squared critical value at p = 0.001.
MIN_ODDS_RATIO, SIGNIFICANCE = 4.0, 10.83
# L1 and L2 regularization strengths, applied to the sum of the weights and half the sum of their squares.
LASSO, RIDGE = 0.1, 0.1
FIT_ITERATIONS = 1500


class ToxicityModel(NamedTuple):
    """Logistic model whose log odds are `bias` plus the `weights` of the `terms` found in the deobfuscated text."""

    characters: CharacterModel
    terms: pd.Index
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 200_000,
    min_term_share: float = 0.001,
) -> ToxicityModel:
    """Fit the character model on all documents and the term weights on the labelled ones.

    `labels` has columns `doc_id` and `toxic` (0 or 1). Nulls are ignored and conflicting labels resolve to 1. At most
    `max_labels` are sampled, by hash of the id. A term is selected if it is significantly more frequent in toxic texts
    and occurs in at least `min_term_share` of them. Weights are non-negative, so padding a toxic text with benign words
    cannot lower its score. If there are no toxic examples, every text scores near 0.
    """
    char_model = fit_character_model(documents)
    labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("bigint").alias("toxic")
    ).dropna()
    sample_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = sample_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    train_df = documents.select("doc_id", to_utf8("text").alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )

    terms = _select_informative_terms(train_df, char_model, min_term_share)
    decoder = Decoder(char_model)
    hits = apply_text_udf(
        "text",
        lambda texts: to_lists(_match_term_indices(texts, decoder, terms)),
        "array<bigint>",
    )
    grouped_df = (
        train_df.select(hits.alias("hits"), "toxic")
        .groupBy("hits")
        .agg(F.sum("toxic"), F.count("*"))
    )
    table = grouped_df.orderBy("hits").toArrow()
    rows = from_lists(table[0].combine_chunks())
    return ToxicityModel(
        char_model,
        terms,
        *_fit_weights(rows, table[1].to_numpy(), table[2].to_numpy(), len(terms)),
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, without truncation. Null and empty texts get the lowest score."""
    decoder = Decoder(model.characters)

    def score_batch(texts: pa.Array) -> pa.Array:
        weight_sums = np.array(
            [
                model.weights[hits].sum()
                for hits in _match_term_indices(texts, decoder, model.terms)
            ]
        )
        return pa.array(_sigmoid(model.bias + weight_sums))

    return apply_text_udf(text, score_batch, "double")


def normalize_text(text: Column | str, char_model: CharacterModel) -> Column:
    """Return the deobfuscated, lowercase, single-spaced text used for scoring. Null becomes an empty string."""
    decoder = Decoder(char_model)

    def normalize_batch(texts: pa.Array) -> pa.Array:
        decoded_texts = from_code_points(decoder.restore(texts)).split(chr(END))[:-1]
        return pa.array([" ".join(decoded.split()) for decoded in decoded_texts])

    return apply_text_udf(text, normalize_batch, "string")


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `threshold`. Rows are scored independently."""
    scored_df = documents.withColumn("score", toxicity_score("text", model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, without adding columns."""
    return documents.where(toxicity_score("text", model) < threshold)


def _extract_term_hashes(texts: pa.Array, decoder: Decoder) -> list[np.ndarray]:
    """Return the distinct word and stem hashes of each deobfuscated text. The lowest bit of each hash is 0."""
    return [
        distinct(hashes << 1).view(np.int64)
        for hashes in hash_words(decoder.restore(texts), STEM_LENGTHS)
    ]


def _match_term_indices(
    texts: pa.Array, decoder: Decoder, terms: pd.Index
) -> list[np.ndarray]:
    """Return, for each text, the indices in `terms` of the terms it contains."""
    hashes = _extract_term_hashes(texts, decoder)
    indices = np.split(
        terms.get_indexer(np.concatenate(hashes)),
        np.cumsum([len(row) for row in hashes[:-1]]),
    )
    return [row[row >= 0] for row in indices]


def _select_informative_terms(
    train_df: DataFrame, char_model: CharacterModel, min_share: float
) -> pd.Index:
    decoder = Decoder(char_model)

    def encode_term_labels(batch: pa.RecordBatch) -> np.ndarray:
        term_hashes = _extract_term_hashes(batch["text"], decoder)
        return np.concatenate(
            [
                hashes | label
                for hashes, label in zip(term_hashes, batch["toxic"].to_pylist())
            ]
        )

    num_texts, num_toxic = train_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (num_toxic + 0.5) / (num_texts + 1)
    is_toxic = F.col("key").bitwiseAND(1)
    counts_df = count_keys(train_df, encode_term_labels).groupBy(
        (F.col("key") - is_toxic).alias("term")
    )
    counts_df = counts_df.agg(
        F.sum("count").alias("texts"), F.sum(is_toxic * F.col("count")).alias("toxic")
    )
    residual = F.col("toxic") - base_rate * F.col("texts")
    variance = (
        base_rate
        * (1 - base_rate)
        * F.col("texts")
        * (1 - F.col("texts") / (num_texts + 1))
    )
    is_frequent = F.col("toxic") >= max(2.0, min_share * num_toxic)
    has_high_odds = F.col("toxic") * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * (
        F.col("texts") - F.col("toxic")
    )
    selected_df = counts_df.where(
        is_frequent & has_high_odds & (residual > F.sqrt(SIGNIFICANCE * variance))
    )
    return pd.Index(np.sort(selected_df.select("term").toArrow()["term"].to_numpy()))


def _fit_weights(
    rows: list[np.ndarray], positives: np.ndarray, totals: np.ndarray, num_terms: int
) -> tuple[np.ndarray, float]:
    """Logistic regression with non-negative weights, by accelerated projected gradient descent.

    Of `texts[i]` examples that have exactly the terms `rows[i]`, `toxic[i]` are toxic.
    """
    # Ten pseudo-examples with no terms, 1% toxic, keep the bias finite. The bias is fitted as a term in every row.
    rows, positives, totals = (
        [*rows, np.empty(0, np.int64)],
        np.append(positives, 0.1),
        np.append(totals, 10.0),
    )
    lengths = np.array([len(row) + 1 for row in rows])
    row_ids = np.repeat(np.arange(len(rows)), lengths)
    term_ids = np.concatenate([np.append(row, num_terms) for row in rows])
    is_weight = np.arange(num_terms + 1) < num_terms
    curvature = (
        np.bincount(term_ids, (totals * lengths)[row_ids], num_terms + 1) / 4 + RIDGE
    )
    weights = lookahead = np.zeros(num_terms + 1)
    for step in range(FIT_ITERATIONS):
        errors = (
            totals * _sigmoid(np.bincount(row_ids, lookahead[term_ids])) - positives
        )
        gradient = np.bincount(term_ids, errors[row_ids], num_terms + 1) + is_weight * (
            LASSO + RIDGE * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_weight, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:-1], float(weights[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
