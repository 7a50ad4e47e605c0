"""Linear models over rows whose features are an array of `tokens`.

Duplicate examples are first aggregated into one weighted row. Both model types are then fitted from exact sums, so
training is deterministic and takes a fixed number of passes. The weights of every training token are stored in a table
that is joined to the input at prediction time. Out-of-vocabulary tokens are ignored, so every row gets a prediction.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import quantize
from speclake.operators.joins import join_lookup
from speclake.session import collect_bounded, shuffle_partitions
from speclake.sources.scratch import materialize, release

MAX_LABELS = 1000
# Regression collects one sum per pair of co-occurring tokens. Exceeding this limit raises an error.
MAX_TOKEN_PAIRS = 20_000_000

# L2 regularization strength, in units of row weight, and additive smoothing for the naive Bayes counts.
RIDGE_PENALTY = 2.0
SMOOTHING = 0.1

# Key of the intercept token, which is added to every example. It sorts before all other keys.
INTERCEPT_KEY = -(2**63)


@dataclass(frozen=True)
class TokenModel:
    """A regression model or, if `labels` is set, a classifier with one score per label.

    `weights` has one row per hashed `token`, with a `weights` array that is added to `intercepts` to get the scores.
    """

    weights: DataFrame
    intercepts: Sequence[float]
    labels: list[str] | None = None

    def predict(
        self, df: DataFrame, input_columns: Sequence[str], tokens: Column
    ) -> DataFrame:
        """Add `prediction` and, for a classifier, its `confidence` from 0 to 1.

        `tokens` must be derived from `input_columns`. Each distinct combination of input values is scored once.
        """
        join_key = F.struct(*input_columns).alias("_inputs")
        distinct_inputs = (
            df.select(*input_columns)
            .distinct()
            .select(join_key, _hash_tokens(tokens), F.monotonically_increasing_id())
        )
        distinct_inputs = materialize(distinct_inputs.toDF("_inputs", "tokens", "case"))
        exploded = distinct_inputs.select(
            "case", F.explode_outer("tokens").alias("token")
        )
        scores = [
            F.zeroifnull(F.sum(quantize(F.col("weights")[i], 30))) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        scored = (
            join_lookup(exploded, self.weights, ["token"], "left")
            .groupBy("case")
            .agg(F.array(*scores).alias("scores"))
        )
        predictions = materialize(
            distinct_inputs.join(scored, "case").select(
                "_inputs", *self._outcome(F.col("scores"))
            )
        )
        release(distinct_inputs)
        return join_lookup(
            df.select("*", join_key), predictions, ["_inputs"], "left"
        ).drop("_inputs")

    def with_known(self, df: DataFrame, output_column: str, token: Column) -> DataFrame:
        """Add a boolean column indicating whether `token` is in the training vocabulary."""
        vocabulary = self.weights.select(
            F.col("token").alias("_token"), F.lit(True).alias(output_column)
        )
        flagged = join_lookup(
            df.withColumn("_token", F.xxhash64(token)), vocabulary, ["_token"], "left"
        )
        return flagged.fillna(False, [output_column]).drop("_token")

    def _outcome(self, scores: Column) -> list[Column]:
        if self.labels is None:
            return [scores[0].alias("prediction")]
        max_score = F.array_max(scores)
        label = F.element_at(
            F.lit(self.labels), F.array_position(scores, max_score).cast("int")
        )
        softmax_denominator = F.aggregate(
            scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
        return [
            label.alias("prediction"),
            (1 / softmax_denominator).alias("confidence"),
        ]


def fit_regression(examples: DataFrame) -> TokenModel:
    """Fit a ridge regression on rows with a few dozen `tokens`, a numeric `label` and a `weight`."""
    spark = examples.sparkSession
    token_hashes = F.sort_array(
        F.array_append(_hash_tokens(F.col("tokens")), INTERCEPT_KEY)
    )
    hashed = examples.withColumn("tokens", token_hashes).repartition(
        shuffle_partitions(spark), "tokens"
    )
    exploded = hashed.select("*", F.posexplode("tokens").alias("index", "first"))
    pairs = exploded.withColumn(
        "second", F.explode(F.slice("tokens", F.col("index") + 1, F.size("tokens")))
    )
    pair_sums = pairs.groupBy("first", "second").agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    )
    table = (
        pair_sums.limit(MAX_TOKEN_PAIRS + 1)
        .toArrow()
        .sort_by([("first", "ascending"), ("second", "ascending")])
    )
    if not table.num_rows:
        raise ValueError("There are no examples to learn from.")
    if table.num_rows > MAX_TOKEN_PAIRS:
        raise ValueError(
            f"Expected at most {MAX_TOKEN_PAIRS:,} pairs of tokens, but found more."
        )

    first, second, cooccurrences, label_sums = (
        column.to_numpy() for column in table.columns
    )
    tokens = first[first == second]
    targets = label_sums[first == second]
    weights = _solve_ridge(
        tokens.searchsorted(first), tokens.searchsorted(second), cooccurrences, targets
    )
    weights_df = spark.createDataFrame(
        pa.table({"token": tokens[1:], "weights": weights[1:]})
    )
    return TokenModel(
        weights_df.withColumn("weights", F.array("weights")), [float(weights[0])]
    )


def fit_classifier(examples: DataFrame) -> TokenModel:
    """Fit a multinomial naive Bayes classifier on rows with `tokens`, a string `label` and a `weight`."""
    exploded = examples.withColumn(
        "token", F.explode(F.array_append(_hash_tokens(F.col("tokens")), INTERCEPT_KEY))
    )
    counts = materialize(
        exploded.groupBy("token", "label").agg(F.sum("weight").alias("count"))
    )
    is_token = F.col("token") != INTERCEPT_KEY
    count = F.col("count")
    aggregations = [
        F.sum(F.when(~is_token, count)).alias("rows"),
        F.sum(count * is_token.cast("int")).alias("held"),
    ]
    label_stats = sorted(
        collect_bounded(
            counts.groupBy("label").agg(*aggregations), MAX_LABELS, "labels"
        )
    )
    if not label_stats:
        raise ValueError("There are no examples to learn from.")

    token_counts = counts.where(is_token)
    vocabulary_size = token_counts.select("token").distinct().count()

    def log_likelihood(label: str, total_tokens: int) -> Column:
        count_in_label = F.zeroifnull(F.sum(F.when(F.col("label") == label, count)))
        return F.log(
            (count_in_label + SMOOTHING) / (total_tokens + SMOOTHING * vocabulary_size)
        )

    log_likelihoods = F.array(
        *[log_likelihood(row.label, row.held) for row in label_stats]
    )
    weights = materialize(
        token_counts.groupBy("token").agg(log_likelihoods.alias("weights"))
    )
    release(counts)
    return TokenModel(
        weights,
        [math.log(row.rows + SMOOTHING) for row in label_stats],
        [row.label for row in label_stats],
    )


def _hash_tokens(tokens: Column) -> Column:
    return F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))


def _solve_ridge(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve the sparse normal equations, given as an upper triangle, with preconditioned conjugate gradients."""
    size, on_diagonal = len(targets), rows == columns
    diagonal = values[on_diagonal] + RIDGE_PENALTY * (np.arange(size) > 0)
    rows, columns, values = (
        rows[~on_diagonal],
        columns[~on_diagonal],
        values[~on_diagonal],
    )

    def matvec(vector: np.ndarray) -> np.ndarray:
        off_diagonal = np.bincount(rows, values * vector[columns], size) + np.bincount(
            columns, values * vector[rows], size
        )
        return off_diagonal + diagonal * vector

    solution = np.zeros(size)
    residual = targets.astype(float)
    direction = targets / diagonal
    error = initial_error = residual @ direction
    while error > 1e-20 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
