"""Anomaly scoring of listings, based on how far their price and specifications deviate from historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import positive_or_null
from speclake.learning.attributes import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    fit_price_model,
    log_bucket,
    with_predicted_price,
)
from speclake.operators.joins import join_lookup
from speclake.session import map_concurrently, shuffle_partitions
from speclake.sources.scratch import materialize

FEATURE_COLUMNS = (*PREDICTORS, "mobile_os")

# Lower bound on the mean prediction error: prices are not expected to be predictable to better than 1%.
MIN_PRICE_ERROR = 0.01


def score_listings(history: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each row's anomaly `score` as the sum of two natural-log-based components. Higher is more anomalous.

    `price_surprise` is the absolute log error against `predicted_price`, divided by the mean error on `history`.
    `spec_surprise` is the log ratio of the expected to the observed count in `history` of the row's `oddest_specs`,
    its most anomalous feature value or pair of values. Missing values do not contribute to the score.
    """
    price_scores, spec_scores = map_concurrently(
        history.sparkSession,
        lambda score_fn: score_fn(history, devices),
        [_with_price_anomaly_score, _compute_spec_anomaly_scores],
    )
    price_score, spec_score = (
        F.round(F.zeroifnull(name), 4) for name in ("price_surprise", "spec_surprise")
    )
    return join_lookup(
        price_scores.withColumn("specs", F.struct(*FEATURE_COLUMNS)),
        spec_scores,
        ["specs"],
        "left",
    ).select(
        "row_id",
        "mobile_code",
        "price_rupees",
        "predicted_price",
        price_score.alias("price_surprise"),
        "oddest_specs",
        spec_score.alias("spec_surprise"),
        F.round(price_score + spec_score, 4).alias("score"),
    )


def _with_price_anomaly_score(history: DataFrame, devices: DataFrame) -> DataFrame:
    model = fit_price_model(history)
    abs_log_error = F.abs(
        F.log(positive_or_null(F.col("price_rupees")) / F.col("predicted_price"))
    )
    mean_error = max(
        with_predicted_price(history, model).agg(F.avg(abs_log_error)).first()[0],
        MIN_PRICE_ERROR,
    )
    return with_predicted_price(devices, model).withColumn(
        "price_surprise", abs_log_error / mean_error
    )


def _compute_spec_anomaly_scores(history: DataFrame, devices: DataFrame) -> DataFrame:
    distinct_specs = devices.select(*FEATURE_COLUMNS).distinct()
    profiles = distinct_specs.select(
        F.struct(*FEATURE_COLUMNS).alias("specs"), _feature_tokens().alias("traits")
    )
    return materialize(
        _find_most_anomalous_pairs(profiles, _count_feature_pairs(history))
    )


def _feature_tokens() -> Column:
    """Encode non-null features as `column=value` tokens, replacing positive numbers with their `log_bucket` range."""

    def bucketize(name: str) -> Column:
        if name not in NUMERIC_PREDICTORS:
            return F.col(name).cast("string")
        low, high = (
            F.rint(F.pow(2.0, (log_bucket(name, 3) + offset) / 3) * 10) / 10
            for offset in (0, 1)
        )
        return F.coalesce(F.concat(low, F.lit(".."), high), F.col(name).cast("string"))

    return F.array_compact(
        F.array(
            *[F.concat(F.lit(f"{name}="), bucketize(name)) for name in FEATURE_COLUMNS]
        )
    )


def _explode_feature_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each feature token (`first`) with itself and every later token (`second`); at most 171 pairs per row."""
    repartitioned = profiles.repartition(
        shuffle_partitions(profiles.sparkSession), "traits"
    )
    exploded = repartitioned.select(
        "*", F.posexplode_outer("traits").alias("index", "first")
    )
    return exploded.withColumn(
        "second", F.explode(F.slice("traits", F.col("index") + 1, F.size("traits")))
    )


def _count_feature_pairs(history: DataFrame) -> DataFrame:
    """Count the rows (`seen`) that contain each feature token and each pair of tokens."""
    profiles = (
        history.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(_feature_tokens().alias("traits"), "count")
    )
    return materialize(
        _explode_feature_pairs(profiles)
        .groupBy("first", "second")
        .agg(F.sum("count").alias("seen"))
    )


def _find_most_anomalous_pairs(
    profiles: DataFrame, pair_counts: DataFrame
) -> DataFrame:
    """For each `specs` value, return the token or token pair that falls furthest below its expected count, if any."""
    is_single = F.col("first") == F.col("second")
    token_counts = pair_counts.where(is_single).select("first", "seen")
    column_name = F.substring_index("first", "=", 1).alias("column_name")
    column_stats = materialize(
        token_counts.groupBy(column_name).agg(
            F.avg("seen").alias("typical"), F.sum("seen").alias("rows")
        )
    )

    pairs = join_lookup(
        _explode_feature_pairs(profiles).select("*", column_name),
        column_stats,
        ["column_name"],
    )
    pairs = join_lookup(pairs, pair_counts, ["first", "second"], "left")
    for side in ("first", "second"):
        pairs = join_lookup(
            pairs, token_counts.toDF(side, f"{side}_seen"), [side], "left"
        )
    expected_count = F.col("first_seen") / F.col("rows") * F.col("second_seen")
    score = F.log(
        (F.when(is_single, F.col("typical")).otherwise(expected_count) + 1)
        / (F.zeroifnull("seen") + 1)
    )
    description = F.when(is_single, F.col("first")).otherwise(
        F.concat_ws(" with ", "first", "second")
    )
    top_anomaly = F.max(
        F.struct(score.alias("spec_surprise"), description.alias("oddest_specs"))
    )
    return (
        pairs.where(score > 0)
        .groupBy("specs")
        .agg(top_anomaly.alias("worst"))
        .select("specs", "worst.*")
    )
