"""Queries that run the models on a directory of tables. Models that score the latest load never train on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.learning.attributes import impute_ratings, predict_os, predict_prices
from speclake.learning.extraction import recover_spec_values
from speclake.learning.fields import find_misplaced_fields
from speclake.learning.outcomes import score_held_out_matches
from speclake.learning.segments import cluster_devices
from speclake.learning.suspects import score_listings
from speclake.operators.loads import split_latest_load
from speclake.sources.tables import read_table


def learn_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the price of each row in the latest load from its brand and specifications."""
    return predict_prices(
        *split_latest_load(read_table(spark, sf_dir, "standardized_devices"))
    )


def learn_missing_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing and invalid ratings in the latest load."""
    return impute_ratings(
        *split_latest_load(read_table(spark, sf_dir, "standardized_devices"))
    )


def learn_os_family(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the OS family of each row in the latest load, including rows the keyword rule classified as `Other`."""
    return predict_os(
        *split_latest_load(read_table(spark, sf_dir, "standardized_devices"))
    )


def learn_misplaced_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict which column each text value in the latest raw load belongs to."""
    return find_misplaced_fields(
        *split_latest_load(read_table(spark, sf_dir, "raw_devices", spread_by="row_id"))
    )


def learn_device_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all devices into five market segments."""
    return cluster_devices(read_table(spark, sf_dir, "standardized_devices"))


def learn_match_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict win probabilities for every fifth match, training on the remaining matches."""
    matches_df = read_table(spark, sf_dir, "match_results")
    teams_df = read_table(spark, sf_dir, "teams")
    return score_held_out_matches(
        matches_df, teams_df, held_out=F.col("match_number") % 5 == 0
    )


def learn_suspect_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each row in the latest load."""
    return score_listings(
        *split_latest_load(read_table(spark, sf_dir, "standardized_devices"))
    )


def learn_spec_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover the storage, battery and display values that the parsing rules miss across all raw rows."""
    return recover_spec_values(read_table(spark, sf_dir, "raw_devices"))
