"""Test model accuracy on held-out rows and detection of synthetic anomalies injected into the tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from speclake.learning import queries
from speclake.learning.attributes import PREDICTORS, predict_prices
from speclake.learning.extraction import recover_spec_values
from speclake.learning.fields import TEXT_FIELDS, find_misplaced_fields
from speclake.learning.outcomes import score_held_out_matches
from speclake.learning.segments import FEATURE_COLUMNS, cluster_devices
from speclake.learning.suspects import score_listings
from speclake.learning.token_models import fit_classifier, fit_regression
from speclake.operators.loads import split_latest_load
from speclake.schemas import DEVICE_KEY
from speclake.session import create_local_table
from speclake.sources.tables import read_table
from speclake.tournament.queries_sql import COUNTED_MATCHES
from tests.support import get_queries, sorted_rows, sql_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def devices(medium):
    return pd.read_parquet(f"{medium}/standardized_devices.parquet")


@pytest.fixture(scope="module")
def history(devices):
    return devices[devices.load_date < devices.load_date.max()]


def assert_one_prediction_per_spec(result, devices, prediction_col):
    latest = devices[devices.load_date == devices.load_date.max()]
    assert sorted(result.row_id) == sorted(latest.row_id)
    assert (
        latest.merge(result, on="row_id")
        .groupby(list(PREDICTORS), dropna=False)[prediction_col]
        .nunique()
        == 1
    ).all()


def test_price_model_beats_median_baseline(spark, medium, devices, history):
    result = to_pandas(queries.learn_price(spark, medium))
    assert_one_prediction_per_spec(result, devices, "predicted_price")
    priced = result[result.price_rupees > 0]
    median = history.price_rupees[history.price_rupees > 0].median()
    log_mae = np.log(priced.predicted_price / priced.price_rupees).abs().mean()
    assert log_mae <= 0.4 * np.log(median / priced.price_rupees).abs().mean()


def test_rating_model_beats_mean_baseline(spark, medium, devices, history):
    result = to_pandas(queries.learn_missing_ratings(spark, medium))
    assert_one_prediction_per_spec(result, devices, "predicted_rating")
    assert result.filled_rating.between(1, 5).all()
    assert (result.filled_rating == result.predicted_rating)[result.is_imputed].all()
    rated = result[~result.is_imputed]
    rmse = np.sqrt(((rated.predicted_rating - rated.filled_rating) ** 2).mean())
    assert rmse <= 0.75 * np.sqrt(
        ((history.rating.mean() - rated.filled_rating) ** 2).mean()
    )


def test_os_model_beats_majority_class_baseline(spark, medium, devices):
    result = to_pandas(queries.learn_os_family(spark, medium))
    assert_one_prediction_per_spec(result, devices, "predicted_os")
    assert "Other" not in set(result.predicted_os)
    known = result[result.mobile_os.notna() & (result.mobile_os != "Other")]
    assert (known.predicted_os != known.mobile_os).mean() <= 0.5 * (
        known.mobile_os != known.mobile_os.mode()[0]
    ).mean()


def test_field_classifier_accepts_valid_values_and_flags_misplaced_ones(spark, medium):
    result = to_pandas(queries.learn_misplaced_fields(spark, medium))
    assert set(result.column_name) == set(TEXT_FIELDS)
    assert (result.groupby("column_name").is_misplaced.mean() <= 0.1).all()

    history_df, latest_df = split_latest_load(read_table(spark, medium, "raw_devices"))
    swapped = to_pandas(
        find_misplaced_fields(
            history_df, latest_df.withColumn("storage", F.col("battery"))
        )
    )
    assert (
        swapped.predicted_column[swapped.column_name == "storage"] == "battery"
    ).mean() > 0.95


def test_clusters_are_compact_and_independent_of_partitioning(spark, medium, devices):
    result = queries.learn_device_segments(spark, medium)
    assert sorted_rows(result) == sorted_rows(
        cluster_devices(
            read_table(spark, medium, "standardized_devices").repartition(5)
        )
    )
    valid = devices[(devices[list(FEATURE_COLUMNS)] > 0).all(axis=1)].dropna(
        subset=list(DEVICE_KEY)
    )
    latest = valid.sort_values(
        ["load_date", "row_id"], ascending=[False, True]
    ).drop_duplicates(list(DEVICE_KEY))
    clustered = latest.merge(
        to_pandas(result), on=list(DEVICE_KEY), how="outer", validate="1:1"
    )
    log_features = np.log(clustered[list(FEATURE_COLUMNS)])
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assert set(clustered.segment) == {1, 2, 3, 4, 5}
    centroid_offsets = z_scores - z_scores.groupby(clustered.segment).transform("mean")
    assert (centroid_offsets**2).sum().sum() <= 0.3 * (z_scores**2).sum().sum()


def test_match_model_beats_random_baseline_without_label_leakage(spark, small):
    result = to_pandas(queries.learn_match_outcomes(spark, small)).sort_values(
        "match_number"
    )
    expected = sql_rows(
        f"SELECT match_number FROM {COUNTED_MATCHES} WHERE match_number % 5 = 0 ORDER BY 1",
        small,
    )
    assert [(number,) for number in result.match_number] == expected
    assert (
        -np.log(result.probability.where(result.a_won, 1 - result.probability)).mean()
        <= 0.65
    )

    is_held_out = F.col("match_number") % 5 == 0
    swaps = [("winner", "loser"), ("loser", "winner")]
    swapped_cols = {
        name: F.when(is_held_out, F.col(other)).otherwise(F.col(name))
        for name, other in swaps
    }
    flipped_df = (
        read_table(spark, small, "match_results")
        .withColumns(swapped_cols)
        .repartition(3)
    )
    rescored = to_pandas(
        score_held_out_matches(
            flipped_df, read_table(spark, small, "teams"), is_held_out
        )
    )
    assert list(rescored.sort_values("match_number").probability) == list(
        result.probability
    )


def test_injected_anomalies_score_above_most_valid_listings(spark, medium):
    history_df, latest_df = split_latest_load(
        read_table(spark, medium, "standardized_devices")
    )
    base_df = latest_df.where(
        "mobile_freq = '5G' AND display_height > 2000 AND price_rupees > 0"
    )
    anomalies = {
        "price": base_df.withColumn("price_rupees", F.col("price_rupees") * 10),
        "mismatch": base_df.withColumn("display_height", F.lit(160)),
        "unseen": base_df.withColumn("storage_ram", F.lit(4096)),
    }
    listings_df = latest_df.withColumn("mobile_code", F.lit("sound"))
    for name, anomaly_df in anomalies.items():
        listings_df = listings_df.unionByName(
            anomaly_df.withColumn("mobile_code", F.lit(name))
        )
    scored = dict(
        list(to_pandas(score_listings(history_df, listings_df)).groupby("mobile_code"))
    )
    assert len(scored["sound"]) == latest_df.count()
    for name in anomalies:
        assert (
            scored[name].score > scored["sound"].score.quantile(0.9)
        ).mean() > 0.9, name
    assert scored["unseen"].oddest_specs.str.startswith("storage_ram=").all()


def test_recovers_spec_values_from_formats_no_rule_matches(spark, medium):
    rows = [
        (
            -1,
            "12 GB RAM, 256 GB storage",
            "5000 - mAh Battery",
            "6.7 inches, 1080 * 2400 px, 120 Hz Display",
        ),
        (-2, "512 KB RAM", "18.5 Wh Battery", "16.5 cm Display"),
    ]
    injected_df = create_local_table(
        spark, rows, "row_id bigint, storage string, battery string, display string"
    )
    raw_df = read_table(spark, medium, "raw_devices").unionByName(
        injected_df, allowMissingColumns=True
    )
    assert sorted_rows(
        recover_spec_values(raw_df)
        .where("row_id < 0")
        .select("row_id", "attribute", "value")
    ) == [
        (-1, "battery_capacity", 5000.0),
        (-1, "display_height", 2400.0),
        (-1, "display_width", 1080.0),
        (-1, "storage_hdd", 256.0),
    ]


@pytest.mark.parametrize("query", get_queries(queries).values())
def test_edge_case_rows_produce_finite_results(spark, awkward, query):
    result = to_pandas(query(spark, awkward)).drop(
        columns=["price_rupees"], errors="ignore"
    )
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


def test_empty_training_set_raises(spark, small):
    df = read_table(spark, small, "standardized_devices")
    with pytest.raises(ValueError, match="no examples"):
        predict_prices(df.limit(0), df)


def test_models_fit_every_category_at_high_cardinality(spark):
    def fit_predict(fit, num_categories: int, label_expr: str) -> pd.DataFrame:
        train_df = spark.range(num_categories).selectExpr(
            "array(string(id), 'all') tokens", f"{label_expr} label", "999 weight"
        )
        return to_pandas(fit(train_df).predict(train_df, ["tokens"], F.col("tokens")))

    regression = fit_predict(fit_regression, 2000, "double(id % 7)")
    assert np.allclose(regression.prediction, regression.label, atol=0.01)
    classification = fit_predict(fit_classifier, 25_000, "string(id % 3)")
    assert (classification.prediction == classification.label).all()


def test_extreme_outliers_form_separate_clusters(spark):
    price_expr = (
        "CASE id WHEN 0 THEN 1e9 WHEN 1 THEN 1e17 ELSE 100 + id % 2 END AS price_rupees"
    )
    constant_exprs = [
        "DATE'2024-01-01' AS load_date",
        "'A' AS mobile_brand",
        "1 AS battery_capacity",
        "1 AS display_height",
    ]
    devices = spark.range(2000).selectExpr(
        "id AS row_id", "string(id) AS mobile_model", price_expr, *constant_exprs
    )
    assert sorted(
        to_pandas(cluster_devices(devices, segments=3)).segment.value_counts()
    ) == [1, 1, 1998]
