"""Predict a device's price, rating and operating system from its brand and specifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from speclake.functions.specs import validate_rating
from speclake.functions.values import clamp, quantize, positive_or_null
from speclake.learning.token_models import TokenModel, fit_classifier, fit_regression
from speclake.schemas import ATTRIBUTE_TYPES, SPEC_COLUMNS

PREDICTORS = ("mobile_brand", *SPEC_COLUMNS)
NUMERIC_PREDICTORS = tuple(
    name for name in SPEC_COLUMNS if isinstance(ATTRIBUTE_TYPES[name], NumericType)
)


def log_bucket(number: Column | str, buckets_per_doubling: int = 3) -> Column:
    """Return the log-scale bucket index of a number, or null if it is not positive."""
    return F.floor(F.log2(number) * buckets_per_doubling)


def spec_tokens() -> Column:
    """Build feature tokens: one for each predictor's exact value or null, plus a log bucket for each numeric one.

    Stored numbers have no units (64 MB and 64 GB both parse as 64), so they are treated as categorical features.
    The log buckets let the model generalize from nearby values to unseen ones.
    """
    value_tokens = [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in PREDICTORS
    ]
    bucket_tokens = [
        F.concat_ws("~", F.lit(name), log_bucket(name).cast("string"))
        for name in NUMERIC_PREDICTORS
    ]
    return F.array(*value_tokens, *bucket_tokens).alias("tokens")


def fit_price_model(history_df: DataFrame) -> TokenModel:
    """Fit a regression on the log of positive prices, where brand and feature premiums are additive."""
    return _fit_numeric_target(
        history_df, F.log(positive_or_null(F.col("price_rupees")))
    )


def with_predicted_price(devices_df: DataFrame, model: TokenModel) -> DataFrame:
    """Add a `predicted_price` column with a minimum of one rupee."""
    price = F.greatest(F.round(F.exp("prediction"), 2), F.lit(1.0))
    return _predict(model, devices_df).select(
        *devices_df.columns, price.alias("predicted_price")
    )


def predict_prices(history_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Return each row's stored price and the price predicted by a model trained on `history_df`."""
    return with_predicted_price(devices_df, fit_price_model(history_df)).select(
        "row_id", "price_rupees", "predicted_price"
    )


def impute_ratings(history_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Predict each row's rating, using it in `filled_rating` only where the stored rating is null or invalid."""
    valid_rating = validate_rating(F.col("rating"))
    predicted_rating = F.round(clamp(F.col("prediction"), 1.0, 5.0), 3)
    return _predict(_fit_numeric_target(history_df, valid_rating), devices_df).select(
        "row_id",
        valid_rating.isNull().alias("is_imputed"),
        predicted_rating.alias("predicted_rating"),
        F.coalesce(valid_rating, predicted_rating).alias("filled_rating"),
    )


def predict_os(history_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Return each row's stored and predicted OS. The classes are those seen in `history_df`, excluding `Other`."""
    grouped = history_df.where(F.col("mobile_os") != "Other").groupBy(
        *PREDICTORS, F.col("mobile_os").alias("label")
    )
    model = fit_classifier(
        grouped.agg(F.count("*").alias("weight")).select(
            spec_tokens(), "label", "weight"
        )
    )
    return _predict(model, devices_df).select(
        "row_id", "mobile_os", F.col("prediction").alias("predicted_os")
    )


def _fit_numeric_target(history_df: DataFrame, target: Column) -> TokenModel:
    grouped = history_df.where(target.isNotNull()).groupBy(*PREDICTORS)
    train_df = grouped.agg(
        quantize(F.avg(quantize(target, 20)), 12).alias("label"),
        F.count("*").alias("weight"),
    )
    return fit_regression(train_df.select(spec_tokens(), "label", "weight"))


def _predict(model: TokenModel, devices_df: DataFrame) -> DataFrame:
    return model.predict(devices_df, PREDICTORS, spec_tokens())
