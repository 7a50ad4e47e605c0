"""Classify text values by column to detect values that have shifted into an adjacent column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.text import mask_digits
from speclake.learning.token_models import fit_classifier
from speclake.operators.columns import cells
from speclake.schemas import SPEC_FIELDS

TEXT_FIELDS = (*SPEC_FIELDS, "os", "camera")


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, treating any other non-whitespace character as a separate token."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\p{Alpha}+|\S"), 0)


def unpivot_text_fields(raw_df: DataFrame) -> DataFrame:
    """Unpivot the `TEXT_FIELDS` into (`row_id`, `column_name`, `value_text`) rows, dropping null values."""
    return cells(raw_df, TEXT_FIELDS, keep=["row_id"]).where(
        F.col("value_text").isNotNull()
    )


def find_misplaced_fields(history_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Predict the column each text value in `raw_df` belongs to, and flag values found in a different column."""
    tokens = F.array_distinct(words(mask_digits(F.col("value_text")))).alias("tokens")
    train_df = (
        unpivot_text_fields(history_df)
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("weight"))
    )
    model = fit_classifier(
        train_df.select(tokens, F.col("column_name").alias("label"), "weight")
    )
    return model.predict(unpivot_text_fields(raw_df), ["value_text"], tokens).select(
        "row_id",
        "column_name",
        F.col("prediction").alias("predicted_column"),
        (F.col("prediction") != F.col("column_name")).alias("is_misplaced"),
    )
