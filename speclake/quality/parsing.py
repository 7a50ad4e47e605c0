"""Coverage metrics for the rules that extract attributes from suppliers' free-text fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.corrected import corrected_attributes
from speclake.functions.specs import (
    NUMBER_RULES,
    has_core_descriptor,
    standard_attributes,
)
from speclake.functions.text import mask_digits
from speclake.functions.values import safe_ratio
from speclake.operators.columns import cells
from speclake.operators.ordering import top_per_group
from speclake.schemas import LISTING_KEY


def spec_parse_coverage(raw_df: DataFrame) -> DataFrame:
    """Count the rows per load and attribute whose source field is null, matches the extraction rule, or does not."""
    matched_count = _count_rows_where(F.col("matched"))
    unmatched_count = _count_rows_where(~F.col("matched"))
    return (
        _evaluate_rules(raw_df, ["load_date"])
        .groupBy("load_date", "attribute")
        .agg(
            _count_rows_where(F.col("matched").isNull()).alias("null_rows"),
            matched_count.alias("matched_rows"),
            unmatched_count.alias("unmatched_rows"),
            safe_ratio(matched_count, matched_count + unmatched_count, 100).alias(
                "match_percentage"
            ),
        )
    )


def unparsed_spec_shapes(raw_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent digit-masked patterns that each attribute's rule fails to parse, with example rows."""
    patterns_df = (
        _evaluate_rules(raw_df, [])
        .where(~F.col("matched"))
        .groupBy("attribute", mask_digits(F.col("value_text")).alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_row").alias("example_row_id"),
        )
    )
    top_patterns_df = top_per_group(
        patterns_df, ["attribute"], [F.desc("row_count"), "example_row_id"], limit
    )
    return top_patterns_df.select(
        "attribute", "place", "shape", "row_count", "example_row_id"
    )


def corrected_rule_impact(raw_df: DataFrame) -> DataFrame:
    """Measure the impact of switching to corrected mode on each attribute that it parses differently.

    Counts the rows whose value would be `unchanged`, `changed`, `gained` or `lost`, and reports the first affected row.
    """
    standard_exprs = standard_attributes()
    corrected_exprs = corrected_attributes()
    source_fields = {
        name: NUMBER_RULES[name].field if name in NUMBER_RULES else LISTING_KEY
        for name in corrected_exprs
    }

    def classify_change(name: str) -> Column:
        old = standard_exprs[name]
        new = corrected_exprs[name]
        change_type = (
            F.when(old.eqNullSafe(new), "unchanged")
            .when(old.isNull(), "gained")
            .when(new.isNull(), "lost")
        )
        return change_type.otherwise("changed")

    outcomes_df = _evaluate_distinct_texts(
        raw_df,
        [],
        {name: (field, classify_change(name)) for name, field in source_fields.items()},
    )
    change_types = ("unchanged", "changed", "gained", "lost")
    return outcomes_df.groupBy("attribute").agg(
        *[
            _count_rows_where(F.col("outcome") == change_type).alias(
                f"{change_type}_rows"
            )
            for change_type in change_types
        ],
        F.min(F.when(F.col("outcome") != "unchanged", F.col("first_row"))).alias(
            "example_row_id"
        ),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def _evaluate_rules(raw_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Evaluate each extraction rule on the distinct values of its source field, returning the result as `matched`."""
    checks = {
        name: (rule.field, rule.matches(F.col(rule.field)))
        for name, rule in NUMBER_RULES.items()
    }
    checks["processor_core"] = "processor", has_core_descriptor(F.col("processor"))
    return _evaluate_distinct_texts(raw_df, group_cols, checks).withColumnRenamed(
        "outcome", "matched"
    )


def _evaluate_distinct_texts(
    raw_df: DataFrame, group_cols: list[str], checks: dict[str, tuple[str, Column]]
) -> DataFrame:
    """Evaluate each check on the distinct values of its source field, returning the result as `outcome`.

    `checks` maps each `attribute` to a source field and an expression over that field. Values are highly repetitive,
    so pre-aggregating them into `row_count` and `first_row` avoids most of the pattern matching.
    """
    source_fields = list(dict.fromkeys(field for field, _ in checks.values()))
    value_counts_df = (
        cells(raw_df, source_fields, keep=["row_id", *group_cols])
        .groupBy(*group_cols, "column_name", "value_text")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row"))
    )
    outcome_exprs = [
        F.when(
            F.col("column_name") == field,
            F.struct(F.lit(name).alias("attribute"), expr.alias("outcome")),
        )
        for name, (field, expr) in checks.items()
    ]
    with_fields_df = value_counts_df.withColumns(
        dict.fromkeys(source_fields, F.col("value_text"))
    )
    return with_fields_df.select(
        *value_counts_df.columns, F.inline(F.array(*outcome_exprs))
    ).where(F.col("attribute").isNotNull())
