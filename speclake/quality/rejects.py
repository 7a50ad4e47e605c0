"""Reports on the rows and values that standardization rejects, with rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.specs import brand_of, price_rupees, validate_rating
from speclake.functions.values import condition_labels, safe_ratio
from speclake.operators.loads import load_dates
from speclake.plans.rules import Rules
from speclake.plans.standardize import digest_listings, conform_listings, first_copies
from speclake.schemas import SPEC_FIELDS
from speclake.session import estimate_task_count
from speclake.sources.zones import Zone


def rejected_rows(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the raw rows that are `dropped` or have invalid or missing values, with one output row per `reason`.

    A dropped row is reported only with its first matching reason.
    """
    listings_df = conform_listings(raw_df)
    # Join on the unique row ID to avoid the skew that a window over each duplicate group would cause.
    join_keys = ["row_id", "load_date"]
    num_partitions = estimate_task_count(raw_df.sparkSession, raw_df.count())
    deduplicated_df = (
        first_copies(digest_listings(listings_df))
        .select(*join_keys, "copies")
        .repartition(num_partitions, *join_keys)
    )
    drop_reason = (
        F.when(F.col("copies").isNull(), "duplicate")
        .when(F.col("mobile_name").isNull(), "no_name")
        .when(~rules.is_listed(), "unlisted_brand")
    )
    value_issues = condition_labels(**_value_issue_conditions())
    is_dropped = F.col("_dropped_for").isNotNull()
    return (
        listings_df.repartition(num_partitions, *join_keys)
        .join(deduplicated_df.hint("merge"), join_keys, "left")
        .withColumn("_dropped_for", drop_reason)
        .withColumn(
            "reason",
            F.explode(
                F.when(is_dropped, F.array("_dropped_for")).otherwise(value_issues)
            ),
        )
        .where(F.col("reason").isNotNull())
        .withColumn("dropped", is_dropped)
        .drop("copies", "_dropped_for")
    )


def quarantine_rejected_rows(
    raw_df: DataFrame, rules: Rules, quarantine_zone: Zone
) -> None:
    """Overwrite the quarantine partition of each load date in `raw_df` with that load's `rejected_rows`."""
    quarantine_zone.write_days(
        rejected_rows(raw_df, rules),
        dict.fromkeys(load_dates(raw_df), f"rules {rules.fingerprint}"),
    )


def load_row_accounting(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Break down each load's row count into duplicate, null-name, unlisted-brand and retained rows."""
    flag_cols = F.col("mobile_name").isNull().alias(
        "nameless"
    ), rules.is_listed().alias("listed")
    deduplicated_df = first_copies(
        digest_listings(conform_listings(raw_df), *flag_cols)
    )
    is_name_null = F.col("nameless")
    return deduplicated_df.groupBy("load_date").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        F.count_if(is_name_null).alias("nameless_rows"),
        F.count_if(~is_name_null & ~F.col("listed")).alias("unlisted_rows"),
        F.count_if("listed").alias("kept_rows"),
        safe_ratio(F.count_if("listed"), F.sum("copies"), 100).alias("kept_percentage"),
    )


def unlisted_brands(
    raw_df: DataFrame, rules: Rules, max_distance: int = 2
) -> DataFrame:
    """List the brands not on the allowlist, with row, name and load counts and a suggested spelling correction."""
    name_counts_df = (
        raw_df.where(F.col("mobile_name").isNotNull())
        .groupBy("mobile_name", "load_date")
        .count()
    )
    unlisted_df = (
        name_counts_df.where(~rules.is_listed())
        .groupBy(brand_of(F.col("mobile_name")).alias("brand"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("mobile_name").alias("name_count"),
            F.count_distinct("load_date").alias("load_count"),
        )
    )
    closest_match = _closest_allowed_brand(F.col("brand"), rules, max_distance)
    return unlisted_df.withColumns(
        {
            "suggested_brand": closest_match["listed"],
            "edit_distance": closest_match["distance"],
        }
    )


def seller_scorecard(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Return each seller's row count, row count per issue type and percentage of rows with no issues.

    Use this to identify which sellers to ask for better data.
    """
    issue_conditions = {
        "no_name": F.col("mobile_name").isNull(),
        "unlisted_brand": ~rules.is_listed(),
        **_value_issue_conditions(),
    }
    flagged_df = conform_listings(raw_df).select(
        "seller",
        "load_date",
        *[condition.alias(name) for name, condition in issue_conditions.items()],
    )
    return flagged_df.groupBy("seller").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(name).alias(f"{name}_rows") for name in issue_conditions],
        safe_ratio(F.count_if(~F.greatest(*issue_conditions)), F.count("*"), 100).alias(
            "sound_percentage"
        ),
        F.max("load_date").alias("last_load"),
    )


def _value_issue_conditions() -> dict[str, Column]:
    """Return the conditions that flag an invalid or missing value in a retained listing, keyed by reason."""
    return {
        "bad_price": price_rupees(F.col("price")).isNull(),
        "bad_rating": F.col("rating").isNotNull()
        & validate_rating(F.col("rating")).isNull(),
        "missing_spec": F.greatest(*[F.col(name).isNull() for name in SPEC_FIELDS]),
    }


def _closest_allowed_brand(brand: Column, rules: Rules, max_distance: int) -> Column:
    """Return the closest allowed brand within `max_distance` edits, or null if none. Ties go to the lowest prefix."""
    allowed_brands = F.lit(sorted(rules.prefixes, key=rules.prefixes.get)).cast(
        "array<string>"
    )

    def score_candidate(candidate: Column, rank: Column) -> Column:
        # With a threshold, Spark exits early and returns -1 for any distance that exceeds it.
        distance = F.levenshtein(brand, candidate, max_distance)
        return F.struct(
            distance.alias("distance"), rank.alias("rank"), candidate.alias("listed")
        )

    return F.array_min(
        F.filter(
            F.transform(allowed_brands, score_candidate),
            lambda match: match["distance"] >= 0,
        )
    )
