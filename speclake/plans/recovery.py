"""Recover listings rejected by the brand allowlist because of extra whitespace or a misspelled brand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.functions.specs import brand_of, extract_model
from speclake.functions.text import WHITE_SPACE, strip
from speclake.operators.joins import join_lookup
from speclake.operators.loads import load_dates
from speclake.plans.rules import Rules
from speclake.plans.standardize import (
    conform_listings,
    assign_codes,
    first_copies,
    parse_fields,
    cast_device_columns,
)
from speclake.sources.scratch import materialize
from speclake.sources.zones import Zone

# Identifies the subdirectory that holds recovered rows within each daily partition.
RECOVERY_BATCH_ID = "recovered"


def with_repaired_names(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return deduplicated listings rejected by the brand allowlist, adding `repaired_name` and the `repair` type.

    The type is `spacing` if normalizing whitespace yields an allowed brand, and `spelling` if exactly one allowed
    brand is at edit distance 1 from the normalized name's first word. Otherwise both columns are null.
    """
    rejected = first_copies(conform_listings(raw).where(~rules.is_listed()))
    normalized = rejected.withColumn(
        "_tidy", F.regexp_replace(strip(F.col("mobile_name")), f"[{WHITE_SPACE}]+", " ")
    )
    first_word = F.col("_word")
    brands = F.lit(list(rules.prefixes)).cast("array<string>")
    fuzzy_matches = F.filter(
        brands, lambda brand: F.levenshtein(first_word, brand, 1) == 1
    )
    matched_brand = F.when(F.array_contains(brands, first_word), first_word).when(
        F.size(fuzzy_matches) == 1, F.get(fuzzy_matches, 0)
    )
    matched = normalized.withColumn("_word", brand_of(F.col("_tidy"))).withColumn(
        "_brand", matched_brand
    )
    repair_columns = {
        "repair": F.when(F.col("_brand") == first_word, "spacing").when(
            F.col("_brand") != first_word, "spelling"
        ),
        "repaired_name": F.when(
            F.col("_brand").isNotNull(),
            F.concat_ws(" ", "_brand", extract_model(F.col("_tidy"))),
        ),
    }
    return matched.withColumns(repair_columns).drop("_tidy", "_word", "_brand")


def recover_listings(
    raw: DataFrame, standardized: Zone, quarantine: Zone, rules: Rules
) -> DataFrame:
    """Append repairable listings to a standardized zone built from `raw`, and quarantine the other rejected listings.

    New codes continue the existing sequences, existing rows are unchanged, and reruns are idempotent.
    Returns the row ID, load date, repair type, code, brand and model of each recovered row.
    """
    days = load_dates(raw)
    rejected = materialize(with_repaired_names(raw, rules))
    repairable = rejected.where(F.col("repair").isNotNull()).withColumn(
        "mobile_name", F.col("repaired_name")
    )
    code_counts = materialize(_count_codes_per_brand(standardized, days, rules))
    parsed = join_lookup(
        parse_fields(repairable, rules),
        code_counts,
        ["load_date", "mobile_brand"],
        "left",
    )
    recovered = materialize(
        assign_codes(parsed, after=F.zeroifnull("count"), like=rejected)
    )
    standardized.append_batch(recovered.drop("row_id"), RECOVERY_BATCH_ID)

    unrepairable = rejected.where(F.col("repair").isNull()).drop(
        "repair", "repaired_name", "copies"
    )
    quarantine.write_days(
        unrepairable, dict.fromkeys(days, f"unlisted brands, rules {rules.fingerprint}")
    )
    report = recovered.join(
        rejected.select("row_id", "load_date", "repair"), ["row_id", "load_date"]
    )
    return report.select(
        "row_id", "load_date", "repair", "mobile_code", "mobile_brand", "mobile_model"
    )


def _count_codes_per_brand(
    standardized: Zone, days: Sequence[date], rules: Rules
) -> DataFrame:
    """Count existing codes per load and brand, excluding previously recovered rows."""
    base_files = [
        file
        for file in standardized.files(days)
        if not file.name.startswith(f"batch={RECOVERY_BATCH_ID}/")
    ]
    return (
        cast_device_columns(standardized.read_files(base_files), rules)
        .groupBy("load_date", "mobile_brand")
        .count()
    )
