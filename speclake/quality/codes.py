"""Data quality checks on `mobile_code`, the primary key of the standardized zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speclake.functions.dates import code_stamp
from speclake.functions.specs import lookup_brand_prefix
from speclake.functions.values import condition_labels
from speclake.operators.dedup import dedup_rows
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import (
    first_per_group,
    id_order,
    with_preceding_aggregate,
)
from speclake.plans.rules import Rules
from speclake.sources.scratch import materialize


def reconcile_every_load(devices: DataFrame, key: str = "mobile_code") -> DataFrame:
    """Reconcile the key counts of each load against all earlier loads in a single scan.

    A key contributes to the cumulative distinct count only in its first load, so running totals yield the
    historical metrics for every load.
    """
    first_load = F.min("load_date").over(Window.partitionBy(key))
    key_counts = (
        devices.groupBy(key, "load_date")
        .count()
        .withColumn("is_first", F.col("load_date") == first_load)
    )
    load_stats = key_counts.groupBy("load_date").agg(
        F.sum("count").alias("add_rows"),
        F.count("*").alias("add_distinct"),
        F.count_if("is_first").alias("first_seen"),
        F.sum(F.when(F.col(key).isNull(), F.col("count")).otherwise(0)).alias(
            "add_nulls"
        ),
    )
    cumulative_window = Window.orderBy("load_date")
    new_rows, new_distinct, new_nulls = (
        F.sum(name).over(cumulative_window)
        for name in ("add_rows", "first_seen", "add_nulls")
    )
    return load_stats.select(
        "load_date",
        (new_rows - F.col("add_rows")).alias("old_rows"),
        "add_rows",
        new_rows.alias("new_rows"),
        "add_distinct",
        new_distinct.alias("new_distinct"),
        (new_nulls - F.col("add_nulls")).alias("old_nulls"),
        "add_nulls",
        new_nulls.alias("new_nulls"),
        (F.col("add_rows") - F.col("add_distinct")).alias("add_duplicates"),
        (F.col("add_rows") / new_rows).alias("row_share"),
        (F.col("add_distinct") / new_distinct).alias("distinct_share"),
    )


def mobile_code_audit(devices: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and `finding`: a null, malformed or duplicate code, or a wrong prefix or date."""
    code = F.col("mobile_code")
    well_formed = code.rlike(r"\A[0-9]{12,}\z")
    findings = condition_labels(
        null_code=code.isNull(),
        malformed=~well_formed,
        wrong_prefix=well_formed
        & ~_extract_prefix(code).eqNullSafe(
            lookup_brand_prefix(F.col("mobile_brand"), rules.prefixes)
        ),
        wrong_date=well_formed & ~_has_load_date(code),
    )
    findings_df = devices.select(
        "row_id", F.explode(findings).alias("finding"), "load_date", "mobile_code"
    )
    return findings_df.where(F.col("finding").isNotNull()).unionByName(
        _find_duplicate_codes(devices)
    )


def code_sequence_gaps(devices: DataFrame) -> DataFrame:
    """Find gaps below the highest sequence number of each load and prefix, which indicate lost rows."""
    code = F.col("mobile_code")
    group_keys = ["load_date", "mobile_prefix"]
    sequence_numbers = devices.where(
        code.rlike(r"\A[0-9]{12,27}\z") & _has_load_date(code)
    ).select(
        "load_date",
        _extract_prefix(code).alias("mobile_prefix"),
        code.substr(10, 18).try_cast("bigint").alias("number"),
    )
    runs = with_preceding_aggregate(
        _find_consecutive_runs(sequence_numbers, group_keys),
        "previous",
        F.col("last"),
        F.max,
        id_order("first"),
        group_keys,
    )
    gap_start = F.zeroifnull("previous") + 1
    gap_end = F.col("first") - 1
    return runs.where(gap_start <= gap_end).select(
        *group_keys,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing"),
    )


def _find_consecutive_runs(
    sequence_numbers: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Return the `first` and `last` value of each run of consecutive numbers, split at multiples of 64.

    Numbers are packed into 64-bit masks before the shuffle, which deduplicates them and reduces shuffle size up to 64x.
    """
    masks = sequence_numbers.groupBy(
        *group_keys, F.expr("number - number % 64 AS base")
    ).agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))

    def decode_bitmask(mask: str) -> Column:
        return F.expr(
            f"transform(filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1), bit -> base + bit)"
        )

    run_bounds = F.arrays_zip(
        decode_bitmask("bits & ~shiftleft(bits, 1)"),
        decode_bitmask("bits & ~shiftrightunsigned(bits, 1)"),
    )
    return masks.select(*group_keys, F.inline(run_bounds).alias("first", "last"))


def _find_duplicate_codes(devices: DataFrame) -> DataFrame:
    """Flag rows that share a code with an earlier row: `repeated_row` for exact duplicates, otherwise `reused_code`.

    Only the code column is shuffled for the full table. Entire rows are compared only for the few duplicate codes.
    """
    duplicate_codes = (
        devices.dropna(subset=["mobile_code"])
        .groupBy("mobile_code")
        .count()
        .where(F.col("count") > 1)
    )
    candidates = materialize(
        join_lookup(devices, materialize(duplicate_codes), ["mobile_code"], "left_semi")
    )
    distinct_rows = dedup_rows(
        candidates,
        [name for name in devices.columns if name != "row_id"],
        order="row_id",
    )
    first_occurrences = first_per_group(
        candidates, ["mobile_code"], ["load_date", "row_id"]
    )
    join_keys = ["row_id", "load_date"]
    duplicates = candidates.join(first_occurrences, join_keys, "left_anti").join(
        distinct_rows.select(*join_keys, "copies"), join_keys, "left"
    )
    finding = F.when(F.col("copies").isNull(), "repeated_row").otherwise("reused_code")
    return duplicates.select(
        "row_id", finding.alias("finding"), "load_date", "mobile_code"
    )


def _extract_prefix(code: Column) -> Column:
    return code.substr(1, 3)


def _has_load_date(code: Column) -> Column:
    return code.substr(4, 6) == code_stamp(F.col("load_date"))
