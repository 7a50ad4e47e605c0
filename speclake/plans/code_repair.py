"""Repair the standardized zone so that `mobile_code` is a unique key again, changing as few codes as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.dates import code_stamp
from speclake.functions.specs import lookup_brand_prefix, mobile_code
from speclake.functions.values import column, nan_to_null
from speclake.operators.columns import conform_columns
from speclake.operators.dedup import dedup_rows
from speclake.operators.joins import join_lookup
from speclake.operators.loads import load_dates
from speclake.operators.ordering import first_per_group, id_order, with_row_number
from speclake.plans.rules import Rules
from speclake.schemas import text_schema
from speclake.session import map_concurrently
from speclake.sources.scratch import materialize, temporary_tables
from speclake.sources.zones import Zone

ROW_KEY_COLUMNS = ["row_id", "load_date"]
CHANGE_COLUMNS = ["old_code", "new_code", "action"]


def with_new_codes(devices_df: DataFrame, rules: Rules) -> DataFrame:
    """Add each row's `new_code` and the repair `action` that produced it.

    Duplicates of an earlier row (`copy`) and rows whose brand is not on the allowlist (`no_brand`) get no code. Any
    other row is a candidate for its existing code if the prefix and date match, with or without leading zeros. Each
    code goes to the first candidate that has it intact (`kept`), or else to the first candidate (`restored`). The
    remaining rows get new sequence numbers after the highest candidate number for their prefix and date (`reissued`).
    """
    deduped_df = materialize(_deduplicate_devices(devices_df, rules))
    candidates_df = deduped_df.where(F.col("claim").isNotNull())
    selected_df = first_per_group(
        candidates_df, ["stem", "claim"], [F.desc("is_intact"), "row_id"]
    )
    action = F.when(F.col("is_intact"), "kept").otherwise("restored")
    retained_df = materialize(
        selected_df.select(
            *ROW_KEY_COLUMNS,
            F.concat("stem", "claim").alias("new_code"),
            action.alias("action"),
        )
    )

    max_seq_df = materialize(
        candidates_df.groupBy("stem").agg(
            F.max(F.col("claim").cast("bigint")).alias("greatest")
        )
    )
    unassigned_df = deduped_df.where(F.col("stem").isNotNull()).join(
        retained_df, ROW_KEY_COLUMNS, "left_anti"
    )
    numbered_df = with_row_number(
        join_lookup(unassigned_df, max_seq_df, ["stem"], "left"),
        "place",
        id_order("row_id"),
        ["stem"],
    )
    reissued_code = mobile_code(
        F.col("prefix"), F.col("load_date"), F.zeroifnull("greatest") + F.col("place")
    )
    no_brand_df = deduped_df.where(F.col("stem").isNull()).select(
        *ROW_KEY_COLUMNS, F.lit(None), F.lit("no_brand")
    )
    actions_df = retained_df.union(
        numbered_df.select(*ROW_KEY_COLUMNS, reissued_code, F.lit("reissued"))
    ).union(no_brand_df)
    return devices_df.join(actions_df, ROW_KEY_COLUMNS, "left").fillna(
        "copy", ["action"]
    )


def repair_codes(
    devices_df: DataFrame,
    rules: Rules,
    repaired: Zone,
    quarantine: Zone,
    change_log: Zone,
) -> DataFrame:
    """Write the repaired rows, quarantine rows without a new code with their `reason`, and log every row's change.

    Returns the change log as stored. Date partitions are overwritten in all three zones, so reruns are idempotent.
    """
    version_markers = dict.fromkeys(
        load_dates(devices_df), f"code repair, rules {rules.fingerprint}"
    )
    with temporary_tables():
        coded_df = materialize(with_new_codes(devices_df, rules))
        has_code = F.col("new_code").isNotNull()
        outputs = [
            (
                repaired,
                coded_df.where(has_code)
                .withColumn("mobile_code", F.col("new_code"))
                .drop("new_code", "action"),
            ),
            (
                quarantine,
                coded_df.where(~has_code)
                .drop("new_code")
                .withColumnRenamed("action", "reason"),
            ),
            (
                change_log,
                coded_df.withColumnRenamed("mobile_code", "old_code").select(
                    *ROW_KEY_COLUMNS, *CHANGE_COLUMNS
                ),
            ),
        ]
        map_concurrently(
            devices_df.sparkSession,
            lambda output: output[0].write_days(output[1], version_markers),
            outputs,
        )
    return conform_columns(
        change_log.read(version_markers),
        text_schema(CHANGE_COLUMNS),
        keep=ROW_KEY_COLUMNS,
    )


def _deduplicate_devices(devices_df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the first of each set of duplicates, with its expected `prefix` and `stem` and current sequence (`claim`)."""
    double_cols = [name for name, dtype in devices_df.dtypes if dtype == "double"]
    normalized_df = devices_df.withColumns(
        {name: nan_to_null(column(name)) for name in double_cols}
    )
    deduped_df = dedup_rows(
        normalized_df,
        [name for name in devices_df.columns if name != "row_id"],
        order="row_id",
    )
    prefix = lookup_brand_prefix(F.col("mobile_brand"), rules.prefixes)
    stem = F.col("stem")
    prefixed_df = deduped_df.withColumns(
        {"prefix": prefix, "stem": F.concat(prefix, code_stamp(F.col("load_date")))}
    )
    intact_seq = _extract_sequence_digits(stem)
    unpadded_seq = _extract_sequence_digits(F.ltrim(stem, F.lit("0")))
    sequence_cols = [
        F.coalesce(intact_seq, unpadded_seq).alias("claim"),
        intact_seq.isNotNull().alias("is_intact"),
    ]
    return prefixed_df.select(*ROW_KEY_COLUMNS, "prefix", "stem", *sequence_cols)


def _extract_sequence_digits(stem: Column) -> Column:
    code = F.col("mobile_code")
    suffix = F.substr(code, F.length(stem) + 1)
    return F.when(code.startswith(stem) & suffix.rlike(r"\A[0-9]{3,18}\z"), suffix)
