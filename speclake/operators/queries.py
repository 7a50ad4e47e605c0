"""Standalone queries that each apply one table operator to a full device or tournament table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.functions import specs
from speclake.operators import (
    columns,
    dedup,
    joins,
    pairs,
    profiles,
    reconcile,
    sampling,
)
from speclake.operators.loads import (
    matches_load_date,
    latest_load_date,
    split_latest_load,
)
from speclake.operators.ordering import id_order, report_order, with_row_number
from speclake.operators.profiles import Profile
from speclake.operators.sampling import DEFAULT_SEED
from speclake.plans.rules import Rules
from speclake.schemas import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTE_GROUPS,
    LISTING_COLUMNS,
    MONITORED_COLUMNS,
    NON_KEY_COLUMNS,
    raw_schema,
)
from speclake.session import shuffle_partitions
from speclake.sources.deliveries import Deliveries, align_by_name, latest_file
from speclake.sources.scratch import materialize
from speclake.sources.tables import read_table
from speclake.tournament.standings import rank_by_wins


def conform_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the valid lines of all deliveries to the nine listing columns, casting `rating` to a number."""
    delivery_df = align_by_name(Deliveries.from_tables(spark, sf_dir))
    return columns.conform_columns(
        delivery_df, raw_schema(LISTING_COLUMNS), keep=["line_id"]
    )


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the file metadata columns from the raw table and rename `mobile_name` to `listing`."""
    raw_df = read_table(spark, sf_dir, "raw_devices")
    return columns.project_columns(
        raw_df, drop=["file_name", "landed_at"], rename={"mobile_name": "listing"}
    )


def require_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate that the raw table has the nine listing columns, then select them with `row_id`."""
    raw_df = columns.require_columns(
        read_table(spark, sf_dir, "raw_devices"), LISTING_COLUMNS, "The raw table"
    )
    return raw_df.select("row_id", *LISTING_COLUMNS)


def drop_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows with a non-null `mobile_name`."""
    return (
        read_table(spark, sf_dir, "raw_devices")
        .select("row_id", "mobile_name")
        .where("mobile_name IS NOT NULL")
    )


def brand_allowlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows whose brand is on the allowlist."""
    raw_df = read_table(spark, sf_dir, "raw_devices")
    return raw_df.where(Rules.from_tables(spark, sf_dir).is_listed()).select(
        "row_id", "mobile_name"
    )


def brand_prefix_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each raw row's code prefix, which is null for brands not on the allowlist."""
    prefix = specs.lookup_brand_prefix(
        specs.brand_of(F.col("mobile_name")), Rules.from_tables(spark, sf_dir).prefixes
    )
    return read_table(spark, sf_dir, "raw_devices").select(
        "row_id", "load_date", prefix.alias("mobile_prefix")
    )


def group_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the raw rows, including duplicates, in source order within each load date and prefix."""
    prefix_df = brand_prefix_lookup(spark, sf_dir)
    return with_row_number(
        prefix_df,
        "sequence",
        id_order("row_id", like=prefix_df),
        ["load_date", "mobile_prefix"],
    )


def mobile_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each raw row's code from its prefix, load date and `group_sequence`; null for unlisted brands."""
    code = specs.mobile_code(
        F.col("mobile_prefix"), F.col("load_date"), F.col("sequence")
    )
    return group_sequence(spark, sf_dir).select("row_id", code.alias("mobile_code"))


def dense_row_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the sparse raw row IDs to consecutive IDs 1..n."""
    ids_df = read_table(spark, sf_dir, "raw_devices").select("row_id")
    return with_row_number(ids_df, "dense_id", id_order("row_id", like=ids_df))


def dedup_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the standardized rows on all columns except `row_id`."""
    devices_df = read_table(spark, sf_dir, "standardized_devices")
    return dedup.dedup_rows(
        devices_df,
        [name for name in devices_df.columns if name != "row_id"],
        order="row_id",
    )


def assemble_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each raw row's name to eight attribute tables, co-partitioned using one scan and one shuffle."""
    parsed_df = read_table(
        spark, sf_dir, "raw_devices", spread_by="row_id"
    ).withColumns(specs.standard_attributes())
    parsed_df = parsed_df.select("row_id", "mobile_name", *ATTRIBUTE_COLUMNS)
    cached_df = (
        parsed_df.repartition(shuffle_partitions(spark), "row_id")
        .sortWithinPartitions("row_id")
        .persist()
    )
    try:
        attr_dfs = [
            cached_df.select("row_id", *cols).hint("merge")
            for cols in ATTRIBUTE_GROUPS.values()
        ]
        return materialize(
            joins.assemble_attributes(
                cached_df.select("row_id", "mobile_name"), attr_dfs, ["row_id"]
            )
        )
    finally:
        cached_df.unpersist()


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the raw rows with the latest delivery's valid lines by column name, allowing different schemas."""
    raw_df = read_table(spark, sf_dir, "raw_devices").drop("landed_at")
    return columns.union_by_name(raw_df, align_by_name(_latest_delivery(spark, sf_dir)))


def dropped_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the raw source columns missing from the latest delivery, with their non-null counts in the raw zone."""
    raw_df = read_table(spark, sf_dir, "raw_devices")
    dropped = columns.dropped_columns(
        ["mobile_name", *NON_KEY_COLUMNS],
        _latest_delivery(spark, sf_dir).column_names(),
    )
    return (
        columns.cells(raw_df, dropped)
        .groupBy("column_name")
        .agg(F.count("value_text").alias("filled_rows"))
    )


def key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile `mobile_name` across the raw zone: row, null and duplicate counts and inferred type."""
    return Profile.of(read_table(spark, sf_dir, "raw_devices"), ["mobile_name"]).key(
        "mobile_name"
    )


def key_profile_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the key profile of the earlier raw loads with that of the latest load."""
    old_profile, new_profile = _profile_earlier_and_latest_raw(
        spark, sf_dir, ["mobile_name"]
    )
    return profiles.compare_keys(old_profile, new_profile, "mobile_name")


def column_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inferred type and exact distinct count of each non-key raw column."""
    return Profile.of(
        read_table(spark, sf_dir, "raw_devices"), NON_KEY_COLUMNS
    ).cardinality()


def column_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct values of each non-key raw column in order of first appearance, in pages of 1,000."""
    return Profile.of(
        read_table(spark, sf_dir, "raw_devices"), NON_KEY_COLUMNS, load="load_date"
    ).value_lists()


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the type, cardinality and distinct values of each non-key raw column."""
    return (
        Profile.of(
            read_table(spark, sf_dir, "raw_devices"), NON_KEY_COLUMNS, load="load_date"
        )
        .stored()
        .columns()
    )


def interleave_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each non-key raw column's type and cardinality for the earlier and latest loads, side by side."""
    old_profile, new_profile = _profile_earlier_and_latest_raw(
        spark, sf_dir, NON_KEY_COLUMNS
    )
    return profiles.join_old_and_new(
        old_profile.cardinality(), new_profile.cardinality(), ["column_name"]
    )


def column_profile_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each non-key raw column's statistics and distinct values between the earlier and latest loads."""
    old_profile, new_profile = _profile_earlier_and_latest_raw(
        spark, sf_dir, NON_KEY_COLUMNS, load="load_date"
    )
    return profiles.compare_columns(old_profile.stored(), new_profile.stored())


def key_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows, distinct codes, null codes and duplicates across the standardized zone."""
    return reconcile.key_summary(
        read_table(spark, sf_dir, "standardized_devices"), "mobile_code"
    )


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ten metrics that reconcile the latest standardized load's codes with history."""
    devices_df = read_table(spark, sf_dir, "standardized_devices")
    return reconcile.load_reconciliation(
        devices_df, matches_load_date(latest_load_date(devices_df)), "mobile_code"
    )


def value_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per value of each monitored column across all loads."""
    return reconcile.value_distribution(
        read_table(spark, sf_dir, "standardized_devices"), MONITORED_COLUMNS
    )


def order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort `value_distribution` by column name, then by value, ordering numeric values numerically."""
    return value_distribution(spark, sf_dir).orderBy(
        "column_name", *report_order(F.col("value_text"))
    )


def distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest standardized load's share of the rows for each value of the monitored columns."""
    df = read_table(spark, sf_dir, "standardized_devices")
    return reconcile.distribution_drift(
        df, matches_load_date(latest_load_date(df)), MONITORED_COLUMNS
    )


def align_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute `distribution_drift` by joining the separate distributions of history and the latest load."""
    split_dfs = split_latest_load(read_table(spark, sf_dir, "standardized_devices"))
    return reconcile.align_distributions(
        *[reconcile.value_distribution(df, MONITORED_COLUMNS) for df in split_dfs]
    )


def zero_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each team's winning result rows, filling in 0 for teams with none."""
    wins_df = (
        read_table(spark, sf_dir, "match_results")
        .groupBy("winner")
        .count()
        .toDF("team_id", "total_wins")
    )
    return columns.zero_fill(
        read_table(spark, sf_dir, "teams").join(wins_df, "team_id", "left"),
        ["total_wins"],
    )


def order_by_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank and sort all teams by wins, with winless teams last."""
    return rank_by_wins(zero_fill(spark, sf_dir)).orderBy("place")


def sample_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample ten distinct listing names from the raw zone, regardless of their frequency."""
    return sampling.sample_values(
        read_table(spark, sf_dir, "raw_devices"), "mobile_name", 10, DEFAULT_SEED
    )


def sample_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample random pairs of different standardized row IDs, returning as many pairs as there are rows."""
    devices_df = read_table(spark, sf_dir, "standardized_devices")
    return pairs.sample_pairs(devices_df, "row_id", F.col("members"), DEFAULT_SEED)


def all_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate every unordered pair of teams within each league."""
    teams_df = read_table(spark, sf_dir, "teams")
    return pairs.all_pairs(teams_df, "team_id", ["league_id"]).toDF(
        "league_id", "team_a", "team_b"
    )


def orient_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign the two teams of each result row to `home` and `away`."""
    matches_df = read_table(spark, sf_dir, "match_results").withColumnsRenamed(
        {"winner": "home", "loser": "away"}
    )
    return pairs.orient_pairs(
        matches_df, ("home", "away"), ["match_number"], DEFAULT_SEED
    )


def shuffle_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the rows of the surname pool in a reproducible random order."""
    return sampling.shuffle_rows(
        read_table(spark, sf_dir, "surname_pool"), ["name_id"], DEFAULT_SEED
    )


def _profile_earlier_and_latest_raw(
    spark: SparkSession,
    sf_dir: str,
    column_names: Sequence[str],
    load: str | None = None,
) -> tuple[Profile, Profile]:
    earlier_df, latest_df = split_latest_load(read_table(spark, sf_dir, "raw_devices"))
    return Profile.of(earlier_df, column_names, load=load), Profile.of(
        latest_df, column_names
    )


def _latest_delivery(spark: SparkSession, sf_dir: str) -> Deliveries:
    deliveries = Deliveries.from_tables(spark, sf_dir)
    return Deliveries(latest_file(deliveries.files), deliveries.lines)
