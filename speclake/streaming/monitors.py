"""Live tables over streams of listings, devices and match results.

All aggregates are counts, minima and maxima, and no watermark drops late rows, so results do not depend on arrival
order or batching. Spark partially aggregates each batch before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.functions.specs import brand_of, price_rupees
from speclake.functions.values import safe_ratio
from speclake.operators.joins import join_lookup
from speclake.plans.rules import Rules
from speclake.quality.drift import value_counts
from speclake.schemas import MONITORED_COLUMNS
from speclake.sources.scratch import materialize
from speclake.sources.snapshots import SnapshotTable
from speclake.streaming.jobs import LiveTable, StreamJob
from speclake.tournament.standings import rank_by_wins


def duplicate_codes(devices_df: DataFrame, output_dir: str) -> LiveTable:
    """Build an alert table with one row per duplicated `mobile_code`, however far apart the duplicates arrive."""
    code_counts_df = (
        devices_df.dropna(subset=["mobile_code"])
        .groupBy("mobile_code")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
            F.min("row_id").alias("lowest_row_id"),
        )
    )
    return LiveTable(
        code_counts_df.where(F.col("occurrences") > 1), ["mobile_code"], output_dir
    )


def live_value_counts(
    devices_df: DataFrame, output_dir: str, columns: Sequence[str] = MONITORED_COLUMNS
) -> LiveTable:
    """Track the `row_count` of each non-null value of the monitored columns, per load."""
    counts_df = value_counts(devices_df, columns).dropna(subset=["value_text"])
    return LiveTable(counts_df, ["load_date", "column_name", "value_text"], output_dir)


def with_load_percentage(counts_df: DataFrame) -> DataFrame:
    """Add each value's percentage (0 to 100) of the non-null rows for its load and column."""
    keys = ["load_date", "column_name"]
    totals_df = counts_df.groupBy(*keys).agg(F.sum("row_count").alias("filled"))
    percentage = safe_ratio(F.col("row_count"), F.col("filled"), 100)
    return (
        join_lookup(counts_df, materialize(totals_df), keys)
        .withColumn("load_percentage", percentage)
        .drop("filled")
    )


def brand_windows(
    raw_df: DataFrame, rules: Rules, output_dir: str, window_days: int = 7
) -> LiveTable:
    """Count total, late and unpriced listings per listed brand over windows that slide by one day."""
    window = F.window(
        F.col("load_date").cast("timestamp_ntz"), f"{window_days} days", "1 day"
    )
    counts_df = (
        raw_df.where(rules.is_listed())
        .select(
            "load_date",
            brand_of(F.col("mobile_name")).alias("mobile_brand"),
            (F.to_date("landed_at") > F.col("load_date")).alias("late"),
            F.col("price").isNull().alias("unpriced"),
        )
        .groupBy(window.alias("window_start"), "mobile_brand")
        .agg(
            F.count("*").alias("listings"),
            F.count_if("late").alias("late_listings"),
            F.count_if("unpriced").alias("unpriced_listings"),
        )
        .withColumn("window_start", F.to_date("window_start.start"))
    )
    return LiveTable(counts_df, ["window_start", "mobile_brand"], output_dir)


def latest_prices(
    raw_df: DataFrame, output_dir: str, compact_every: int = 16
) -> LiveTable:
    """Track each seller's latest and lowest price per `mobile_name`. Recency is by load date, not arrival time.

    The table is large, so each batch writes only a delta, and compaction runs once per `compact_every` batches.
    """
    parsed_df = raw_df.dropna(subset=["mobile_name", "seller"]).withColumn(
        "price_rupees", price_rupees(F.col("price"))
    )
    prices_df = (
        parsed_df.where(F.col("price_rupees") > 0)
        .groupBy("mobile_name", "seller")
        .agg(
            F.max_by("price_rupees", F.struct("load_date", "row_id")).alias(
                "price_rupees"
            ),
            F.max("load_date").alias("price_date"),
            F.min("price_rupees").alias("lowest_price"),
            F.count("*").alias("observations"),
        )
    )
    return LiveTable(prices_df, ["mobile_name", "seller"], output_dir, compact_every)


def count_wins(
    matches_df: DataFrame, wins_table: SnapshotTable, checkpoint_dir: str
) -> StreamJob:
    """Maintain each winner's `total_wins` and `last_win`, deduplicating matches however late they are resent.

    Streaming `dropDuplicates` would shuffle every duplicate of a match to one task. An aggregation combines them
    before the shuffle, and a match is new if its earliest and latest batch timestamps are equal.
    """
    events_df = matches_df.select(
        "match_number", "winner", F.current_timestamp().alias("batch_time")
    ).dropna()
    deduped_df = events_df.groupBy("match_number", "winner").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    new_wins_df = deduped_df.where("is_new").selectExpr(
        "winner AS team_id", "1L AS total_wins", "match_number AS last_win"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < wins_table.note(-1):
            raise ValueError(
                f"The table {wins_table.root} is ahead of batch {batch_id}; was its checkpoint lost?"
            )
        if batch_id == wins_table.note():
            # Already merged before the restart. Run an action anyway: Spark commits state only for a consumed batch.
            batch_df.count()
            return
        existing_df = wins_table.read()
        by_team = (
            batch_df if existing_df is None else batch_df.union(existing_df)
        ).groupBy("team_id")
        wins_table.commit(
            by_team.agg(
                F.sum("total_wins").alias("total_wins"),
                F.max("last_win").alias("last_win"),
            ),
            batch_id,
        )

    return StreamJob(new_wins_df, merge_batch, checkpoint_dir, output_mode="update")


def leaderboard_from_wins(wins_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Join the `count_wins` table to team names and rank by wins. Unknown teams are dropped."""
    return rank_by_wins(
        teams_df.join(wins_df, "team_id").select(
            "team_name", "team_id", "total_wins", "last_win"
        )
    )
