"""Win-based rankings: leaderboard, league standings and win streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import descending_key, safe_ratio
from speclake.operators.columns import zero_fill
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import (
    Order,
    id_order,
    with_row_number,
    with_preceding_sum,
)
from speclake.sources.scratch import materialize
from speclake.tournament.results import (
    unpivot_by_team,
    distinct_valid_matches,
    wins_by_pair,
)


def wins_per_team(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return `total_wins` for each team with at least one win. Result rows are not deduplicated or validated.

    Aggregating before the join leaves one row per winner, so a dominant team causes no skew.
    """
    wins = matches.groupBy(F.col("winner").alias("team_id")).agg(
        F.count("*").alias("total_wins")
    )
    return teams.join(wins, "team_id").select("team_name", "team_id", "total_wins")


def rank_by_wins(wins: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Prepend `place`, a row number ordered by `total_wins` descending and then by the `team_id` values in `teams`."""
    order = id_order("team_id", after=[descending_key("total_wins")], like=teams)
    return with_row_number(wins, "place", order).select("place", *wins.columns)


def leaderboard(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the teams with at least one win, ordered by `place`."""
    return rank_by_wins(wins_per_team(matches, teams), teams).orderBy("place")


def league_standings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's in-league win-loss record, its opponents' mean `win_share` and its `place`.

    Teams are ranked by wins descending, then losses ascending. Ties share a rank.
    """
    league_matches = distinct_valid_matches(matches, teams).where(
        F.col("winner_league") == F.col("loser_league")
    )
    games = unpivot_by_team(
        materialize(wins_by_pair(league_matches))
    ).withColumnRenamed("wins", "games")
    totals = games.groupBy("team_id").agg(
        F.sum(F.when(F.col("won"), F.col("games"))).alias("wins"),
        F.sum(F.when(~F.col("won"), F.col("games"))).alias("losses"),
    )
    records = zero_fill(teams.join(totals, "team_id", "left"), ["wins", "losses"])
    records = materialize(
        records.withColumn(
            "win_share", safe_ratio(F.col("wins"), F.col("wins") + F.col("losses"))
        )
    )

    opponent_shares = (
        join_lookup(
            games,
            records.select(F.col("team_id").alias("opponent"), "win_share"),
            ["opponent"],
        )
        .groupBy("team_id")
        .agg(
            (F.sum(F.col("win_share") * F.col("games")) / F.sum("games")).alias(
                "opponent_share"
            )
        )
    )
    rank_keys = ["league_id", "wins", "losses"]
    rank_order = Order([descending_key("wins")], ["losses"])
    offsets = with_preceding_sum(
        records.groupBy(*rank_keys).count(),
        "ahead",
        F.col("count"),
        rank_order,
        ["league_id"],
    )
    ranks = materialize(offsets.select(*rank_keys, (F.col("ahead") + 1).alias("place")))
    ranked = join_lookup(records, ranks, rank_keys).join(
        opponent_shares, "team_id", "left"
    )
    return ranked.select(
        "team_id",
        "league_id",
        "team_name",
        "wins",
        "losses",
        "win_share",
        "opponent_share",
        "place",
    )


def win_streaks(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's matches `played`, its longest win streak and that streak's start, and its current streak."""
    won = F.col("won")
    match_no = F.col("match_number")
    games = unpivot_by_team(distinct_valid_matches(matches, teams)).select(
        "team_id", "match_number", "won"
    )
    # Gaps and islands: the wins in a streak and the loss that ends it share the same count of preceding losses.
    match_order = id_order("match_number", like=matches)
    islands = with_preceding_sum(
        games, "losses_before", (~won).cast("int"), match_order, ["team_id"]
    )
    streaks = islands.groupBy("team_id", "losses_before").agg(
        F.count("*").alias("played"),
        F.count_if(won).alias("length"),
        F.min(F.when(won, match_no)).alias("start"),
    )
    return streaks.groupBy("team_id").agg(
        F.sum("played").alias("played"),
        F.max("length").alias("longest_streak"),
        F.max_by("start", F.struct("length", descending_key("losses_before"))).alias(
            "streak_start"
        ),
        F.sum(
            F.when(F.col("length") == F.col("played"), F.col("length")).otherwise(0)
        ).alias("current_streak"),
    )
