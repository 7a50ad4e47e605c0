"""Query entry points that run the tournament jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.operators.joins import join_lookup
from speclake.sources.scratch import scratch_folder
from speclake.sources.tables import read_table
from speclake.tournament import draws, network, ratings, results, standings


def draw_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate 20 teams with distinct names sampled from the full surname pool."""
    return draws.draw_teams(read_table(spark, sf_dir, "surname_pool"))


def match_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate each league's matches without exporting them."""
    return draws.build_match_table(read_table(spark, sf_dir, "teams"))


def build_match_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate each league's matches, export them to CSV and read them back."""
    teams = read_table(spark, sf_dir, "teams")
    return draws.export_tournament(
        teams, draws.build_match_table(teams), scratch_folder(spark, "leagues")
    )["matches"]


def sample_team_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample random matches regardless of league, ten times as many as there are teams."""
    return draws.sample_team_pairs(read_table(spark, sf_dir, "teams"))


def shuffle_renumber_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Renumber all matches in a reproducible random order."""
    return draws.renumber_matches(read_table(spark, sf_dir, "match_results"))


def validate_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split match results into clean and quarantined partitions and return the validation findings."""
    return results.validate_matches(
        *_read_matches_and_teams(spark, sf_dir), scratch_folder(spark, "matches")
    )


def round_robin_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how many times each round-robin pairing in each league was played."""
    return results.schedule_coverage(*_read_matches_and_teams(spark, sf_dir))


def head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return results.head_to_head(*_read_matches_and_teams(spark, sf_dir))


def winner_team_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner-join match results to teams on the winner, adding the team's name and league."""
    matches, teams = _read_matches_and_teams(spark, sf_dir)
    return join_lookup(
        matches, teams.withColumnRenamed("team_id", "winner"), ["winner"]
    )


def wins_per_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the result rows won by each team."""
    return standings.wins_per_team(*_read_matches_and_teams(spark, sf_dir))


def teams_by_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name, id and win count of teams with at least one win, by wins descending, with no rank column."""
    return wins_per_team(spark, sf_dir).orderBy(F.desc("total_wins"), "team_id")


def win_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank teams by total wins, descending."""
    return standings.leaderboard(*_read_matches_and_teams(spark, sf_dir))


def league_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full standings for each league."""
    return standings.league_standings(*_read_matches_and_teams(spark, sf_dir))


def win_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    return standings.win_streaks(*_read_matches_and_teams(spark, sf_dir))


def win_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the triads and circular triads (A beats B beats C beats A) that each team belongs to."""
    return network.win_cycles(*_read_matches_and_teams(spark, sf_dir))


def connected_team_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's connected component in the match graph."""
    return network.connected_team_groups(*_read_matches_and_teams(spark, sf_dir))


def team_strengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's Bradley-Terry strength to within 1%."""
    return ratings.team_strengths(*_read_matches_and_teams(spark, sf_dir))


def team_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's PageRank to within 1%."""
    return ratings.team_pagerank(*_read_matches_and_teams(spark, sf_dir))


def _read_matches_and_teams(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "match_results"), read_table(
        spark, sf_dir, "teams"
    )
