"""Random generation of teams and match schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.operators.pairs import pair_count, build_pair_table, sample_pairs
from speclake.operators.sampling import DEFAULT_SEED, sample_values, shuffle_rows
from speclake.sources.csv_tables import write_report

# Both defaults yield 200 matches for 20 teams: a round robin plus one rematch per 19 pairs, or ten matches per team.
PAIRS_PER_REMATCH = 19
MATCHES_PER_TEAM = 10


def draw_teams(
    surnames: DataFrame, count: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate teams 1..`count`, named after distinct non-empty surnames. Fails if there are too few surnames."""
    sampled = sample_values(
        surnames.where(F.col("surname") != ""), "surname", count, seed
    )
    return sampled.select(
        F.col("position").alias("team_id"),
        F.concat(F.lit("Team "), "surname").alias("team_name"),
    )


def build_match_table(
    teams: DataFrame, matches: Column | int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a shuffled, numbered round robin plus random rematches for each league, with random winners.

    `matches` is the match count per league and may reference the `members` column (the league size). A count below
    the league's number of pairs is rejected. Without a `league_id` column, all teams are treated as one league.
    """
    num_pairs = pair_count(F.col("members"))
    default_count = num_pairs + F.call_function(
        "div", num_pairs + (PAIRS_PER_REMATCH - 1), F.lit(PAIRS_PER_REMATCH)
    )
    group_keys = ["league_id"] if "league_id" in teams.columns else []
    pairs = build_pair_table(
        teams,
        "team_id",
        default_count if matches is None else matches,
        seed,
        group_keys,
    )
    return pairs.toDF(*group_keys, "match_number", "winner", "loser")


def export_tournament(
    teams: DataFrame, matches: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write `teams` and `matches` as CSV tables and return them as read back from storage."""
    return write_report({"teams": teams, "matches": matches}, output_dir)


def sample_team_pairs(
    teams: DataFrame, matches_per_team: int = MATCHES_PER_TEAM, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample independent random matches between distinct teams, regardless of league."""
    return sample_pairs(
        teams, "team_id", F.col("members") * matches_per_team, seed
    ).toDF("draw_no", "winner", "loser")


def renumber_matches(matches: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deduplicate matches and assign each a `new_number` in random order."""
    deduped = matches.select("match_number", "winner", "loser").distinct()
    numbered = shuffle_rows(deduped, ["match_number"], seed, "new_number")
    return numbered.select("match_number", "new_number", "winner", "loser")
