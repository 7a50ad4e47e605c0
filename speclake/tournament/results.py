"""Match result validation and aggregation by team pair. Rows with the same `match_number` are duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import condition_labels
from speclake.operators.joins import HotKeys, join_lookup
from speclake.operators.pairs import all_pairs
from speclake.sources.files import literal_path, require_replaceable

TEAM_COLUMNS = ("winner", "loser")
MATCH_COLUMNS = ("match_number", *TEAM_COLUMNS)


def with_leagues(
    matches: DataFrame,
    teams: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `winner_league` and `loser_league`. With a left join, they are null for unknown teams.

    Pass `like` to detect skewed join keys from a table that has the same hot keys as `matches` but is cheaper to scan.
    """
    like = matches if like is None else like
    for side in TEAM_COLUMNS:
        leagues = teams.select("team_id", "league_id").toDF(side, f"{side}_league")
        matches = join_lookup(matches, leagues, [side], how, hot=HotKeys(like, [side]))
    return matches


def distinct_valid_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return deduplicated matches between two distinct known teams, with each team's league."""
    non_self_matches = matches.select(*MATCH_COLUMNS).where(
        F.col("winner") != F.col("loser")
    )
    return with_leagues(non_self_matches.distinct(), teams, like=non_self_matches)


def wins_by_pair(valid_matches: DataFrame) -> DataFrame:
    """Count the `wins` for each (`winner`, `loser`) pair."""
    return valid_matches.groupBy(*TEAM_COLUMNS).agg(F.count("*").alias("wins"))


def unpivot_by_team(matches: DataFrame) -> DataFrame:
    """Unpivot each row into one row per team, with `team_id`, `opponent` and a `won` flag."""
    stacked = F.stack(
        F.lit(2), "winner", "loser", F.lit(True), "loser", "winner", F.lit(False)
    )
    return matches.select("*", stacked.alias("team_id", "opponent", "won")).drop(
        *TEAM_COLUMNS
    )


def team_pair_columns() -> list[Column]:
    """Return a pair key that is independent of the winner: the lower id as `team_a`, the higher as `team_b`."""
    return [
        F.least(*TEAM_COLUMNS).alias("team_a"),
        F.greatest(*TEAM_COLUMNS).alias("team_b"),
    ]


def validate_matches(
    matches: DataFrame, teams: DataFrame, output_dir: str
) -> DataFrame:
    """Write every match once, to `<folder>/matches/status=clean` or `.../status=quarantined`; return the findings.

    A match is clean if it is between two different known teams. Being `resent` is a finding but no fault.
    """
    deduped = matches.groupBy(*MATCH_COLUMNS).agg(F.count("*").alias("copies"))
    error_conditions = {"self_match": F.col("winner") == F.col("loser")}
    for side in TEAM_COLUMNS:
        error_conditions[f"no_{side}"] = F.col(side).isNull()
        error_conditions[f"unknown_{side}"] = (
            F.col(side).isNotNull() & F.col(f"{side}_league").isNull()
        )
    validated = with_leagues(deduped, teams, "left").select(
        *MATCH_COLUMNS,
        "copies",
        F.array_compact(
            condition_labels(resent=F.col("copies") > 1, **error_conditions)
        ).alias("findings"),
        F.when(F.greatest(*error_conditions.values()), "quarantined")
        .otherwise("clean")
        .alias("status"),
    )
    path = f"{output_dir}/matches"
    require_replaceable(matches.sparkSession, path)
    validated.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("status").parquet(path)
    stored = matches.sparkSession.read.schema(validated.schema).parquet(
        literal_path(path)
    )
    return stored.select(
        "match_number", F.explode("findings").alias("finding"), "copies", *TEAM_COLUMNS
    )


def head_to_head(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """For each pair of teams that have played, return each team's wins, their latest match and its winner."""
    return (
        distinct_valid_matches(matches, teams)
        .groupBy(*team_pair_columns())
        .agg(
            F.count_if(F.col("winner") < F.col("loser")).alias("wins_a"),
            F.count_if(F.col("winner") > F.col("loser")).alias("wins_b"),
            F.max("match_number").alias("last_match"),
            F.max_by("winner", "match_number").alias("last_winner"),
        )
    )


def schedule_coverage(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each league's round-robin pairings with `times_played` and `status` (`unplayed`, `once`, `rematched`)."""
    pairings = all_pairs(teams, "team_id", ["league_id"]).toDF(
        "league_id", "team_a", "team_b"
    )
    counts = matches.groupBy(*team_pair_columns()).agg(
        F.count_distinct("match_number").alias("times_played")
    )
    played = F.zeroifnull("times_played")
    status = (
        F.when(played == 0, "unplayed").when(played == 1, "once").otherwise("rematched")
    )
    return pairings.join(counts, ["team_a", "team_b"], "left").withColumns(
        {"times_played": played, "status": status}
    )
