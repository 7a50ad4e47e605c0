"""Opponent-adjusted ratings: Bradley-Terry and PageRank. Both iterate until a proven per-team error bound is met."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.operators.fixed_point import solve_fixed_point
from speclake.operators.joins import join_lookup
from speclake.operators.link_blocks import resident_links
from speclake.sources.scratch import materialize
from speclake.tournament.results import (
    TEAM_COLUMNS,
    unpivot_by_team,
    distinct_valid_matches,
    wins_by_pair,
)


def bradley_terry_scores(
    pair_wins: DataFrame, teams: DataFrame, tolerance: float
) -> DataFrame:
    """Fit a Bradley-Terry model with a standard normal prior and return each team's `score`.

    `pair_wins` is a materialized `wins_by_pair` table. The Hessian is the identity plus a graph Laplacian, so each
    score's error is bounded by the largest absolute gradient, which is at most `tolerance`.
    """
    score_diff = F.col("winner_x") - F.col("loser_x")
    wins = F.col("wins")
    score = F.col("x")
    # Emit (node, gradient, approximate curvature, loss) for both teams of a pair. Only the winner's row has the loss.
    gradient = wins / (1 + F.exp(score_diff))
    winner_terms = [
        F.col("winner"),
        gradient,
        gradient / 2,
        wins * F.log1p(F.exp(-score_diff)),
    ]
    loser_terms = [F.col("loser"), -gradient, gradient / 2, F.lit(0.0)]
    match_terms = F.stack(F.lit(2), *winner_terms, *loser_terms).alias(
        "node", "residual", "slope", "loss"
    )
    prior_terms = ["node", -score, F.lit(1.0), score * score / 2]

    def compute_terms(scores: DataFrame) -> DataFrame:
        return (
            with_scores(scores).select(match_terms).union(scores.select(*prior_terms))
        )

    initial_scores = teams.select(F.col("team_id").alias("node"), F.lit(0.0).alias("x"))
    with resident_links(pair_wins, TEAM_COLUMNS) as with_scores:
        return solve_fixed_point(
            initial_scores, compute_terms, F.col("loss"), tolerance
        ).toDF("team_id", "score")


def team_strengths(
    matches: DataFrame, teams: DataFrame, tolerance: float = 0.009
) -> DataFrame:
    """Return each team's matches `played` and `strength`. The ratio of two strengths gives the odds of a win."""
    pair_wins = materialize(wins_by_pair(distinct_valid_matches(matches, teams)))
    match_counts = (
        unpivot_by_team(pair_wins).groupBy("team_id").agg(F.sum("wins").alias("played"))
    )
    scores = bradley_terry_scores(pair_wins, teams, tolerance).join(
        match_counts, "team_id", "left"
    )
    return scores.select(
        "team_id",
        F.zeroifnull("played").alias("played"),
        F.exp("score").alias("strength"),
    )


def team_pagerank(
    matches: DataFrame,
    teams: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
) -> DataFrame:
    """Compute each team's PageRank `score` on the graph of loser-to-winner edges.

    Unbeaten teams are dangling nodes whose rank is redistributed uniformly, which only rescales the scores. It is
    therefore enough to solve `x = 1 + damping * P x` and normalize once. In that form each team's relative error is
    bounded by the largest residual, and normalization at most doubles it, keeping it within `tolerance`.
    """
    pair_wins = materialize(wins_by_pair(distinct_valid_matches(matches, teams)))
    losses = materialize(pair_wins.groupBy("loser").agg(F.sum("wins").alias("losses")))
    edge_weight = (damping * F.col("wins") / F.col("losses")).alias("share")
    edges = materialize(
        join_lookup(pair_wins, losses, ["loser"]).select(*TEAM_COLUMNS, edge_weight)
    )
    node_terms = [
        "node",
        (1 - F.col("x")).alias("residual"),
        F.lit(1.0).alias("slope"),
        F.lit(0.0).alias("loss"),
    ]
    edge_terms = ["winner", F.col("share") * F.col("loser_x"), F.lit(0.0), F.lit(0.0)]

    def compute_terms(scores: DataFrame) -> DataFrame:
        return scores.select(*node_terms).union(with_scores(scores).select(*edge_terms))

    initial_scores = teams.select(
        F.col("team_id").alias("node"), F.lit(1 / (1 - damping)).alias("x")
    )
    with resident_links(edges, ["loser"]) as with_scores:
        ranks = solve_fixed_point(
            initial_scores,
            compute_terms,
            F.abs("residual"),
            tolerance / (2 + tolerance),
        )
    return ranks.select(
        F.col("node").alias("team_id"),
        (F.col("x") / ranks.agg(F.sum("x")).scalar()).alias("score"),
    )
