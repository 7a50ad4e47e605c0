"""Predict match outcomes from historical results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import clamp
from speclake.operators.joins import join_lookup
from speclake.sources.scratch import materialize
from speclake.tournament.ratings import bradley_terry_scores
from speclake.tournament.results import (
    MATCH_COLUMNS,
    distinct_valid_matches,
    team_pair_columns,
    wins_by_pair,
)

# Score uncertainty is several times this convergence tolerance, so a tighter fit would not improve predictions.
SCORE_TOLERANCE = 0.1
MIN_PROBABILITY = 1e-4


def score_held_out_matches(
    matches_df: DataFrame, teams_df: DataFrame, held_out: Column
) -> DataFrame:
    """Predict the `probability` that the team with the lower ID wins each `held_out` match, training on the rest."""
    valid_df = materialize(
        distinct_valid_matches(matches_df, teams_df).select(
            *MATCH_COLUMNS, held_out.alias("held_out")
        )
    )
    scores_df = bradley_terry_scores(
        materialize(wins_by_pair(valid_df.where(~F.col("held_out")))),
        teams_df,
        SCORE_TOLERANCE,
    )
    a_won = (F.col("winner") < F.col("loser")).alias("a_won")
    test_df = valid_df.where("held_out").select(
        "match_number", *team_pair_columns(), a_won
    )
    for side in "ab":
        test_df = join_lookup(
            test_df, scores_df.toDF(f"team_{side}", f"score_{side}"), [f"team_{side}"]
        )
    raw_probability = F.round(1 / (1 + F.exp(F.col("score_b") - F.col("score_a"))), 4)
    probability = clamp(raw_probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return test_df.select(
        "match_number", "team_a", "team_b", "a_won", probability.alias("probability")
    )
