"""Test statistical properties of random draws and compare ratings with dense linear algebra references."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from speclake import cli
from speclake.operators import queries as operator_queries
from speclake.operators.pairs import all_pairs, sample_pairs
from speclake.session import create_local_table
from speclake.sources.tables import read_table
from speclake.tournament import draws, queries, ratings, results
from speclake.tournament.queries_sql import COUNTED_MATCHES
from tests import brute_force
from tests.support import write_file, sorted_rows, sql_rows


def read_teams_and_results(data_dir):
    teams = [
        row[0] for row in sql_rows("SELECT team_id FROM teams ORDER BY 1", data_dir)
    ]
    return teams, sql_rows(f"SELECT winner, loser FROM {COUNTED_MATCHES}", data_dir)


def assert_unbiased(outcomes):
    assert abs(np.mean(outcomes) - 0.5) <= 2.5 / math.sqrt(len(outcomes))


@pytest.mark.parametrize("query", [queries.build_match_table, queries.match_schedule])
def test_match_tables_cover_every_pair_and_are_numbered_sequentially(
    spark, folder, query
):
    matches_by_league = defaultdict(list)
    for row in query(spark, folder).collect():
        matches_by_league[row.league_id].append(row)
    leagues = sql_rows(
        "SELECT league_id, list(team_id) FROM teams GROUP BY 1 HAVING count(*) > 1",
        folder,
    )
    assert set(matches_by_league) == {league_id for league_id, _ in leagues}
    for league_id, teams in leagues:
        expected_pairs = set(map(frozenset, combinations(teams, 2)))
        expected_count = len(expected_pairs) + math.ceil(len(expected_pairs) / 19)
        assert sorted(row.match_number for row in matches_by_league[league_id]) == list(
            range(1, expected_count + 1)
        )
        assert {
            frozenset((row.winner, row.loser)) for row in matches_by_league[league_id]
        } == expected_pairs
    assert_unbiased(
        [row.winner < row.loser for rows in matches_by_league.values() for row in rows]
    )


def test_league_larger_than_one_chunk_has_unique_pairs_and_match_numbers(spark):
    teams_df = spark.range(301).select(
        (F.col("id") * 7919).alias("team_id"), F.lit(1).alias("league_id")
    )
    pairs_df = all_pairs(teams_df, "team_id").where("first < second")
    assert pairs_df.count() == pairs_df.distinct().count() == 301 * 150
    stats_df = draws.build_match_table(teams_df, 50_000).agg(
        F.count_distinct("match_number"), F.max("match_number")
    )
    assert sorted_rows(stats_df) == [(50_000, 50_000)]


def test_too_few_matches_or_surnames_raise_value_error(spark):
    teams_df = spark.range(20).select(
        F.col("id").alias("team_id"), F.lit(1).alias("league_id")
    )
    assert draws.build_match_table(teams_df, 190).count() == 190
    with pytest.raises(ValueError, match="190 pairs, but only 189"):
        draws.build_match_table(teams_df, 189)
    with pytest.raises(ValueError, match="only 1"):
        draws.draw_teams(
            create_local_table(
                spark, [("Same",), ("Same",), ("",), (None,)], "surname string"
            ),
            2,
        )


@pytest.mark.parametrize(
    ("table", "draw"),
    [
        ("surname_pool", draws.draw_teams),
        ("teams", draws.build_match_table),
        ("teams", draws.sample_team_pairs),
        ("match_results", draws.renumber_matches),
    ],
)
def test_draws_depend_on_seed_but_not_partitioning(spark, awkward, table, draw):
    df = read_table(spark, awkward, table)
    baseline_rows = sorted_rows(draw(df))
    assert baseline_rows == sorted_rows(draw(df.repartition(7)))
    assert baseline_rows != sorted_rows(draw(df, seed=43))


def test_draw_teams_returns_distinct_names_from_surname_pool(spark, folder):
    ids, names = zip(*sorted_rows(queries.draw_teams(spark, folder)))
    pool = {
        row[0]
        for row in sql_rows(
            "SELECT 'Team ' || surname FROM surname_pool WHERE surname <> ''", folder
        )
    }
    assert ids == tuple(range(1, 21))
    assert len(set(names) & pool) == 20


def test_draw_teams_assigns_contiguous_ids_for_large_samples(spark):
    ids, names = zip(
        *sorted_rows(
            draws.draw_teams(
                spark.range(3000).selectExpr("string(id) AS surname"), 1500
            )
        )
    )
    assert ids == tuple(range(1, 1501))
    assert len(set(names)) == 1500


def test_sampled_team_pairs_are_valid_and_unbiased(spark, folder):
    teams, _ = read_teams_and_results(folder)
    match_numbers, winners, losers = zip(
        *sorted_rows(queries.sample_team_pairs(spark, folder))
    )
    appearances = Counter(winners + losers)
    assert match_numbers == tuple(range(1, 10 * len(teams) + 1))
    assert all(winner != loser for winner, loser in zip(winners, losers))
    assert set(appearances) == set(teams)
    assert max(appearances.values()) <= 70
    assert_unbiased([winner < loser for winner, loser in zip(winners, losers)])


def test_all_ordered_pairs_are_equally_likely(spark):
    counts = Counter(
        row[1:] for row in sample_pairs(spark.range(4), "id", 24_000, 1).collect()
    )
    assert set(counts) == set(permutations(range(4), 2))
    assert all(abs(count - 2000) < 200 for count in counts.values())
    assert sample_pairs(spark.range(1), "id", 10, 1).isEmpty()


def test_renumbering_is_a_permutation_uncorrelated_with_original_order(spark, folder):
    rows = sorted(
        queries.shuffle_renumber_matches(spark, folder).collect(),
        key=lambda row: row.match_number,
    )
    new_numbers = [row.new_number for row in rows]
    assert {(row.match_number, row.winner, row.loser) for row in rows} == set(
        sql_rows("FROM match_results", folder)
    )
    assert sorted(new_numbers) == list(range(1, len(rows) + 1))
    assert abs(np.corrcoef(new_numbers, range(len(rows)))[0, 1]) <= 5 / math.sqrt(
        len(rows)
    )


def test_shuffle_rows_and_orient_pairs_preserve_all_rows(spark, folder):
    shuffled = operator_queries.shuffle_rows(spark, folder).collect()
    assert Counter(row[:2] for row in shuffled) == Counter(
        sql_rows("FROM surname_pool", folder)
    )
    assert sorted(row.position for row in shuffled) == list(range(1, len(shuffled) + 1))
    source_counts = Counter(sql_rows("FROM match_results", folder))
    oriented = sorted_rows(operator_queries.orient_pairs(spark, folder))
    assert (
        Counter(
            row if row in source_counts else (row[0], row[2], row[1])
            for row in oriented
        )
        == source_counts
    )
    assert_unbiased([row in source_counts for row in set(oriented) if row[1] != row[2]])


def test_values_and_pairs_can_be_sampled_from_any_table(spark, folder):
    positions, names = zip(
        *sorted_rows(operator_queries.sample_dimension(spark, folder))
    )
    raw_names = {
        row[0]
        for row in sql_rows(
            "SELECT mobile_name FROM raw_devices WHERE mobile_name NOT NULL", folder
        )
    }
    assert (positions, len(set(names) & raw_names)) == (tuple(range(1, 11)), 10)

    ids = {
        row[0] for row in sql_rows("SELECT row_id FROM standardized_devices", folder)
    }
    sampled_pairs = sorted_rows(operator_queries.sample_pairs(spark, folder))
    assert [row[0] for row in sampled_pairs] == list(range(1, len(ids) + 1))
    assert all(len({first, second} & ids) == 2 for _, first, second in sampled_pairs)


def test_leaderboard_is_sorted_by_place(spark, small):
    places = [row.place for row in queries.win_leaderboard(spark, small).collect()]
    assert places == list(range(1, len(places) + 1))


def test_cli_generates_tournament_and_leaderboard(spark, tmp_path):
    surnames = write_file(
        tmp_path / "surnames.csv",
        "Surname\r\n" + "".join(f"Name{n}\r\n" for n in range(30)),
    )
    cli.main(["draw-tournament", f"--surnames={surnames}", f"--target={tmp_path}"])
    cli.main(
        [
            "leaderboard",
            f"--teams={tmp_path}/teams",
            f"--matches={tmp_path}/matches",
            f"--target={tmp_path}",
        ]
    )
    leaderboard = spark.read.csv(
        f"{tmp_path}/leaderboard", header=True, inferSchema=True
    ).collect()
    wins = [row.total_wins for row in leaderboard]
    assert (sum(wins), wins) == (200, sorted(wins, reverse=True))
    assert {row.team_id for row in leaderboard} == set(range(1, 21))
    assert all(re.fullmatch(r"Team Name\d+", row.team_name) for row in leaderboard)


def test_every_match_is_written_once_as_clean_or_quarantined(spark, awkward, tmp_path):
    matches = read_table(spark, awkward, "match_results")
    results.validate_matches(
        matches, read_table(spark, awkward, "teams"), str(tmp_path)
    )
    clean, quarantined = (
        spark.read.parquet(f"{tmp_path}/matches/status={name}")
        for name in ("clean", "quarantined")
    )
    expected = sql_rows(
        f"SELECT match_number, winner, loser FROM {COUNTED_MATCHES} ORDER BY 1", awkward
    )
    assert sorted_rows(clean.select("match_number", "winner", "loser")) == expected
    assert quarantined.where(
        F.size("findings") > 0
    ).count() == matches.distinct().count() - len(expected)


def test_connected_components_match_brute_force(spark, folder):
    components = brute_force.groups_of(*read_teams_and_results(folder))
    expected = sorted(
        (team, min(component), len(component)) for team, component in components.items()
    )
    assert sorted_rows(queries.connected_team_groups(spark, folder)) == expected


def test_strengths_are_within_one_percent_of_bradley_terry_optimum(spark, folder):
    teams, match_results = read_teams_and_results(folder)
    wins = brute_force.win_matrix(teams, match_results)
    ids, match_counts, strengths = zip(
        *sorted_rows(queries.team_strengths(spark, folder))
    )
    assert (list(ids), list(match_counts)) == (teams, list((wins + wins.T).sum(axis=1)))
    assert strengths == pytest.approx(
        brute_force.bradley_terry_strengths(wins), rel=0.01
    )


def test_pagerank_is_within_one_percent_of_fixed_point(spark, folder):
    teams, match_results = read_teams_and_results(folder)
    ids, scores = zip(*sorted_rows(queries.team_pagerank(spark, folder)))
    assert list(ids) == teams
    assert scores == pytest.approx(
        brute_force.pagerank(brute_force.win_matrix(teams, match_results)), rel=0.01
    )


def test_strengths_converge_when_one_pair_plays_most_matches(spark):
    match_results = (
        [(0, 1)] * 9000
        + [(1, 0)] * 3000
        + [(team, team + 1) for team in range(1, 11) for _ in range(20)]
    )
    rows = [(match_number, *pair) for match_number, pair in enumerate(match_results)]
    matches_df = create_local_table(
        spark, rows, "match_number bigint, winner bigint, loser bigint"
    )
    teams_df = spark.range(12).select(
        F.col("id").alias("team_id"), F.lit(1).alias("league_id")
    )
    strengths = [
        row[2] for row in sorted_rows(ratings.team_strengths(matches_df, teams_df))
    ]
    assert strengths == pytest.approx(
        brute_force.bradley_terry_strengths(
            brute_force.win_matrix(range(12), match_results)
        ),
        rel=0.01,
    )
