"""Independent DuckDB SQL reference implementations of this package's queries, used as test oracles."""

from speclake.operators.queries_sql import ALL_PAIRS

COUNTED_MATCHES = """(
SELECT DISTINCT match_number, winner, loser, w.league_id = l.league_id AS in_league
FROM match_results JOIN teams w ON w.team_id = winner JOIN teams l ON l.team_id = loser WHERE winner <> loser)"""

_GAMES = f"""(
SELECT match_number, in_league, winner AS team_id, loser AS opponent, true AS won FROM {COUNTED_MATCHES}
UNION ALL SELECT match_number, in_league, loser, winner, false FROM {COUNTED_MATCHES})"""

VALIDATE_MATCHES = """
SELECT * FROM (
    SELECT match_number, unnest([
        CASE WHEN copies > 1 THEN 'resent' END,
        CASE WHEN winner IS NULL THEN 'no_winner' WHEN w.team_id IS NULL THEN 'unknown_winner' END,
        CASE WHEN loser IS NULL THEN 'no_loser' WHEN l.team_id IS NULL THEN 'unknown_loser' END,
        CASE WHEN winner = loser THEN 'self_match' END
    ]) AS finding, copies, winner, loser
    FROM (SELECT match_number, winner, loser, count(*) AS copies FROM match_results GROUP BY ALL)
    LEFT JOIN teams w ON w.team_id = winner LEFT JOIN teams l ON l.team_id = loser
) WHERE finding IS NOT NULL
"""

HEAD_TO_HEAD = f"""
SELECT team_id AS team_a, opponent AS team_b, count(*) FILTER (won) AS wins_a, count(*) FILTER (NOT won) AS wins_b,
       max(match_number) AS last_match,
       CASE WHEN arg_max(won, match_number) THEN team_id ELSE opponent END AS last_winner
FROM {_GAMES} WHERE team_id < opponent GROUP BY team_id, opponent
"""

ROUND_ROBIN_COVERAGE = f"""
SELECT team_a, team_b, league_id, coalesce(wins_a + wins_b, 0) AS times_played,
       CASE times_played WHEN 0 THEN 'unplayed' WHEN 1 THEN 'once' ELSE 'rematched' END AS status
FROM ({ALL_PAIRS}) LEFT JOIN ({HEAD_TO_HEAD}) USING (team_a, team_b)
"""

WINNER_TEAM_JOIN = """
SELECT winner, match_number, loser, team_name, league_id FROM match_results JOIN teams ON team_id = winner
"""

WINS_PER_TEAM = """
SELECT team_name, team_id, count(*) AS total_wins FROM match_results JOIN teams ON team_id = winner GROUP BY ALL
"""

TEAMS_BY_WINS = f"{WINS_PER_TEAM} ORDER BY total_wins DESC, team_id"

WIN_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY total_wins DESC, team_id) AS place, * FROM ({WINS_PER_TEAM}) ORDER BY place
"""

LEAGUE_STANDINGS = f"""
WITH games AS (SELECT * FROM {_GAMES} WHERE in_league),
records AS (
    SELECT team_id, league_id, team_name, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           wins / nullif(wins + losses, 0) AS win_share
    FROM teams LEFT JOIN games USING (team_id) GROUP BY team_id, league_id, team_name
),
opposition AS (
    SELECT g.team_id, avg(win_share) AS opponent_share FROM games g JOIN records o ON o.team_id = opponent GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY wins DESC, losses) AS place
FROM records LEFT JOIN opposition USING (team_id)
"""

WIN_STREAKS = f"""
WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_number)
              - row_number() OVER (PARTITION BY team_id, won ORDER BY match_number) AS island,
           max(match_number) FILTER (NOT won) OVER (PARTITION BY team_id) AS last_loss
    FROM {_GAMES}
), longest AS (
    SELECT team_id, count(*) AS wins, min(match_number) AS streak_start FROM games WHERE won GROUP BY team_id, island
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY wins DESC, streak_start) = 1
)
SELECT team_id, count(*) AS played, coalesce(wins, 0) AS longest_streak, streak_start,
       count(*) FILTER (last_loss IS NULL OR match_number > last_loss) AS current_streak
FROM games LEFT JOIN longest USING (team_id) GROUP BY team_id, wins, streak_start
"""

WIN_CYCLES = f"""
WITH pairs AS (SELECT team_a, team_b, wins_a > wins_b AS a_leads FROM ({HEAD_TO_HEAD}) WHERE wins_a <> wins_b),
members AS (
    SELECT unnest([ab.team_a, ab.team_b, bc.team_b]) AS team_id,
           ab.a_leads = bc.a_leads AND ab.a_leads <> ac.a_leads AS circular
    FROM pairs ab JOIN pairs bc ON bc.team_a = ab.team_b
    JOIN pairs ac ON ac.team_a = ab.team_a AND ac.team_b = bc.team_b
)
SELECT team_id, count(circular) AS triads, count(*) FILTER (circular) AS circular_triads
FROM teams LEFT JOIN members USING (team_id) GROUP BY team_id
"""
