"""Match graph analysis: connected components and win cycles, which show how comparable and reliable rankings are."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.operators.columns import zero_fill
from speclake.operators.components import connected_components
from speclake.operators.joins import join_lookup
from speclake.session import shuffle_partitions
from speclake.sources.scratch import materialize
from speclake.tournament.results import (
    distinct_valid_matches,
    head_to_head,
    team_pair_columns,
)


def connected_team_groups(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team with the minimum team id and the size of its connected component in the match graph."""
    components = connected_components(
        materialize(
            distinct_valid_matches(matches, teams)
            .select(*team_pair_columns())
            .distinct()
        )
    )
    members = (
        teams.select("team_id")
        .join(components.toDF("team_id", "component"), "team_id", "left")
        .withColumn("component", F.coalesce("component", "team_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("team_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, materialize(groups), ["component"]).drop("component")


def win_cycles(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Count each team's `triads` (triangles with no tied head-to-head record) and the `circular_triads` among them.

    Each edge is assigned to its lower-degree team. With m edges, this bounds every adjacency list at sqrt(2m)
    regardless of degree, and each triangle is found exactly once by intersecting two adjacency lists.
    """
    adjacency = materialize(_build_oriented_adjacency(head_to_head(matches, teams)))
    edges = adjacency.repartition(
        shuffle_partitions(adjacency.sparkSession), "team"
    ).select("*", F.posexplode(F.concat("leads", "trails")).alias("index", "opponent"))
    opponent_adjacency = adjacency.toDF("opponent", "opponent_leads", "opponent_trails")
    common_neighbors = F.array_intersect(
        F.concat("leads", "trails"), F.concat("opponent_leads", "opponent_trails")
    )
    cycle_nodes = F.when(
        F.col("index") < F.size("leads"), F.array_intersect("opponent_leads", "trails")
    ).otherwise(F.array_intersect("opponent_trails", "leads"))
    triangles = join_lookup(edges, opponent_adjacency, ["opponent"]).withColumns(
        {"thirds": common_neighbors, "closing": cycle_nodes}
    )

    # Both endpoints belong to every triangle found for an edge; each common neighbor belongs to exactly one.
    index = F.col("index")
    triads = F.col("triads")
    circular = F.col("circular")
    members = triangles.select(
        F.size("thirds").alias("triads"),
        F.size("closing").alias("circular"),
        F.concat(F.array("team", "opponent"), "thirds", "closing").alias("members"),
    ).select(triads, circular, F.posexplode_outer("members").alias("index", "team_id"))
    counts = members.groupBy("team_id").agg(
        F.sum(F.when(index < 2, triads).when(index < 2 + triads, 1)).alias("triads"),
        F.sum(F.when(index < 2, circular).when(index >= 2 + triads, 1)).alias(
            "circular_triads"
        ),
    )
    return zero_fill(
        teams.select("team_id").join(counts, "team_id", "left"),
        ["triads", "circular_triads"],
    )


def _build_oriented_adjacency(pair_records: DataFrame) -> DataFrame:
    """Build degree-ordered adjacency lists per `team`: the higher-degree opponents that it `leads` and `trails`."""
    untied = pair_records.where(F.col("wins_a") != F.col("wins_b"))
    edges = materialize(
        untied.select(
            "team_a", "team_b", (F.col("wins_a") > F.col("wins_b")).alias("a_leads")
        )
    )
    degrees = materialize(
        edges.select(F.explode(F.array("team_a", "team_b")).alias("team"))
        .groupBy("team")
        .count()
    )
    for side in "ab":
        edges = join_lookup(
            edges, degrees.toDF(f"team_{side}", f"degree_{side}"), [f"team_{side}"]
        )
    a_is_source = F.col("degree_a") <= F.col("degree_b")
    team = F.when(a_is_source, F.col("team_a")).otherwise(F.col("team_b"))
    opponent = F.when(a_is_source, F.col("team_b")).otherwise(F.col("team_a"))
    team_leads = a_is_source == F.col("a_leads")
    return edges.groupBy(team.alias("team")).agg(
        F.collect_list(F.when(team_leads, opponent)).alias("leads"),
        F.collect_list(F.when(~team_leads, opponent)).alias("trails"),
    )
