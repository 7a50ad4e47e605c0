"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import random_key
from speclake.operators.joins import join_lookup
from speclake.sources.scratch import materialize, materialize_result, release


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, the id of one of its members.

    `links` is an edge list with two integer columns. Each step merges every node into the node with the lowest random
    key among itself and its neighbours. This shrinks any graph by a constant factor on average, so even long chains
    converge in a logarithmic number of steps, each on fewer edges than the last. Adjacency lists are never built, and
    edges are never collected to the driver.

    `known` is a previous result to update incrementally with the new edges. It is released and must not be reused.
    """
    links = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    if known is not None:
        nodes_df = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        initial_df = materialize(
            known.union(
                nodes_df.join(known, "node", "left_anti").select("node", "node")
            )
        )
        release(known)
        return _propagate_labels(
            connected_components(materialize(_contract_edges(links, initial_df))),
            initial_df,
        )
    labels_by_step: list[DataFrame] = []
    while not labels_by_step or not links.isEmpty():
        labels_by_step.append(
            materialize(_choose_labels(links, step=len(labels_by_step)))
        )
        contracted_df = materialize_result(
            partial(_contract_edges, links, labels_by_step[-1])
        )
        release(links)
        links = contracted_df
    release(links)
    return reduce(_propagate_labels, reversed(labels_by_step))


def _choose_labels(links: DataFrame, step: int) -> DataFrame:
    neighbours_df = links.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    candidates_df = neighbours_df.groupBy("node").agg(
        F.min_by("neighbour", random_key(step, "label", "neighbour")).alias(
            "neighbour"
        ),
        (F.min("neighbour") == F.max("neighbour")).alias("is_leaf"),
    )
    should_merge = random_key(step, "label", "neighbour") < random_key(
        step, "label", "node"
    )
    if step % 2 == 0:
        # Merging leaves unconditionally contracts a star in one step. Do so on even steps only, because two adjacent
        # leaves would otherwise swap labels forever.
        should_merge |= F.col("is_leaf")
    return candidates_df.select(
        "node",
        F.when(should_merge, F.col("neighbour"))
        .otherwise(F.col("node"))
        .alias("component"),
    )


def _contract_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        links = join_lookup(
            links, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint]
        )
    cross_edges_df = links.where(F.col("a_label") != F.col("b_label"))
    return (
        cross_edges_df.select(
            F.least("a_label", "b_label"), F.greatest("a_label", "b_label")
        )
        .toDF("a", "b")
        .distinct()
    )


def _propagate_labels(final: DataFrame, earlier: DataFrame) -> DataFrame:
    """Assign each node from an earlier step the final label of the node it was merged into."""
    joined_df = join_lookup(
        earlier, final.toDF("component", "final"), ["component"], "left"
    )
    labelled_df = materialize(
        joined_df.select("node", F.coalesce("final", "component").alias("component"))
    )
    release(final, earlier)
    return labelled_df
