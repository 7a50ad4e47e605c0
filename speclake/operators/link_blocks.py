"""Cached edge blocks for iterative graph algorithms, where node values change but edges do not.

Joining node values to edges shuffles all edges once per endpoint in every iteration. Instead, the sorted edges are
split into equal-sized blocks once and cached. Each iteration routes a node's value once to every block that
references it, where edges look it up by array index. A high-degree node simply spans many blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speclake.session import estimate_task_count
from speclake.sources.scratch import materialize, release

# Each block holds at most 2**BLOCK_BITS edges.
BLOCK_BITS = 13


@contextmanager
def resident_links(
    edges_df: DataFrame, ends: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the materialized `edges_df` in blocks and yield a function that attaches node values to the edges.

    The function takes a DataFrame of `node` and `x` and returns the edges with an `<end>_x` column for each of `ends`.
    Edges with an endpoint that has no value are dropped. Its results cannot be read after the context exits.
    """
    num_edges = edges_df.count()
    num_tasks = min(
        estimate_task_count(edges_df.sparkSession, num_edges),
        1 + (num_edges >> BLOCK_BITS),
    )
    sorted_df = edges_df.repartitionByRange(
        num_tasks, *dict.fromkeys([*ends, *edges_df.columns])
    ).sortWithinPartitions(*ends)
    blocked_df = materialize(
        sorted_df.withColumn(
            "block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
        )
    )
    block_nodes_df = blocked_df.select(
        "block", F.explode(F.array(*ends)).alias("node")
    ).distinct()
    node_index = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    node_index_df = materialize(block_nodes_df.withColumn("place", node_index))
    indexed_df = blocked_df
    for end in ends:
        indexed_df = indexed_df.join(
            node_index_df.toDF("block", end, f"{end}_place").hint("merge"),
            ["block", end],
        )
    edge = F.struct(*indexed_df.drop("block").columns)
    packed_df = materialize(
        indexed_df.repartition(num_tasks, "block")
        .groupBy("block")
        .agg(F.collect_list(edge).alias("links"))
    )
    release(blocked_df)
    blocks_df = packed_df.repartition(num_tasks, "block").persist()
    routing_df = node_index_df.repartition(num_tasks, "node").persist()
    values_array = F.sort_array(F.collect_list(F.struct("place", "x")))["x"].alias(
        "values"
    )
    endpoint_values = [
        F.col("values")[F.col(f"{end}_place")].alias(f"{end}_x") for end in ends
    ]

    def attach_node_values(nodes_df: DataFrame) -> DataFrame:
        unique_nodes_df = nodes_df.repartition(num_tasks, "node").dropDuplicates(
            ["node"]
        )
        routed_df = routing_df.join(
            unique_nodes_df.hint("merge"), "node", "left"
        ).repartition(num_tasks, "block")
        joined_df = blocks_df.join(
            routed_df.groupBy("block").agg(values_array).hint("shuffle_hash"), "block"
        )
        enriched_df = joined_df.select("values", F.inline("links")).select(
            *edges_df.columns, *endpoint_values
        )
        return enriched_df.dropna(subset=[f"{end}_x" for end in ends])

    try:
        yield attach_node_values
    finally:
        blocks_df.unpersist()
        routing_df.unpersist()
        release(packed_df, node_index_df)
