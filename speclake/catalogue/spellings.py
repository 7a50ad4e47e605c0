"""Cluster model names that differ only by case, whitespace or a single-character edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.catalogue.devices import filter_identified_devices
from speclake.functions.values import descending_key
from speclake.operators.components import connected_components
from speclake.operators.joins import join_lookup
from speclake.schemas import DEVICE_KEY
from speclake.sources.scratch import materialize

# Number of characters per segment when generating a model name's wildcard patterns.
SEGMENT_LENGTH = 64


def cluster_model_spellings(devices: DataFrame) -> DataFrame:
    """Return each brand's models with their `row_count`, their cluster's most frequent spelling and `cluster_size`.

    Two models match if, after lowercasing and removing whitespace, they are within edit distance 1 and have the
    same digits, so `Nova 5` and `Nova 6` do not match. Clusters are the connected components of the match graph.
    """
    # Node IDs only need to be unique. Materializing keeps the nondeterministic IDs stable for all downstream steps.
    models_df = materialize(
        filter_identified_devices(devices)
        .groupBy(*DEVICE_KEY)
        .agg(F.count("*").alias("row_count"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components_df = connected_components(materialize(build_spelling_edges(models_df)))
    members_df = models_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min_by(
            "mobile_model", F.struct(descending_key("row_count"), "mobile_model")
        ).alias("canonical_model"),
        F.count("*").alias("cluster_size"),
    )
    return join_lookup(members_df, materialize(clusters_df), ["component"]).drop(
        "component", "node"
    )


def build_spelling_edges(models_df: DataFrame) -> DataFrame:
    """Build enough edges between `node` IDs to connect every pair of matching models within edit distance 1.

    Two names share a wildcard pattern if and only if they match, so candidate pairs need no verification. Names
    sharing a pattern are connected to a single anchor node rather than pairwise.
    """
    patterns_df = _generate_wildcard_patterns(models_df)
    pattern_counts_df = patterns_df.groupBy("pattern").agg(
        F.min("node").alias("anchor"), F.count("*").alias("names")
    )
    anchors_df = materialize(pattern_counts_df.where(F.col("names") > 1).drop("names"))
    # Hint a sort-merge join: Spark estimates the exploded patterns to be no larger than their input and would broadcast them.
    edges_df = join_lookup(patterns_df.hint("merge"), anchors_df, ["pattern"]).where(
        F.col("node") != F.col("anchor")
    )
    return edges_df.select("node", "anchor").distinct()


def _generate_wildcard_patterns(models_df: DataFrame) -> DataFrame:
    """Generate one `pattern` per wildcard position, inserted between characters (`skip` 0) or replacing a non-digit (`skip` 1).

    A pattern is a pair of 64-bit hashes. Names are split into segments, and the text surrounding a segment is
    hashed once for all wildcard positions in that segment, which limits the cost of very long names.
    """
    normalized_name, start, skip, segment, offset = map(
        F.col, ("plain", "start", "skip", "stretch", "cut")
    )

    def hash128(*cols: Column | str) -> Column:
        return F.struct(
            *[F.xxhash64(F.lit(salt), *cols).alias(salt) for salt in ("high", "low")]
        )

    context_hash = hash128(
        "mobile_brand",
        F.left(normalized_name, start),
        F.substr(normalized_name, start + SEGMENT_LENGTH + skip + 1),
    )
    segments_df = (
        models_df.withColumn(
            "plain", F.regexp_replace(F.lower("mobile_model"), r"(?U)\s", "")
        )
        .where(normalized_name != "")
        .withColumn("skip", F.explode(F.lit([0, 1])))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.length(normalized_name) - skip, F.lit(SEGMENT_LENGTH)
                )
            ),
        )
        .withColumns(
            {
                "around": context_hash,
                "stretch": F.substr(normalized_name, start + 1, SEGMENT_LENGTH + skip),
            }
        )
    )
    return (
        segments_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length(segment) - skip))
        )
        .where((skip == 0) | F.substr(segment, offset + 1, F.lit(1)).rlike("[^0-9]"))
        .select(
            "node",
            hash128(
                "around",
                offset,
                F.left(segment, offset),
                F.substr(segment, offset + skip + 1),
            ).alias("pattern"),
        )
    )
