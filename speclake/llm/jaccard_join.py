"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple global orders (Rong et al., 2013).

Two sets that meet the threshold share a shingle within their *prefixes* under any global shingle order. Candidate
pairs are generated under one order and must pass the prefix filter of every other order before exact verification.
Each order sorts rare shingles before common ones and uses its own hash to break ties within a frequency bucket.

Three optimizations keep the cost roughly linear in the corpus size without introducing false negatives:

- Documents with identical shingle sets are deduplicated.
- A set is pruned if it has enough exclusive shingles (found in no other set) to fill its prefix.
- The sets in a prefix shingle's posting list are first compared with a single *pivot*. This connects a cluster of
  near-duplicates, so computing components only requires checking the pairs that are not yet connected.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.llm.arrays import from_lists, mix, to_lists
from speclake.llm.batches import Columns, map_batches, text_key
from speclake.llm.shingles import (
    count_exclusive_shingles,
    shingle_set_summary,
    shingle_set_column,
)
from speclake.llm.sieve import join_findings, bloom_prefilter, unpack_documents
from speclake.operators.components import connected_components
from speclake.operators.joins import HotKeys, join_lookup
from speclake.operators.ordering import first_per_group
from speclake.sources.scratch import materialize, release

# Shingles found in fewer sets than this rank as equally rare. Higher frequencies are bucketed by powers of four.
MIN_COMMON_FREQUENCY = 16


class Similarity(NamedTuple):
    """Two texts match if the Jaccard similarity of their `width`-word shingles is at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `width` words is a single shingle.
    A null text or one without words has no shingles and matches nothing. `orders` affects performance only.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an exact numerator and denominator, so that a similarity equal to it counts as a match."""
        return (
            Fraction(str(self.threshold))
            .limit_denominator(1_000_000)
            .as_integer_ratio()
        )


def find_similar_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are never truncated. Rows with duplicate ids remain separate rows, and `component_id` is null only if every
    id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    return _label_components(documents, similarity).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each component of `find_similar_components`.

    Identical rows are reduced to one. Rows without words are never considered duplicates, so all of them are kept.
    """
    text_groups = materialize(
        _label_components(documents, similarity)
        .where(F.col("size") > 0)
        .select("text_key", "group")
    )
    duplicate_groups = materialize(
        text_groups.groupBy("group").count().where(F.col("count") > 1).select("group")
    )
    duplicate_texts = materialize(
        join_lookup(
            text_groups.distinct(), duplicate_groups, ["group"], "left_semi"
        ).select("text_key", "group")
    )
    release(text_groups, duplicate_groups)
    joined = join_findings(documents, text_key("text"), duplicate_texts)
    order_by = [
        F.col("document.doc_id").asc_nulls_last(),
        "text_key",
        F.xxhash64(F.to_json("document")),
    ]
    representatives = first_per_group(
        joined.where(F.col("group").isNotNull()), ["group"], order_by
    )
    return unpack_documents(
        joined.where(F.col("group").isNull()).unionByName(representatives), {}
    )


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its set.

    A set is identified by the smallest id among its documents. The pairs have columns `first_id`, `second_id` and
    `jaccard`; the mapping has `doc_id` and `set_id`. Unlike the components output, the number of pairs grows
    quadratically with the size of a near-duplicate cluster.
    """
    row_summaries, distinct_sets, sets = _build_shingle_sets(documents, similarity)
    prefixes = materialize(_compute_prefixes(sets, similarity))
    postings = materialize(_build_postings(prefixes))
    singleton_postings = postings.withColumns(
        {"label": F.col("member.node"), "pivot_label": F.col("pivot.node")}
    )
    candidates = _generate_pivot_pairs(postings, similarity).union(
        _generate_cross_component_pairs(singleton_postings, similarity)
    )
    edges = _verify_candidates(candidates, prefixes, sets, similarity)
    for side in ("a", "b"):
        edges = join_lookup(
            edges,
            sets.select(F.col("node").alias(side), F.col("set_id").alias(f"{side}_id")),
            [side],
        )
    id_cols = [
        F.least("a_id", "b_id").alias("first_id"),
        F.greatest("a_id", "b_id").alias("second_id"),
    ]
    members = join_lookup(
        row_summaries,
        distinct_sets.select("owner", "check", "set_id"),
        ["owner", "check"],
        "left",
    )
    return edges.select(*id_cols, "jaccard"), members.select(
        "doc_id", F.coalesce("set_id", "doc_id").alias("set_id")
    )


def _label_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the row summaries with `component_id` and `group`, a component key that is unique even if ids repeat."""
    row_summaries, distinct_sets, sets = _build_shingle_sets(documents, similarity)
    connected_sets = materialize(
        sets.select("node", "owner", "check", "set_id").join(
            _find_components(sets, similarity), "node"
        )
    )
    min_ids = materialize(
        connected_sets.groupBy("component").agg(F.min("set_id").alias("smallest_id"))
    )
    set_components = join_lookup(connected_sets, min_ids, ["component"]).select(
        "owner", "check", "component", "smallest_id"
    )
    singleton_key = F.when(
        F.col("component").isNull(), F.struct("owner", "check")
    ).alias("set")
    labels = distinct_sets.join(set_components, ["owner", "check"], "left").select(
        "owner",
        "check",
        F.struct("component", singleton_key).alias("group"),
        F.coalesce("smallest_id", "set_id").alias("component_id"),
    )
    labels = materialize(labels)
    release(distinct_sets, sets, connected_sets, min_ids)
    labelled_rows = join_lookup(row_summaries, labels, ["owner", "check"], "left")
    return labelled_rows.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _build_shingle_sets(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a summary per row, a summary per distinct non-empty set, and the shingles of the sets that may match."""
    if (
        similarity.width < 1
        or similarity.orders < 1
        or not 0 < similarity.threshold <= 1
    ):
        raise ValueError(
            "A similarity needs a positive width and number of orders, and a threshold in (0, 1]."
        )
    keyed_docs = documents.select("doc_id", "text", text_key("text").alias("text_key"))
    with_summary = keyed_docs.withColumn(
        "summary", shingle_set_summary("text", similarity.width)
    )
    row_summaries = materialize(with_summary.select("doc_id", "text_key", "summary.*"))
    by_set = row_summaries.where(F.col("size") > 0).groupBy("owner", "check", "size")
    distinct_sets = materialize(
        by_set.agg(F.min("doc_id").alias("set_id"), F.min("text_key").alias("text_key"))
    )

    exclusive_counts = count_exclusive_shingles(
        documents, similarity.width, row_summaries.agg(F.sum("size")).first()[0] or 0
    )
    numerator, denominator = similarity.ratio
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    candidate_sets = materialize(
        distinct_sets.join(exclusive_counts, "owner", "left").where(
            max_overlap * denominator >= F.col("size") * numerator
        )
    )

    texts = (
        bloom_prefilter(keyed_docs.drop("doc_id"), candidate_sets, "text_key")
        .dropDuplicates(["text_key"])
        .join(candidate_sets, "text_key")
    )
    set_cols = {
        "node": F.monotonically_increasing_id(),
        "shingles": shingle_set_column("text", similarity.width),
    }
    sets = materialize(
        texts.withColumns(set_cols).select(
            "node", "owner", "check", "set_id", "shingles"
        )
    )
    release(candidate_sets)
    return row_summaries, distinct_sets, sets


def _compute_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each set's `size` and its prefix under each global order, as `prefix_0`, `prefix_1` and so on."""
    node_shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    frequent_shingles = (
        node_shingles.groupBy("shingle")
        .count()
        .where(F.col("count") >= MIN_COMMON_FREQUENCY)
    )
    frequency_levels = materialize(
        frequent_shingles.select("shingle", F.floor(F.log2("count") / 2).alias("level"))
    )
    common_node_shingles = join_lookup(
        bloom_prefilter(node_shingles, frequency_levels, "shingle"),
        frequency_levels,
        ["shingle"],
    )
    common_by_node = common_node_shingles.groupBy("node").agg(
        F.collect_list(F.struct("shingle", "level")).alias("common")
    )
    numerator, denominator = similarity.ratio

    def compute_set_prefixes(
        shingles: np.ndarray, common_shingles: np.ndarray, common_levels: np.ndarray
    ) -> list[np.ndarray]:
        shingles = shingles.view(np.uint64)
        rank = np.zeros(len(shingles), np.uint64)
        rank[np.searchsorted(shingles, common_shingles.view(np.uint64))] = (
            common_levels << 56
        )
        prefix_len = len(shingles) * (denominator - numerator) // denominator + 1
        sort_keys = (
            rank | mix(shingles + np.uint64(order)) >> 8
            for order in range(similarity.orders)
        )
        return [
            shingles[np.argsort(key, kind="stable")[:prefix_len]] for key in sort_keys
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            prefixes_by_order = zip(
                *map(compute_set_prefixes, *map(from_lists, batch.columns[2:]))
            )
            yield batch["node"], batch["size"], *map(to_lists, prefixes_by_order)

    size_col = F.size("shingles").cast("bigint").alias("size")
    input_df = sets.join(common_by_node, "node", "left").select(
        "node", size_col, "shingles", "common.shingle", "common.level"
    )
    prefix_schema = ", ".join(
        f"prefix_{order} array<bigint>" for order in range(similarity.orders)
    )
    return map_batches(
        input_df, process_batches, f"node bigint, size bigint, {prefix_schema}"
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Build an inverted index on `prefix_0`, with one row per `shingle` and `member`.

    Each row also has its posting list's `pivot` and length (`members`). Single-member lists are dropped. The pivot is
    the member with the fewest rarer shingles, which in a cluster of edited copies is the least edited.
    """
    postings = prefixes.select(
        "node", "size", F.posexplode("prefix_0").alias("position", "shingle")
    )
    postings = postings.select(
        "shingle", F.struct("position", "node", "size").alias("member")
    )
    buckets = postings.groupBy("shingle").agg(
        F.min("member").alias("pivot"), F.count("*").alias("members")
    )
    return join_lookup(
        postings, materialize(buckets.where(F.col("members") > 1)), ["shingle"]
    )


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    prefixes = materialize(_compute_prefixes(sets, similarity))
    postings = materialize(_build_postings(prefixes))
    pivot_edges = _verify_candidates(
        _generate_pivot_pairs(postings, similarity), prefixes, sets, similarity
    )
    components = connected_components(pivot_edges.select("a", "b"))

    labelled_postings = postings
    for side, label_col in (("member", "label"), ("pivot", "pivot_label")):
        hot_keys = HotKeys(postings.select(f"{side}.node"), ["node"])
        labelled_postings = join_lookup(
            labelled_postings.select("*", f"{side}.node"),
            components,
            ["node"],
            "left",
            hot=hot_keys,
        )
        labelled_postings = labelled_postings.withColumn(
            label_col, F.coalesce("component", "node")
        ).drop("node", "component")
    labelled_postings = materialize(labelled_postings)
    cross_edges = _verify_candidates(
        _generate_cross_component_pairs(labelled_postings, similarity),
        prefixes,
        sets,
        similarity,
    )
    release(prefixes, postings, pivot_edges, labelled_postings)
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(cross_edges.select("a", "b"), known=components)
    )


def _generate_pivot_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    is_candidate = (
        F.col("member.node") != F.col("pivot.node")
    ) & _passes_positional_filter("member", "pivot", similarity)
    return (
        postings.where(is_candidate).select("member.node", "pivot.node").toDF("a", "b")
    )


def _generate_cross_component_pairs(
    labelled_postings: DataFrame, similarity: Similarity, block_size: int = 256
) -> DataFrame:
    """Generate candidate pairs of non-pivot members that share a posting list but have different component labels.

    At least one member of each pair is outside the pivot's component, so only those members form the probe side of
    the join. Long posting lists are split into blocks to limit skew.
    """
    non_pivots = labelled_postings.where(F.col("member.node") != F.col("pivot.node"))
    num_blocks = F.ceil(F.col("members") / block_size)
    outside_pivot_component = F.col("label") != F.col("pivot_label")
    probes = non_pivots.where(outside_pivot_component).select(
        "shingle",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("member").alias("probe"),
        F.col("label").alias("probe_label"),
    )
    pairs = non_pivots.withColumn(
        "block", F.pmod(F.xxhash64("member.node"), num_blocks)
    ).join(probes, ["shingle", "block"])
    is_canonical_pair = ~outside_pivot_component | (
        F.col("probe_label") < F.col("label")
    )
    candidates = pairs.where(
        is_canonical_pair & _passes_positional_filter("member", "probe", similarity)
    )
    return candidates.select("member.node", "probe.node").toDF("a", "b")


def _passes_positional_filter(
    left_col: str, right_col: str, similarity: Similarity
) -> Column:
    """Check whether two postings' sets can meet the threshold, assuming this is the first shingle they share.

    A true match always passes at its first shared shingle.
    """
    postings = F.col(left_col), F.col(right_col)
    max_overlap = F.least(
        *(posting["size"] - posting["position"] for posting in postings)
    )
    return _meets_threshold(
        max_overlap, postings[0]["size"] + postings[1]["size"], similarity
    )


def _meets_threshold(
    overlap: Column, total_size: Column, similarity: Similarity
) -> Column:
    numerator, denominator = similarity.ratio
    return overlap * denominator >= (total_size - overlap) * numerator


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) that pass the remaining prefix filters and the exact Jaccard check."""

    def join_both_sides(
        pairs: DataFrame, lookup: DataFrame, value: Column
    ) -> DataFrame:
        joined = pairs
        for side in ("a", "b"):
            values = lookup.select(F.col("node").alias(side), value.alias(f"of_{side}"))
            joined = join_lookup(
                joined, values, [side], hot=hot_keys[side], salt_by=F.struct("a", "b")
            )
        return joined

    pairs = materialize(
        candidates.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )
    if pairs.isEmpty():
        return pairs.withColumn("jaccard", F.lit(None).cast("double"))
    hot_keys = {side: HotKeys(pairs, [side]) for side in ("a", "b")}
    filtered = pairs
    if extra_prefix_cols := prefixes.columns[3:]:
        overlaps = [
            F.arrays_overlap(f"of_a.{prefix_col}", f"of_b.{prefix_col}")
            for prefix_col in extra_prefix_cols
        ]
        filtered = (
            join_both_sides(pairs, prefixes, F.struct(*extra_prefix_cols))
            .where(F.array_min(F.array(*overlaps)))
            .select("a", "b")
        )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    total_size = F.size("of_a") + F.size("of_b")
    metric_cols = [
        overlap.cast("bigint").alias("overlap"),
        total_size.cast("bigint").alias("sizes"),
    ]
    pair_metrics = materialize(
        join_both_sides(filtered, sets, F.col("shingles")).select(
            "a", "b", *metric_cols
        )
    )
    release(pairs)
    edges = pair_metrics.where(
        _meets_threshold(F.col("overlap"), F.col("sizes"), similarity)
    )
    return edges.select(
        "a",
        "b",
        (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias("jaccard"),
    )
