"""Test DataFrame operators against native windows, native joins and brute-force reference implementations."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speclake.operators import columns, ordering, reconcile
from speclake.operators.components import connected_components
from speclake.operators.dedup import row_digest
from speclake.operators.fixed_point import solve_fixed_point
from speclake.operators.joins import HotKeys, fits_broadcast, join_lookup
from speclake.operators.nearest import find_nearest_neighbors
from speclake.operators.ordering import (
    id_order,
    with_preceding_aggregate,
    with_row_number,
)
from speclake.operators.profiles import Profile, compare_columns
from speclake.operators.queries import union_by_name
from speclake.operators.sampling import sample_values
from speclake.session import collect_bounded, create_local_table
from speclake.sources.queries_sql import LATEST_VALID_LINES, select_fields_by_name
from tests.awkward import sparse_ids
from tests.brute_force import groups_of
from tests.support import assert_matches_sql, sorted_rows, list_materialized_tables


@pytest.fixture(scope="module")
def scattered(spark):
    rng = random.Random(1)
    kinds = ["hot", "hot", "cold", None]
    rows = [
        (row_id, rng.choice(kinds), rng.randint(-9, 9))
        for row_id in sparse_ids(rng, 600)
    ]
    return create_local_table(
        spark, rows, "id bigint, kind string, amount bigint"
    ).repartition(5)


@pytest.mark.parametrize("group", [[], ["kind"]])
def test_row_numbers_match_native_window(scattered, group):
    window = Window.partitionBy(*group)
    expected = scattered.withColumns(
        {
            "n": F.row_number().over(window.orderBy("id")),
            "size": F.count("*").over(window),
        }
    )
    assert sorted_rows(
        with_row_number(scattered, "n", id_order("id"), group, size="size")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_preceding_aggregates_match_native_window(scattered, no_broadcast, aggregate):
    window = (
        Window.partitionBy("kind")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = with_preceding_aggregate(
        scattered, "before", F.col("amount"), aggregate, id_order("id"), ["kind"]
    )
    assert sorted_rows(result) == sorted_rows(
        scattered.withColumn("before", aggregate("amount").over(window))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, scattered, no_broadcast, how):
    lookup_df = create_local_table(
        spark, [("hot", 1), ("unused", 2), (None, 3)], "kind string, label int"
    )
    assert not fits_broadcast(lookup_df)
    assert sorted_rows(join_lookup(scattered, lookup_df, ["kind"], how)) == sorted_rows(
        scattered.join(lookup_df, "kind", how)
    )


def test_hot_key_is_salted_across_tasks(spark, no_broadcast):
    fact_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") < 10_000, 0).otherwise(F.col("id"))
    )
    assert list(HotKeys(fact_df, ["key"]).salts.values()) == [11]


def test_nearest_neighbors_match_brute_force(spark):
    rng = random.Random(2)
    values = [
        *range(40),
        *(
            boundary + offset
            for boundary in (1 << 16, 1 << 32, 1 << 48, 1 << 62)
            for offset in range(-3, 3)
        ),
    ]
    owners = {
        "mixed": "aaabcd",
        "dominated": "a" * 60 + "bc",
        "two": "ab",
        "alone": "a",
    }
    rows = [
        (kind, item_id, rng.choice(values), rng.choice(owners[kind]), f"item {item_id}")
        for item_id, kind in zip(sparse_ids(rng, 600), [*owners] * 150)
    ]
    expected = []
    for kind, item_id, value, owner, _ in rows:
        candidates = sorted(
            (abs(row[2] - value), row[1])
            for row in rows
            if row[0] == kind and row[3] != owner
        )
        expected += [
            (item_id, rank, neighbor_id)
            for rank, (_, neighbor_id) in enumerate(candidates[:3], 1)
        ]
    items_df = create_local_table(
        spark, rows, "kind string, id bigint, value bigint, owner string, label string"
    )
    assert sorted_rows(
        find_nearest_neighbors(items_df, ["kind"], 3).select("id", "place", "other.id")
    ) == sorted(expected)


def test_connected_components_of_chain_star_and_self_loop(spark):
    nodes = sparse_ids(random.Random(3), 90)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[51:80]),
        (nodes[85], nodes[86]),
    ]
    edges_df = create_local_table(
        spark,
        [*edges, *edges[:5], (nodes[89], nodes[89]), (nodes[88], None)],
        "a bigint, b bigint",
    )
    result = (
        connected_components(edges_df).groupBy("component").agg(F.collect_set("node"))
    )
    assert {frozenset(members) for _, members in result.collect()} == set(
        groups_of([], edges).values()
    )


def test_solver_recovers_from_overshooting_steps(spark):
    def compute_terms(estimate_df):
        # Underestimate the slope by 100x so that full steps overshoot and increase the loss.
        error = F.col("node") - F.col("x")
        return estimate_df.select(
            "node", F.sinh(error), F.lit(0.01), F.cosh(error)
        ).toDF("node", "residual", "slope", "loss")

    initial_df = spark.range(3).selectExpr("id AS node", "0.5D AS x")
    tables_before = list_materialized_tables(spark)
    solution_df = solve_fixed_point(
        initial_df, compute_terms, F.col("loss"), tolerance=1e-3
    )
    assert len(list_materialized_tables(spark) - tables_before) == 1
    assert dict(sorted_rows(solution_df)) == pytest.approx({0: 0, 1: 1, 2: 2}, abs=1e-3)
    with pytest.raises(RuntimeError, match="after 2 steps"):
        solve_fixed_point(
            initial_df, compute_terms, F.col("loss"), tolerance=1e-3, max_steps=2
        )


def test_profiles_column_with_duplicates_and_nulls(spark):
    rows = [
        (row_id, text, None) for row_id, text in enumerate(["b", "a", "b", None, None])
    ]
    df = create_local_table(spark, rows, "row_id int, x string, y string")
    profile = Profile.of(df, ["x", "y"])
    assert sorted_rows(profile.key("x")) == [(5, 2, 40.0, 2, 40.0, "string")]
    assert sorted_rows(profile.columns()) == [
        ("x", "string", 2, 1, "b, a"),
        ("y", "empty", 0, 1, ""),
    ]
    assert sorted_rows(profile.value_lists(page_size=1)) == [
        ("x", 1, "b"),
        ("x", 2, "a"),
    ]
    assert sorted_rows(Profile.of(df.limit(0), ["x"]).key("x")) == [
        (0, 0, None, 0, None, "empty")
    ]
    assert sorted_rows(reconcile.key_summary(df, "x")) == [(5, 3, 2, 2)]
    assert sorted_rows(reconcile.key_summary(df, "absent")) == [(None,) * 4]
    assert sorted_rows(reconcile.value_distribution(df, ["x", "y", "absent"])) == [
        ("x", "a", 1),
        ("x", "b", 2),
    ]


def test_compare_columns_returns_nulls_for_missing_side(spark):
    old = Profile.of(
        create_local_table(spark, [(1, "7", "x")], "row_id int, a string, b string"),
        ["a", "b"],
    )
    new = Profile.of(
        create_local_table(spark, [(1, "7.5", None)], "row_id int, a string, c string"),
        ["a", "c"],
    )
    assert [tuple(row) for row in compare_columns(old, new).collect()] == [
        ("a", "bigint", "double", 1, 1, None, None, None),
        ("a", None, None, None, None, "7", 1, None),
        ("a", None, None, None, None, "7.5", None, 1),
        ("b", "string", None, 1, None, None, None, None),
        ("b", None, None, None, None, "x", 1, None),
        ("c", None, "empty", None, 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("old", "add", "figures"),
    [
        ([1, 2, None], [2, 3, 3, None, None], [3, 8, 4, 5, 0.625, 0.75, 1, 3, 2, 2]),
        ([], [1], [0, 1, 1, 1, 1, 1, 0, 0, 0, 0]),
        ([], [], [0, 0, 0, 0, None, None, 0, 0, 0, 0]),
    ],
)
def test_load_reconciliation(spark, old, add, figures):
    df = create_local_table(
        spark,
        [(key, False) for key in old] + [(key, True) for key in add],
        "key int, added boolean",
    )
    assert [
        row["count"]
        for row in reconcile.load_reconciliation(df, F.col("added"), "key").collect()
    ] == figures


def test_column_names_are_case_sensitive(spark):
    df = spark.sql("SELECT 'loud' AS Rating, '4' AS rating, 'dotted' AS `a.b`")
    schema = StructType.fromDDL("rating double, os string, `a.b` string")
    assert sorted_rows(columns.conform_columns(df, schema)) == [(4.0, None, "dotted")]
    assert sorted_rows(columns.project_columns(df, keep=["Rating"])) == [("loud",)]
    assert columns.disambiguate_names(
        ["Rating", "rating", "", "date"], reserved=["date"]
    ) == {
        "Rating": "Rating_2",
        "rating": "rating",
        "": "unnamed",
        "date": "date_2",
    }
    with pytest.raises(ValueError, match="RATING"):
        columns.require_columns(df, ["RATING"])


def test_union_widens_conflicting_types_and_fills_missing_columns(spark):
    left_df = create_local_table(spark, [(1, 2)], "a int, b int")
    right_df = create_local_table(spark, [(0.5, "x", 3)], "b double, a string, c int")
    assert sorted_rows(columns.union_by_name(left_df, right_df)) == [
        ("x", 0.5, 3),
        ("1", 2.0, None),
    ]


def test_union_of_raw_zone_and_latest_delivery(spark, folder):
    names = ["mobile_name", "camera", "seller"]
    sql = f"SELECT {', '.join(names)} FROM raw_devices UNION ALL SELECT {select_fields_by_name(names)} FROM {LATEST_VALID_LINES}"
    assert_matches_sql(union_by_name(spark, folder).select(*names), sql, folder)


def test_interleave_rejects_unpaired_columns(spark):
    with pytest.raises(ValueError, match="lonely"):
        columns.interleave_columns(
            create_local_table(
                spark, [], "key int, a_old int, a_new int, lonely_old int"
            ),
            ["key"],
        )


def test_row_digest_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    assert create_local_table(spark, rows, "x string, y string").select(
        row_digest(["x", "y"])
    ).distinct().count() == len(rows)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


@pytest.mark.parametrize("ids", ["xxhash64(id)", "if(id < 10, shiftleft(id, 59), id)"])
def test_hashed_and_clustered_ids_split_into_balanced_blocks(spark, monkeypatch, ids):
    df = spark.range(1_000_000).selectExpr(f"{ids} AS id")
    scan_inputs = []
    original_scan = ordering._scan
    monkeypatch.setattr(
        ordering,
        "_scan",
        lambda input_df, *args: scan_inputs.append(input_df)
        or original_scan(input_df, *args),
    )
    numbered_df = with_row_number(df, "n", id_order("id", like=df))
    assert (
        numbered_df.withColumn("plain", F.row_number().over(Window.orderBy("id")))
        .where("n != plain")
        .isEmpty()
    )
    block_sizes = [block["_value"] for block in scan_inputs[-1].collect()]
    assert len(block_sizes) == 32 and max(block_sizes) < 1.2 * 1_000_000 / 32


def test_sample_is_prefix_of_larger_sample(spark):
    smaller, larger = (
        sorted_rows(sample_values(spark.range(50_000), "id", size, seed=1))
        for size in (1000, 1001)
    )
    assert smaller == larger[:1000]


def test_value_lists_are_ordered_by_load_then_row_id(spark):
    rows = [
        (1, date(2024, 1, 2), "on time"),
        (9, date(2024, 1, 1), "late"),
        (2, date(2024, 1, 2), "late"),
    ]
    df = create_local_table(spark, rows, "row_id int, load_date date, x string")
    assert sorted_rows(Profile.of(df, ["x"], load="load_date").value_lists()) == [
        ("x", 1, "late, on time")
    ]


def test_conform_columns_casts_only_plain_numeric_strings(spark):
    expected = {
        "4f": (None, None),
        "nan": (None, None),
        "1.5.0": (None, None),
        "-8.0": (-8.0, -8),
        "1.5": (1.5, None),
    }
    df = create_local_table(
        spark,
        [(text,) * 3 for text in expected],
        "text string, real string, whole string",
    )
    typed_df = columns.conform_columns(
        df, StructType.fromDDL("text string, real double, whole bigint")
    )
    assert {row.text: row[1:] for row in typed_df.collect()} == expected


def test_new_edges_merge_existing_components(spark):
    existing_df = connected_components(
        create_local_table(spark, [(1, 2), (3, 4), (5, 6)], "a bigint, b bigint")
    )
    merged_df = connected_components(
        create_local_table(spark, [(2, 3), (4, 7), (8, 9)], "a bigint, b bigint"),
        existing_df,
    )
    result = merged_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(members for _, members in result.collect()) == [
        [1, 2, 3, 4, 7],
        [5, 6],
        [8, 9],
    ]
