"""Test bin packing against a linear scan over the bins, and check sharding invariants."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speclake.llm.bin_packing import pack_evenly, pack_best_fit_decreasing
from speclake.llm.queries import document_shards
from speclake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)

SIZES = st.lists(st.integers(0, 60), max_size=120)
examples = settings(max_examples=200, deadline=None, database=None, derandomize=True)


def bin_loads(sizes, assignments) -> Counter:
    loads = Counter()
    for size, bin_id in zip(sizes, assignments, strict=True):
        loads[bin_id] += size
    return loads


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@examples
@given(SIZES, st.integers(1, 70))
def test_best_fit_decreasing_matches_linear_scan(sizes, capacity):
    remaining_capacity = []
    expected = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = [
            (free, bin_id)
            for bin_id, free in enumerate(remaining_capacity)
            if free >= sizes[item]
        ]
        if not candidates:
            remaining_capacity.append(capacity)
        expected[item] = (
            min(candidates)[1] if candidates else len(remaining_capacity) - 1
        )
        remaining_capacity[expected[item]] -= sizes[item]
    assert pack_best_fit_decreasing(sizes, capacity) == expected


def test_search_tree_stays_balanced_on_sorted_inserts():
    assert pack_best_fit_decreasing(range(20_000, 10_000, -1), 20_000) == list(
        range(10_000)
    )


@examples
@given(SIZES, st.integers(1, 16))
def test_pack_evenly_loads_differ_by_at_most_largest_item(sizes, num_bins):
    loads = bin_loads(sizes, pack_evenly(sizes, num_bins))
    assert set(loads) <= set(range(num_bins))
    assert max(loads[n] for n in range(num_bins)) - min(
        loads[n] for n in range(num_bins)
    ) <= max(sizes, default=0)


def test_balances_sample_documents_across_16_shards(spark, medium):
    rows = document_shards(spark, medium).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1000))
    assert_slots_are_contiguous(rows)
    loads = bin_loads([row.size for row in rows], [row.shard for row in rows])
    assert len(loads) == 16 and max(loads.values()) <= 1.01 * min(loads.values())
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_assigns_edge_cases_and_skewed_group_regardless_of_row_order(
    spark, no_broadcast
):
    rows = [
        *((n, random_text(n, 20 + n % 30)) for n in range(200)),
        *((n, random_text(-1, 99)) for n in range(200, 300)),
    ]
    rows += edge_case_rows()
    input_dfs = make_documents(spark, rows), make_documents(spark, rows[::-1])
    result, reversed_result = (
        assign_shards(df, shards=6, groups_per_task=40).collect() for df in input_dfs
    )
    assert_input_columns_preserved(result)
    assert_slots_are_contiguous(result)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert len({(row.text, row.shard) for row in result}) == len(
        {text for _, text in rows}
    )
    assert {(row.doc_id, row.shard, row.slot) for row in result} == {
        (row.doc_id, row.shard, row.slot) for row in reversed_result
    }
    sizes = [len((row.text or "").encode()) + 1 for row in result]
    loads = sorted(bin_loads(sizes, [row.shard for row in result]).values())
    assert loads[3] <= 1.02 * loads[0] and loads[4] == 100 * (
        len(random_text(-1, 99)) + 1
    )


def test_capacity_yields_near_minimal_shards_written_in_slot_order(spark, tmp_path):
    rng = random.Random(4)
    rows = [(n, None, n // 2, rng.randint(1, 200)) for n in range(600)] + [
        (600, None, None, None)
    ]
    documents = make_documents(spark, rows, "site bigint, weight int")
    sharded_df = assign_shards(
        documents,
        capacity=5000,
        group=F.col("site"),
        size=F.col("weight"),
        groups_per_task=200,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(sorted(path.glob("*.parquet"))).to_pydict()
        for path in tmp_path.glob("shards/shard=*")
    ]
    assert len(shards) <= sum(row[3] or 0 for row in rows) // 5000 + 2
    assert all(sum(filter(None, shard["weight"])) <= 5000 for shard in shards)
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
    assert sum(len(set(shard["site"])) for shard in shards) == 301


def test_handles_empty_input_and_rejects_conflicting_options(spark):
    assert assign_shards(make_documents(spark, []), shards=4).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, []), shards=4, capacity=10)
