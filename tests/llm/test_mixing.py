"""Test data mixing: per-source targets, sampling rates and their rounding to copy counts."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speclake.llm.mixing import (
    Mix,
    mix_documents,
    plan_mix,
    cyclic_weights,
    compute_source_targets,
)
from speclake.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)
from tests.support import final_plan


def group_by_source(plan) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_balanced(plan, config: Mix):
    for rows in group_by_source(plan).values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1
        )
        uncapped_rows = [
            row for row in rows if row.size and 0 < row.rate < config.max_copies
        ]
        tilt_params = [
            math.log(row.rate / config.budget) / row.size for row in uncapped_rows
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= config.max_copies
        for row in plan
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.none() | st.text("aZé", max_size=2), st.integers(0, 1000), max_size=9
    )
)
def test_targets_match_iterative_redistribution(sizes):
    names = sorted(name for name in sizes if name is not None) + [None] * (
        None in sizes
    )
    weights, capped, shares = (
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)},
        {},
        {},
    )
    while weights:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in shares if shares[name] > 2 * sizes[name]]
        ):
            break
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del weights[name]
    assert {
        name: float(target)
        for name, target in compute_source_targets(sizes, TRAINING_MIX).items()
    } == pytest.approx(shares | capped)


def test_sample_sources_meet_targets_without_python_udfs(spark, medium):
    plan_df = source_mix(spark, medium)
    rows = plan_df.collect()
    assert_balanced(rows, TRAINING_MIX)
    assert len(rows) == 1000 and all(row.taken == row.size * row.copies for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.01
    )
    assert "Python" not in final_plan(plan_df)


def test_edge_case_mix_matches_plan_regardless_of_row_order(spark):
    rows = [
        (n, random_text(n, 1 + n % 40), ("hot", "hot", "rare", None, "unwanted")[n % 5])
        for n in range(300)
    ]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(500, "", "wordless")]
    config = Mix(
        {"hot": 1, "rare": 40, None: 2, "odd": 90, "wordless": 5},
        budget=1.2,
        max_copies=3,
    )
    plan = plan_mix(make_documents(spark, rows, "source string"), config).collect()
    assert_balanced(plan, config)
    rows_by_source = group_by_source(plan)
    assert len(plan) == len(rows) and {row.copies for row in plan if not row.size} == {
        1
    }
    assert (
        {row.copies for row in rows_by_source["unwanted"]},
        {row.copies for row in rows_by_source["rare"]},
    ) == ({0}, {3})

    documents = make_documents(spark, rows[::-1], "source string")
    mixed_df = mix_documents(documents, config)
    assert mixed_df.dtypes == documents.dtypes
    assert_input_columns_preserved(sampled_rows := mixed_df.collect())
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        plan_mix(make_documents(spark, [], "source string"), TRAINING_MIX).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative weight"):
        compute_source_targets({"a": 1}, Mix(cyclic_weights([-1])))
