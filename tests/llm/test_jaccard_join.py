"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from speclake.llm import queries, queries_sql, shingles
from speclake.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.brute_force import groups_of
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)
from tests.support import assert_matches_sql, sorted_rows


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    non_empty_ids = sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id])
    scores = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(non_empty_ids, 2)
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


@pytest.fixture(scope="module")
def tangled() -> list[tuple[int, str]]:
    """Return near-duplicates around the threshold, a sliding-window chain, and overlapping small-vocabulary texts."""
    rng = random.Random(5)
    base_words = random_text(1, 40).split()
    chain_words = random_text(2, 90).split()
    texts = [
        " ".join(
            word if rng.random() > 0.09 else rng.choice("xyz") for word in base_words
        )
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 30]) for start in range(0, 60, 5)]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(90)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_data_groups_match_reference_sql(spark, small):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, small),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        small,
    )


def test_components_match_brute_force(spark, tangled, monkeypatch):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 500)
    shingle_sets = {doc_id: shingle_set(text, 2) for doc_id, text in tangled}
    groups = groups_of(
        list(shingle_sets), list(brute_force_similar_pairs(shingle_sets, 0.65))
    ).values()
    expected = sorted(
        {
            (doc_id, len(shingle_sets[doc_id]), min(group))
            for group in groups
            for doc_id in group
        }
    )
    assert (
        sorted_rows(
            find_similar_components(make_documents(spark, tangled), Similarity(2, 0.65))
        )
        == expected
    )


@pytest.mark.parametrize("orders", [1, 4])
def test_finds_all_pairs_regardless_of_number_of_orderings(
    spark, tangled, no_broadcast, orders
):
    first_id_by_shingles = {
        shingle_set(text, 2): doc_id for doc_id, text in reversed(tangled)
    }
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, tangled), Similarity(2, 0.6, orders)
    )
    expected = brute_force_similar_pairs(
        {doc_id: doc_shingles for doc_shingles, doc_id in first_id_by_shingles.items()},
        0.6,
    )
    assert 0.6 in expected.values()
    assert sorted_rows(pairs_df) == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    assert sorted_rows(members_df) == [
        (doc_id, first_id_by_shingles[shingle_set(text, 2)]) for doc_id, text in tangled
    ]


def test_keeps_one_row_per_duplicate_group_for_edge_cases(spark, no_broadcast):
    long_text = random_text(9004, 30_000)
    null_id_text = random_text(9009, 25)
    duplicates = [
        (9100, f"{long_text} more"),
        (9101, "Two\tWORDS"),
        (9102, "two words"),
    ]
    retained_rows = [
        (9103, f"{long_text[:150_000]} {random_text(3, 7000)}"),
        (9104, "É"),
        (9105, "é"),
        (9106, null_id_text),
    ]
    documents = make_documents(spark, [*edge_case_rows(), *duplicates, *retained_rows])
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_input_columns_preserved(rows := deduplicated_df.collect())
    expected = {*edge_case_rows(), duplicates[1], *retained_rows} - {
        (None, null_id_text)
    }
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)


def test_assigns_component_to_every_edge_case_row(spark):
    expected = Counter(
        (doc_id, len(shingle_set(text, 5)), doc_id) for doc_id, text in edge_case_rows()
    )
    assert (
        Counter(
            map(
                tuple,
                find_similar_components(
                    make_documents(spark, edge_case_rows())
                ).collect(),
            )
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_components(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_similar_components(make_documents(spark, []), Similarity(threshold=0))
