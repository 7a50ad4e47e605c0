"""Test greedy string tiling against a naive implementation, and decontamination on synthetic benchmark items."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from speclake.llm.decontamination import Tiling, decontaminate, flag_contamination
from speclake.llm.queries import benchmark_leaks
from speclake.llm.tiling import greedy_string_tiling
from speclake.session import create_local_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)

ITEM = random_text(100, 40).split()
OTHER = random_text(101, 12)
BENCHMARK_ITEMS = [
    (7, " ".join(ITEM)),
    (8, " ".join(ITEM).upper()),
    (None, OTHER),
    (9, None),
    (10, "so short"),
    (11, "ha " * 20),
]
WORDS = st.lists(st.integers(1, 3), max_size=45)


def passage(start: int, end: int) -> str:
    return " ".join(ITEM[start:end])


CONTAMINATED_DOCS = {
    1: (f"{random_text(1, 50)} {passage(0, 40)} {random_text(2, 9)}", 7, 1.0),
    2: (
        f" {random_text(3, 3)}. ".join(
            passage(start, start + 5).title() for start in range(35, -1, -5)
        ),
        7,
        1.0,
    ),
    3: (f"{random_text(4, 30_000)} {passage(0, 20)}", 7, 0.5),
    4: (f"{passage(0, 30)}\n{OTHER}", None, 1.0),
    5: ("ha, " * 15, 11, 0.75),
}
CLEAN_DOCS = {
    6: passage(0, 19),
    7: " ".join([passage(0, 10)] * 9),
    8: " filler ".join(passage(start, start + 3) for start in range(0, 40, 3)),
    9: "so short",
}
ROWS = [
    *((doc_id, text) for doc_id, (text, _, _) in CONTAMINATED_DOCS.items()),
    *CLEAN_DOCS.items(),
    *edge_case_rows(),
]


@pytest.fixture
def benchmark(spark):
    return create_local_table(
        spark,
        [(*item, "own") for item in BENCHMARK_ITEMS * 2],
        "item_id bigint, text string, seeds string",
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(WORDS, WORDS, st.integers(1, 4))
def test_tiling_matches_naive_implementation(text, pattern, min_match):
    actual = greedy_string_tiling(
        np.array(text, np.uint64), np.array(pattern, np.uint64), min_match
    )

    def match_length(text_pos: int, pattern_pos: int) -> int:
        pairs = [*zip(text[text_pos:], pattern[pattern_pos:]), (None, 0)]
        return next(
            length
            for length, (text_word, pattern_word) in enumerate(pairs)
            if text_word != pattern_word
        )

    expected = []
    while text and pattern:
        neg_length, text_pos, pattern_pos = min(
            (-match_length(i, j), i, j)
            for i in range(len(text))
            for j in range(len(pattern))
        )
        if -neg_length < min_match:
            break
        expected.append((text_pos, pattern_pos, -neg_length))
        (
            text[text_pos : text_pos - neg_length],
            pattern[pattern_pos : pattern_pos - neg_length],
        ) = [-1] * -neg_length, [-2] * -neg_length
    assert actual == expected


def test_flags_reordered_and_partial_leaks_but_not_clean_documents(spark, benchmark):
    rows = flag_contamination(make_documents(spark, ROWS), benchmark).collect()
    assert_input_columns_preserved(rows)
    assert len(rows) == len(ROWS)
    assert {
        row.doc_id: (row.text, row.item_id, row.coverage)
        for row in rows
        if row.contaminated
    } == CONTAMINATED_DOCS
    assert {
        (row.coverage, row.item_id, row.tiles) for row in rows if not row.contaminated
    } == {(0, None, None)}
    tiles = {
        row.doc_id: [tuple(tile) for tile in row.tiles]
        for row in rows
        if row.contaminated
    }
    assert (tiles[1], tiles[3]) == ([(50, 0, 40)], [(30_000, 0, 20)])
    assert tiles[2] == [(8 * i, 35 - 5 * i, 5) for i in range(8)]


def test_seed_join_matches_all_pairs_tiling(spark):
    rng = random.Random(6)
    items, texts = (
        [rng.choices(range(1, 5), k=rng.randint(3, 30)) for _ in range(count)]
        for count in (12, 150)
    )

    def coverage(text: list[int], item: list[int]) -> float:
        return sum(
            tile.length
            for tile in greedy_string_tiling(np.uint64(text), np.uint64(item), 3)
        ) / len(item)

    def to_rows(sequences: list[list[int]]) -> list[tuple[int, str]]:
        return [
            (row_id, " ".join(map(str, words)))
            for row_id, words in enumerate(sequences)
        ]

    max_coverages = [max(coverage(text, item) for item in items) for text in texts]
    benchmark = create_local_table(spark, to_rows(items), "item_id bigint, text string")
    result_df = flag_contamination(
        make_documents(spark, to_rows(texts)), benchmark, Tiling(3, 0.6)
    ).orderBy("doc_id")
    assert 20 < sum(ratio >= 0.6 for ratio in max_coverages) < 130
    assert [row.coverage for row in result_df.collect()] == [
        ratio * (ratio >= 0.6) for ratio in max_coverages
    ]


def test_keeps_clean_rows_with_broadcast_disabled(spark, benchmark, no_broadcast):
    documents = make_documents(
        spark,
        [
            *ROWS,
            *((doc_id, CONTAMINATED_DOCS[1][0]) for doc_id in (None, *range(100, 160))),
        ],
    )
    clean_df = decontaminate(documents, benchmark)
    assert clean_df.dtypes == documents.dtypes
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        [*CLEAN_DOCS.items(), *edge_case_rows()]
    )


def test_flags_all_sample_documents_containing_benchmark_item(spark, medium):
    documents, items = (
        pd.read_parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    doc_texts, item_texts = (
        [re.sub(r"\W", "", text.lower()) for text in pdf.text]
        for pdf in (documents, items)
    )
    expected_ids = {
        doc_id
        for doc_id, text in zip(documents.doc_id, doc_texts)
        if any(item in text for item in item_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, medium).where("contaminated").collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


def test_empty_inputs_have_no_contamination(spark, benchmark):
    assert flag_contamination(make_documents(spark, []), benchmark).collect() == []
    assert (
        decontaminate(make_documents(spark, ROWS[:2]), benchmark.limit(0)).count() == 2
    )
