"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from speclake.llm.edits import iter_deletion_variants, is_within_edit_distance
from speclake.llm.line_dedup import dedup_lines
from speclake.llm.queries import deduplicated_lines
from tests.brute_force import edit_distance
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)
from tests.support import sorted_rows, settings

SHORT_TEXT = st.text("abé", max_size=7)
examples = hypothesis_settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@examples
@given(SHORT_TEXT, SHORT_TEXT, st.integers(0, 3))
def test_bounded_edit_distance_matches_full_computation(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        edit_distance(first, second) <= max_edits
    )


@examples
@given(SHORT_TEXT, st.integers(0, 3))
def test_deletion_variant_hashes_match_hashes_of_shortened_lines(line, max_edits):
    expected = []
    for deleted in (
        positions
        for count in range(max_edits + 1)
        for positions in combinations(range(len(line)), count)
    ):
        ((hashes, _),) = iter_deletion_variants(
            "".join(char for n, char in enumerate(line) if n not in deleted), 0
        )
        expected.append(
            (hashes[0], *(position - offset for offset, position in enumerate(deleted)))
        )
    actual = [
        (key, *row)
        for hashes, gaps in iter_deletion_variants(line, max_edits)
        for key, row in zip(hashes, gaps)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("max_edits", "broadcast_bytes"), [(0, 1 << 20), (1, -1), (2, 1 << 20)]
)
def test_dedup_lines_matches_brute_force(spark, max_edits, broadcast_bytes):
    rng = random.Random(max_edits)

    def apply_random_edits(line: str) -> str:
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", "a", "🙂"])
                + line[position + rng.randint(0, 1) :]
            )
        return line

    base_lines = [
        "the first of the lines",
        "aaaaaaaaabaaaa",
        "ababababab",
        "short",
        "",
        " ",
    ]
    rows = [
        (
            doc_id,
            "\n".join(apply_random_edits(rng.choice(base_lines)) for _ in range(6)),
        )
        for doc_id in range(-20, 20)
    ]
    seen, expected = [], []
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            bounds = (
                (other, max_edits * (min(len(line), len(other)) >= 4)) for other in seen
            )
            if not line.strip() or all(
                edit_distance(line, other) > bound for other, bound in bounds
            ):
                retained_lines.append(line)
            seen += [line] * bool(line.strip())
        expected.append((doc_id, "\n".join(retained_lines), 6 - len(retained_lines)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result_df = dedup_lines(
            make_documents(spark, rows[::-1]), max_edits=max_edits, min_chars=4
        )
        assert (
            sorted_rows(result_df.select("doc_id", "text", "lines_removed")) == expected
        )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = random_text(9004, 30_000)
    null_id_text = random_text(9009, 25)
    duplicates = [
        (9100, f"{long_line[:-1]}!\nmine alone"),
        (9101, f"{'a' * 50_000}\n{'a' * 50_001}"),
        (9102, null_id_text),
    ]
    rows = dedup_lines(
        make_documents(spark, [*edge_case_rows(), *duplicates])
    ).collect()
    assert_input_columns_preserved(rows)
    deduplicated_rows = [
        (9100, "mine alone", 1),
        (9101, "a" * 50_000, 1),
        (9102, null_id_text, 0),
        (None, "", 1),
    ]
    expected = [
        (*row, 0) for row in edge_case_rows() if row[0] is not None
    ] + deduplicated_rows
    assert Counter(
        (row.doc_id, row.text, row.lines_removed) for row in rows
    ) == Counter(expected)


def test_removes_all_duplicate_lines_from_sample_data(spark, small):
    rows = deduplicated_lines(spark, small).collect()
    line_counts = Counter(
        line for row in rows for line in row.text.split("\n") if line.strip()
    )
    assert (
        len(rows) == 200
        and max(line_counts.values()) == 1
        and sum(row.lines_removed for row in rows) > 0
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
