"""Test language identification accuracy on held-out rows and synthetic languages."""

import numpy as np
import pytest

from speclake.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
)
from speclake.llm.queries import document_languages
from speclake.sources.tables import read_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)

# Use ten alphabets so the language bitmasks span more than one byte. Adjacent alphabets share half their letters.
LETTERS = "abcdefghijklmnopqrstuvwxyzαβγδεжзиклм"
ALPHABETS = {f"l{i}": LETTERS[3 * i : 3 * i + 6] for i in range(10)}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, random_text(seed, 400, alphabet), lang)
        for seed, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    unlabelled = [(doc_id, text, None) for doc_id, text in edge_case_rows()]
    return fit_language_filters(
        make_documents(spark, [*rows, *unlabelled, (20, None, "l0")], "lang string")
    )


def test_accuracy_on_held_out_documents(spark, medium):
    predictions = (
        document_languages(spark, medium)
        .join(read_table(spark, medium, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == 1000 and 150 < len(held_out) < 250
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_full_text_with_more_than_eight_languages(spark, filters):
    rows = [
        (n, random_text(n, 30, alphabet).upper(), lang)
        for n, (lang, alphabet) in enumerate(ALPHABETS.items(), 50)
    ]
    rows.append(
        (
            70,
            f"{random_text(1, 20_000, ALPHABETS['l0'])} {random_text(2, 30_000, ALPHABETS['l9'])}",
            "l9",
        )
    )
    predictions = identify_language(
        make_documents(spark, rows, "truth string"), filters
    ).collect()
    assert [row.lang_pred for row in predictions] == [row.truth for row in predictions]


def test_handles_edge_case_rows(spark, filters):
    result_df = identify_language(
        make_documents(
            spark, [(*row, "own") for row in edge_case_rows()], "score string"
        ),
        filters,
    )
    rows = result_df.collect()
    assert_input_columns_preserved(rows)
    assert len(rows) == len(edge_case_rows()) and result_df.columns.count("score") == 1
    ids_without_letters = {9000, 9001, 9002, 9003, -(2**63)}
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0) for doc_id in ids_without_letters
    }


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, filters):
    noise = np.random.default_rng(1).random(filters.slices.shape[1]) < 0.95
    slices = ((filters.slices[0] & 1) | noise << 1).astype(np.uint8)[None]
    documents = make_documents(
        spark,
        [
            (
                1,
                f"{random_text(7, 600, ALPHABETS['l0'])} {random_text(8, 400, 'uvwxyz')}",
            )
        ],
    )
    for false_positive_rates, expected_lang in (
        ([0, 0], "noise"),
        ([0, 0.95**3], "l0"),
    ):
        model = LanguageFilters(["l0", "noise"], slices, np.array(false_positive_rates))
        assert identify_language(documents, model).first().lang_pred == expected_lang


def test_breaks_ties_alphabetically(spark):
    documents = make_documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")], "lang string"
    )
    assert {
        row.lang_pred
        for row in identify_language(
            documents, fit_language_filters(documents)
        ).collect()
    } == {"a"}


def test_handles_empty_input_and_empty_training_set(spark, filters):
    empty_df = make_documents(spark, [], "lang string")
    assert identify_language(empty_df, filters).collect() == []
    empty_model = fit_language_filters(empty_df)
    assert (
        identify_language(make_documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
