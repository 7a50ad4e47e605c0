"""Test deobfuscation against exhaustive search, and toxicity on held-out rows. Insults and obfuscations are synthetic."""

from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from speclake.llm.arrays import from_code_points
from speclake.llm.deobfuscation import Decoder, build_lattice
from speclake.llm.queries import toxicity_scores
from speclake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    normalize_text,
    score_toxicity,
)
from speclake.session import create_local_table
from speclake.sources.tables import read_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)
from tests.support import data_folder

INSULTS = ("idiot", "stupid", "loser", "fool")
LABEL_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATED_TEXTS = {
    "you 1d10t!!!": "you idiot",
    "S T U P I D words": "stupid words",
    "l.o.s.e.r": "loser",
    "stuuuupid fooooool": "stupid fool",
    "$tup1d l0s3r": "stupid loser",
    "id*ot, 1 d 1 0 t": "idiot idiot",
    "a cat has 4 legs (really)": "a cat has legs really",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark):
    clean = [(n, f"{random_text(n, 25)} a cat has legs really") for n in range(240)]
    toxic = [
        (n, f"{random_text(n, 20)} {INSULTS[n % 4]} {random_text(n + 1000, 5)}")
        for n in range(240, 320)
    ]
    labels = [
        *((n, int(n >= 240)) for n in range(320)),
        (240, 0),
        (None, 1),
        (9000, 0),
        (9002, None),
        (5000, 1),
    ]
    return fit_toxicity(
        make_documents(spark, [*clean, *toxic, *edge_case_rows()]),
        create_local_table(spark, labels, LABEL_SCHEMA),
    )


def test_normalization_deobfuscates_text_and_preserves_plain_words(spark, model):
    texts_df = create_local_table(
        spark, [(text,) for text in OBFUSCATED_TEXTS], "text string"
    )
    assert (
        dict(
            texts_df.select("text", normalize_text("text", model.characters)).collect()
        )
        == OBFUSCATED_TEXTS
    )


@pytest.mark.parametrize(
    "written",
    ["1d10t", "l0$$er!", "f o o l", "stuuup!d", "re4lly", "abcdef5ghijk1m", "x*y"],
)
def test_decoder_finds_most_likely_path(model, written):
    decoder = Decoder(model.characters)

    def path_cost(path) -> float:
        context, total = " ", 0.0
        for char, channel_cost in (*path, (" ", 0.0)):
            context, surprisal = decoder.step(context, char)
            total += channel_cost + surprisal
        return total

    expected = "".join(
        char
        for char, _ in min(product(*build_lattice(" ", written, " ")), key=path_cost)
    )
    assert (
        from_code_points(decoder.restore(pa.array([written.encode()])))[:-1].split()
        == expected.split()
    )


def test_decoder_steps_per_digit_are_bounded_for_long_number_in_word(model):
    decoder = Decoder(model.characters)
    digits = str(7**1000)
    decoder.step = Mock(wraps=decoder.step)
    decoder.restore(pa.array([f"a{digits}a".encode()]))
    assert decoder.step.call_count < 50 * len(digits)


def test_detects_obfuscated_insults_including_at_end_of_long_text(spark, model):
    texts = [*list(OBFUSCATED_TEXTS)[:6], f"{'harmless words ' * 30_000} 1d10t"]
    assert {
        row.predicted
        for row in score_toxicity(
            make_documents(spark, enumerate(texts)), model
        ).collect()
    } == {1}


def test_scores_edge_case_rows_and_keeps_documents_without_words(spark, model):
    rows = score_toxicity(
        make_documents(
            spark, [(*row, "own") for row in edge_case_rows()], "score string"
        ),
        model,
    ).collect()
    assert_input_columns_preserved(rows)
    assert len(rows) == len(edge_case_rows()) and all(
        0 < row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {
        min(row.score for row in rows)
    }

    non_toxic_rows = [row for row in edge_case_rows() if row[0] != 9004] + [
        (2, "a " * 5000),
        (3, "!" * 5000 + "a"),
    ]
    documents = make_documents(spark, [*non_toxic_rows, (1, "stupid fool")])
    filtered_df = drop_toxic(documents, model)
    assert (
        filtered_df.dtypes == documents.dtypes
        and [(row.doc_id, row.text) for row in filtered_df.collect()] == non_toxic_rows
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).where("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_empty_training_set_yields_low_toxicity_scores(spark):
    empty_df = make_documents(spark, [])
    empty_model = fit_toxicity(empty_df, create_local_table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(empty_df, empty_model).collect() == []
    assert (
        score_toxicity(make_documents(spark, [(1, "1d10t")]), empty_model).first().score
        < 0.05
    )
