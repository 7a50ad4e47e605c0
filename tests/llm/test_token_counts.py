"""Test token counts against the Hugging Face `tokenizers` library."""

import os
import sys
import unicodedata

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from speclake.llm.queries import document_tokens
from speclake.llm.token_counts import count_tokens, load_vocabulary, count_merged_tokens
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
)
from tests.support import sorted_rows


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_file())


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_document_counts_match_library(spark, small, library_count):
    documents = pd.read_parquet(f"{small}/documents.parquet")
    counts = [
        (row.doc_id, len(row.text.encode()), library_count(row.text))
        for row in documents.itertuples()
    ]
    assert sorted_rows(document_tokens(spark, small)) == sorted(
        (*row, row[2] > 1024) for row in counts
    )


def test_edge_case_counts_match_library(spark, vocabulary, library_count):
    texts = [
        "a" * 20_001,
        "=" * 999,
        " " * 70 + "x",
        "it's we'LL don't\n\n\n",
        "a<|endoftext|><|endoftext|> b <|endof",
    ]
    texts += [
        "<|endoftext|>",
        "\x1c\x1d \x85\u200b\ufeff x",
        "1234567890" * 9,
        "e\u0301 ½ Ⅷ ٣",
    ]
    result = count_tokens(
        make_documents(spark, [*enumerate(texts), *edge_case_rows()]), vocabulary
    ).collect()
    assert_input_columns_preserved(result)
    assert len(result) == len(texts) + len(edge_case_rows())
    assert [row.n_tokens for row in result] == [
        library_count(row.text) for row in result
    ]
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_pretokenization_matches_library_across_unicode_scripts(
    spark, vocabulary, library_count
):
    # `'s` is one token after a letter, digit or whitespace, and two tokens after any other character.
    code_points = [
        *range(0x20000),
        *range(0x20000, 0x34000, 7),
        *range(0x34000, sys.maxunicode, 499),
    ]
    probes = [
        f"{chr(code_point)}'s "
        for code_point in code_points
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    rows = [
        (ord(probes[start][0]), "".join(probes[start : start + 256]))
        for start in range(0, len(probes), 256)
    ]
    result = count_tokens(make_documents(spark, rows), vocabulary).collect()
    assert [
        hex(row.doc_id) for row in result if row.n_tokens != library_count(row.text)
    ] == []


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aeltrsé", min_size=1, max_size=30)
        | st.text("-=.*", min_size=1, max_size=70),
        max_size=20,
    )
)
def test_batched_sequences_are_merged_independently(vocabulary, library_count, words):
    assert count_merged_tokens(
        [word.encode() for word in words], vocabulary
    ).tolist() == list(map(library_count, words))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(tokenizer_file("word_bpe_49k.json"))
