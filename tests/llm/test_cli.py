"""End-to-end tests for each CLI job, with Parquet input and output. All texts, insults and URLs are synthetic."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from speclake.llm.cli import main
from speclake.session import create_local_table
from tests.llm.corpus import random_text

TEXTS = {n: random_text(n, 30) + " stupid" * (n >= 30) for n in range(40)} | {
    40: random_text(0, 30)
}
TABLES = {
    "documents": (
        "doc_id bigint, text string, source string",
        [(n, text, ("web", "books", None)[n % 3]) for n, text in TEXTS.items()],
    ),
    "examples": (
        "text string, lang string",
        [(" ".join(TEXTS.values()), "latin"), (random_text(1, 99, "αβγδε"), "greek")],
    ),
    "labels": ("doc_id bigint, toxic int", [(n, int(n >= 30)) for n in range(39)]),
    "benchmark": ("item_id bigint, text string", [(1, TEXTS[7])]),
    "pages": (
        "page_id bigint, url string, html string",
        [(1, "http://a.test/x", "<p>a"), (2, "http://b.test/", "b")],
    ),
    "urls": ("url string", [("https://www.a.test/",)]),
    "embeddings": (
        "vec_id bigint, embedding array<double>",
        [(n, [float(n * n), 1.0]) for n in range(20)],
    ),
    "queries": ("vec_id bigint, embedding array<double>", [(5, [25.0, 1.0])]),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the selected `TABLES` and returns its output path."""

    def run_job(job: str, tables: list[str], *options: str) -> str:
        for name in tables:
            schema, rows = TABLES[name]
            create_local_table(spark, rows, schema).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        main(
            [
                job,
                *(f"--{name}={tmp_path}/{name}.parquet" for name in tables),
                f"--target={tmp_path}/{job}",
                *options,
            ]
        )
        return f"{tmp_path}/{job}"

    return run_job


def column_by_id(spark, path: str, column: str) -> dict:
    return dict(spark.read.parquet(path).select("doc_id", column).collect())


@pytest.mark.parametrize(
    ("job", "tables", "dropped"),
    [
        ("drop-toxic", ["labels"], range(30, 40)),
        ("drop-near-duplicates", [], [40]),
        ("decontaminate", ["benchmark"], [7]),
    ],
)
def test_filter_jobs_drop_only_matching_documents(spark, run, job, tables, dropped):
    actual = column_by_id(spark, run(job, ["documents", *tables]), "text")
    assert actual == {n: text for n, text in TEXTS.items() if n not in dropped}


def test_adds_language_and_token_count_columns(spark, run):
    language_output = run("identify-language", ["documents", "examples"])
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_output = run(
        "count-tokens",
        [],
        "--documents",
        language_output,
        "--tokenizer",
        tokenizer_path,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert column_by_id(spark, token_output, "lang_pred") == dict.fromkeys(
        TEXTS, "latin"
    )
    assert column_by_id(spark, token_output, "n_tokens") == {
        n: len(tokenizer.encode(text)) for n, text in TEXTS.items()
    }


def test_removes_duplicate_line(spark, run):
    assert column_by_id(spark, run("dedup-lines", ["documents"]), "text") == TEXTS | {
        40: ""
    }


def test_shards_mixed_documents(spark, run):
    mix_output = run(
        "mix", ["documents"], "--budget=2", "--max-copies=2", "--weights", "web=3", "=1"
    )
    rows = spark.read.parquet(
        run("shard", [], "--documents", mix_output, "--shards=3")
    ).collect()
    assert Counter(row.doc_id for row in rows) == {n: 2 for n in TEXTS if n % 3 != 1}
    assert {row.shard for row in rows} == {0, 1, 2}


def test_fetches_archived_pages_by_url_prefix(spark, run):
    fetch_output = run(
        "fetch", ["urls"], "--archive", run("archive", ["pages"]), "--prefix"
    )
    assert [
        (row.page_id, row.payload) for row in spark.read.parquet(fetch_output).collect()
    ] == [(1, b"<p>a")]


def test_finds_nearest_neighbours(spark, run):
    result_df = spark.read.parquet(
        run("neighbours", ["embeddings", "queries"], "--count=2")
    )
    assert sorted(map(tuple, result_df.collect())) == [(5, 1, 4, 9.0), (5, 2, 6, 11.0)]


def test_exits_with_error_on_invalid_options_or_existing_target(run, tmp_path):
    with pytest.raises(SystemExit, match="negative"):
        run("dedup-lines", ["documents"], "--max-edits=-1")
    (tmp_path / "archive").mkdir()
    with pytest.raises(SystemExit, match="exists already"):
        run("archive", ["pages"])
