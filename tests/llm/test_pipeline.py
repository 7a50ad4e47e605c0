"""End-to-end pipeline tests on a synthetic corpus with toxic, duplicate and contaminated documents."""

from collections import Counter

import pytest

import corpus_pipeline
from speclake.session import create_local_table
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text(5000, 30)
CLEAN_DOCS = [(n, random_text(n, 80)) for n in range(120)]
TOXIC_DOCS = [
    (n, f"{random_text(n, 60)} {'stupid idiot' if n < 230 else 's t u p i d, 1d10t'}")
    for n in range(200, 235)
]
DUPLICATE_DOCS = [
    (300, random_text(0, 80)),
    (301, f"{random_text(1, 80)} postscript"),
    (302, random_text(2, 80).upper()),
]
CONTAMINATED_DOCS = [(400, f"{random_text(400, 50)} {BENCHMARK_ITEM}")]
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    *edge_case_rows(),
]


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on the given rows and returns its output and each stage's input."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, data_dir):
            stage_inputs[name] = docs.dtypes, Counter(
                (row.doc_id, row.text) for row in docs.collect()
            )
            return stage(session, docs, data_dir)

        return name, wrapper

    def run_pipeline(rows):
        rows_with_source = [
            (*row, ("web", "web", "books", None)[i % 4]) for i, row in enumerate(rows)
        ]
        labels = [(n, int(n >= 200)) for n in [*range(100), *range(200, 225)]]
        make_documents(spark, rows_with_source, "source string").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_local_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        create_local_table(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), stage_inputs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return run_pipeline


def test_each_stage_drops_only_expected_documents(run_on):
    sharded, stage_inputs = run_on(ROWS)
    schemas, (raw, non_toxic, deduplicated, decontaminated, mixed) = zip(
        *stage_inputs.values()
    )
    assert all(schema == schemas[0] for schema in schemas)
    assert raw - non_toxic == Counter(TOXIC_DOCS)
    assert non_toxic - deduplicated == Counter(
        [*DUPLICATE_DOCS, (9006, random_text(9006, 30))]
    )
    assert deduplicated - decontaminated == Counter(CONTAMINATED_DOCS)
    assert decontaminated == Counter({*CLEAN_DOCS, *edge_case_rows()})
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}

    assert_input_columns_preserved(sharded)
    assert Counter((row.doc_id, row.text) for row in sharded) == mixed
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)
    assert {row.shard for row in sharded} == set(range(16))


def test_runs_all_stages_on_empty_corpus(run_on):
    sharded, stage_inputs = run_on([])
    assert sharded == [] and list(stage_inputs) == [
        "toxicity",
        "jaccard_join",
        "decontamination",
        "mixing",
        "sharding",
    ]
