"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes the SparkSession, the previous stage's output and the directory of Parquet tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from speclake.llm.decontamination import decontaminate
from speclake.llm.jaccard_join import Similarity, drop_near_duplicates
from speclake.llm.mixing import mix_documents
from speclake.llm.queries import NUM_SHARDS, TRAINING_MIX
from speclake.llm.sharding import assign_shards
from speclake.llm.toxicity import drop_toxic, fit_toxicity
from speclake.sources.scratch import materialize_result, release
from speclake.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the `labels` table. Empty documents are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group. All documents without words are kept."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of any item in the `benchmark` table. Empty documents are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times according to the training mix. Documents without words are kept once."""
    return mix_documents(docs, TRAINING_MIX)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row. Copies of the same document are adjacent."""
    return assign_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next.

    Columns other than `doc_id`, `text` and `source` are passed through. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents", spread_by="doc_id")
    for _, stage in STAGES:
        output_df = materialize_result(partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs
