"""Corpus queries that run each operator with production settings, given a session and a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.llm.batches import to_utf8
from speclake.llm.decontamination import flag_contamination
from speclake.llm.jaccard_join import Similarity, find_similar_components
from speclake.llm.language import fit_language_filters, identify_language
from speclake.llm.line_dedup import dedup_lines
from speclake.llm.mixing import Mix, plan_mix, cyclic_weights
from speclake.llm.neighbours import build_index, calibrate, find_nearest_neighbours
from speclake.llm.sharding import assign_shards, text_group_key, text_size
from speclake.llm.token_counts import count_tokens, load_vocabulary
from speclake.llm.toxicity import fit_toxicity, score_toxicity
from speclake.llm.warc import find_captures, read_captures, write_archive
from speclake.sources.scratch import materialize, scratch_folder
from speclake.sources.tables import read_table

NUM_SHARDS = 16
CONTEXT_TOKENS = 1024
NUM_NEIGHBOURS = 10
TRAINING_MIX = Mix(cyclic_weights((3, 1, 2)), budget=1.5, max_copies=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = _read_documents(spark, folder).withColumn("held_out", _in_fold(0, of=5))
    filters = fit_language_filters(documents.where(~F.col("held_out")))
    return identify_language(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, look up every URL in the capture index, and return metadata for the records read back."""
    pages = read_table(spark, folder, "pages")
    archive_dir = scratch_folder(spark, "archive")
    write_archive(pages, archive_dir, min_revisit_bytes=1000)
    return read_captures(find_captures(pages, archive_dir), archive_dir).select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, keeping identical texts together."""
    stat_columns = {
        "size": text_size(),
        "text_crc32": F.crc32(to_utf8("text")),
        "group": text_group_key(),
    }
    doc_stats = materialize(
        read_table(spark, folder, "documents")
        .withColumns(stat_columns)
        .select("doc_id", *stat_columns)
    )
    sharded = assign_shards(
        doc_stats, shards=NUM_SHARDS, group=F.col("group"), size=F.col("size")
    )
    annotated = sharded.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return annotated.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag context overflow. Tokenizers default to `TOKENIZER_DIR`."""
    vocabulary = load_vocabulary(
        os.path.join(
            tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
        )
    )
    return count_tokens(_read_documents(spark, folder), vocabulary).select(
        "doc_id",
        F.octet_length(to_utf8("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return find_similar_components(
        _read_documents(spark, folder), Similarity(width=4, threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, in any order, and report the item and location."""
    flagged = flag_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "coverage", "item_id", "tiles")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents from training."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = score_toxicity(documents, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding itself, at a calibrated recall of 95%."""
    embeddings = read_table(spark, folder, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.where(F.col("vec_id") % 100 == 0)
    return find_nearest_neighbours(
        index,
        queries,
        NUM_NEIGHBOURS,
        calibrate(index, queries, NUM_NEIGHBOURS, recall=0.95).visits,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that `TRAINING_MIX` samples from each document, including repeats."""
    plan = plan_mix(_read_documents(spark, folder), TRAINING_MIX).withColumn(
        "taken", F.col("size") * F.col("copies")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line in the corpus."""
    return dedup_lines(
        _read_documents(spark, folder).select("doc_id", "text"), max_edits=1
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", spread_by="doc_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold` among `of` deterministic folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
