"""Corpus-wide near-duplicate line removal using a deletion-neighbourhood join.

Two lines are within k edits if and only if deleting characters reduces both to the same variant, with at most k
distinct gaps between them. Each line emits its variants as hashed join keys, candidates are verified by edit distance
and the earliest line is kept. Each key retains only its earliest lines, which avoids an all-pairs join within a group.

A line has as many variants as characters, so expanding every line would be many times the corpus size. Two lossless
steps run first: exact duplicates are collapsed, and lines that share none of their k + 1 segments with another line
are filtered out, since they cannot be near-duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.llm.arrays import decode_utf8
from speclake.llm.batches import Columns, map_batches, iter_rows, text_key, to_utf8
from speclake.llm.edits import iter_deletion_variants, is_within_edit_distance
from speclake.llm.sieve import join_findings, bloom_prefilter, unpack_documents
from speclake.operators.joins import join_lookup
from speclake.sources.scratch import materialize, release

VARIANTS_PER_BATCH = 100_000


def dedup_lines(
    documents: DataFrame, *, max_edits: int = 1, min_chars: int = 8
) -> DataFrame:
    """Remove from `text` every line within `max_edits` character edits of an earlier one, and add `lines_removed`.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position in the text. The earlier line
    may itself be removed. Lines shorter than `min_chars` characters only match exactly, and blank lines are always
    kept. Null text stays null, and text that loses all its lines becomes empty. Rows with the same id and text are
    treated as one document; different texts with the same id are ordered by hash. Lines are never truncated, so a
    candidate line of n characters emits about n^`max_edits` keys.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    lines = _explode_lines(documents)
    blocking_keys = F.when(F.col("length") >= min_chars, _blocking_keys(max_edits))
    keyed = lines.withColumn("length", F.length("line")).withColumn(
        "pieces", blocking_keys
    )
    occurrences = materialize(
        keyed.select("place", text_key("line").alias("line_key"), "pieces")
    )
    candidates = materialize(_suspects(lines, occurrences))
    near_duplicates = materialize(
        _find_near_duplicates(candidates, max_edits).withColumn(
            "is_near_copy", F.lit(True)
        )
    )

    line_stats = occurrences.groupBy("line_key").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    duplicates = materialize(
        line_stats.where(F.col("count") > 1).join(near_duplicates, "line_key", "full")
    )
    matched = join_lookup(
        bloom_prefilter(occurrences.drop("pieces"), duplicates, "line_key"),
        duplicates,
        ["line_key"],
    )
    removed = matched.where(F.col("is_near_copy") | (F.col("place") != F.col("first")))
    by_document = materialize(
        removed.groupBy("place.owner").agg(
            F.collect_set("place.number").alias("removed")
        )
    )
    release(occurrences, candidates, near_duplicates, duplicates)
    return _remove_duplicate_lines(
        join_findings(documents, _document_key(), by_document)
    )


def _document_key() -> Column:
    """Return the key that identifies and orders documents."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("version"))


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its document key and line number in `place`."""
    keyed = documents.select(
        _document_key().alias("owner"), F.split("text", "\n").alias("lines")
    )
    lines = keyed.select("owner", F.posexplode("lines").alias("number", "line")).where(
        F.col("line").rlike(r"\S")
    )
    return lines.select(F.struct("owner", "number").alias("place"), "line")


def _blocking_keys(max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share one (Li, Deng, Wang and Feng, 2011).

    At least one of the shorter line's k + 1 segments is unedited, so it occurs at a nearby offset in the longer line.
    """
    keys, num_segments = [], max_edits + 1
    for length_diff in range(num_segments):
        shorter_len = F.col("length").cast("bigint") - length_diff
        for segment in range(num_segments):
            start, end = (
                F.floor(shorter_len * bound / num_segments).cast("int")
                for bound in (segment, segment + 1)
            )
            remaining = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining),
                min(segment, length_diff + remaining) + 1,
            ):
                keys.append(
                    F.xxhash64(
                        shorter_len,
                        F.lit(segment),
                        F.substring("line", start + shift + 1, end - start),
                    )
                )
    return F.array(*keys)


def _suspects(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return an `id`, the `line_key`, first `place` and text of each line that shares a blocking key with another."""
    segments = occurrences.select(
        "line_key", "place", F.explode("pieces").alias("piece")
    )
    shared_keys = _find_shared_keys(segments, "piece", F.xxhash64("line_key"))
    earliest = (
        bloom_prefilter(segments, shared_keys, "piece")
        .groupBy("piece", "line_key")
        .agg(F.min("place").alias("place"))
    )
    candidates = materialize(
        join_lookup(earliest, shared_keys, ["piece"], "left_semi")
        .drop("piece")
        .distinct()
    )
    texts = (
        bloom_prefilter(lines, candidates, "place").distinct().join(candidates, "place")
    )
    return texts.select(
        F.monotonically_increasing_id().alias("id"),
        "line_key",
        "place",
        to_utf8("line").alias("line"),
    )


def _find_shared_keys(df: DataFrame, key: str, line_id: Column) -> DataFrame:
    """Return the keys that occur with more than one distinct `line_id`."""
    flagged = df.groupBy(key).agg((F.min(line_id) != F.max(line_id)).alias("is_shared"))
    return materialize(flagged.where("is_shared").select(key))


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_key` of each candidate that is within `max_edits` of an earlier candidate."""
    variants = _explode_deletion_variants(candidates, max_edits)
    shared_keys = _find_shared_keys(variants, "variant", F.col("id"))
    filtered = bloom_prefilter(variants, shared_keys, "variant").join(
        candidates.select("id", "place"), "id"
    )

    # Emit a join key for each subset of gaps two lines may share, since a shared gap costs one edit instead of two.
    subsets = filtered.withColumn(
        "subset",
        F.explode(F.sequence(F.lit(0), F.expr("shiftleft(1, size(gaps)) - 1"))),
    )
    shared_gaps = F.filter("gaps", lambda _, index: F.getbit("subset", index) == 1)
    keyed = subsets.select(
        F.xxhash64("variant", shared_gaps).alias("key"),
        F.struct("place", "id").alias("line"),
        F.size("gaps").alias("deletions"),
        (max_edits - F.size("gaps") + F.bit_count("subset")).alias("allowance"),
    )
    keyed = materialize(keyed)
    min_lines = [
        F.min(F.when(F.col("deletions") <= allowance, F.col("line")))
        for allowance in range(max_edits + 1)
    ]
    earliest = materialize(
        keyed.groupBy("key").agg(F.array(*min_lines).alias("earliest"))
    )
    joined = join_lookup(keyed, earliest, ["key"]).withColumn(
        "other", F.get("earliest", "allowance")
    )
    pairs = joined.where(F.col("other.place") < F.col("line.place")).select(
        "line.id", F.col("other.id").alias("other_id")
    )

    def verify(lines: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(*pair, max_edits)
                for pair in zip(decode_utf8(lines), decode_utf8(others))
            ]
        )

    others = candidates.select(
        F.col("id").alias("other_id"), F.col("line").alias("other")
    )
    text_pairs = join_lookup(materialize(pairs.distinct()), others, ["other_id"]).join(
        candidates, "id"
    )
    release(shared_keys, keyed, earliest)
    return (
        text_pairs.where(F.arrow_udf(verify, "boolean")("line", "other"))
        .select("line_key")
        .distinct()
    )


def _explode_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per deletion variant, with the candidate's `id`, the `variant` hash and its `gaps`."""

    def to_columns(chunks: list[tuple[int, np.ndarray, np.ndarray]]) -> Columns:
        ids, hashes, gaps = zip(*chunks)
        counts = [len(chunk) for chunk in hashes]
        offsets = np.append(
            0, np.cumsum(np.repeat([rows.shape[1] for rows in gaps], counts))
        )
        gap_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate([rows.ravel() for rows in gaps])
        )
        return np.repeat(ids, counts), np.concatenate(hashes).view(np.int64), gap_lists

    def generate_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks, count = [], 0
        for line_id, line in iter_rows(batches):
            for hashes, gaps in iter_deletion_variants(
                line.decode(errors="replace"), max_edits
            ):
                chunks.append((line_id, hashes, gaps))
                if (count := count + len(hashes)) >= VARIANTS_PER_BATCH:
                    yield to_columns(chunks)
                    chunks, count = [], 0
        if chunks:
            yield to_columns(chunks)

    return map_batches(
        candidates.select("id", "line"),
        generate_variants,
        "id bigint, variant bigint, gaps array<int>",
    )


def _remove_duplicate_lines(annotated: DataFrame) -> DataFrame:
    with_lines = annotated.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("document.text", "\n"))
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(
        deduped_text
    )
    return unpack_documents(
        with_lines,
        {"text": text, "lines_removed": F.coalesce(F.array_size("removed"), F.lit(0))},
    )
