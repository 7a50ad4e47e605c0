"""Bloom filter joins that avoid shuffling the non-matching rows of a wide table when few of its rows match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.operators.joins import fits_broadcast, join_lookup

# Bloom filter size in 64-bit words, which limits the broadcast to 4 MB of data.
BLOOM_FILTER_WORDS = 1 << 18


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the rows of `df` whose join key `on` occurs in `keys_df`, plus some false positives.

    The false positive rate grows with tens of millions of keys, so an exact join must follow.
    """
    return (
        _with_bloom_match_flag(df, keys_df, on).where("_may_match").drop("_may_match")
    )


def join_findings(documents: DataFrame, key: Column, findings: DataFrame) -> DataFrame:
    """Left join `documents` to `findings` on `key`, nesting the document columns in a `document` struct.

    The first column of `findings` is its unique join key. Nesting the documents avoids column name collisions.
    """
    join_key = findings.columns[0]
    nested_df = documents.select(F.struct("*").alias("document"), key.alias(join_key))
    if fits_broadcast(findings):
        return nested_df.join(F.broadcast(findings), join_key, "left")
    flagged_df = _with_bloom_match_flag(nested_df, findings, join_key)
    joined_df = join_lookup(
        flagged_df.where("_may_match"),
        findings,
        [join_key],
        "left",
        salt_by="document.doc_id",
    )
    return joined_df.unionByName(
        flagged_df.where(~F.col("_may_match")), allowMissingColumns=True
    ).drop("_may_match")


def unpack_documents(
    joined_df: DataFrame, result_columns: dict[str, Column]
) -> DataFrame:
    """Flatten the `document` struct and append `result_columns`, dropping any fields with the same names."""
    names = [
        name
        for name in joined_df.schema["document"].dataType.names
        if name.lower() not in result_columns
    ]
    document_columns = [F.col("document")[name].alias(name) for name in names]
    return joined_df.select(
        *document_columns,
        *(column.alias(name) for name, column in result_columns.items()),
    )


def _with_bloom_match_flag(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    word_index = F.pmod(
        F.shiftright(F.xxhash64(on), 12), F.lit(BLOOM_FILTER_WORDS)
    ).alias("_word")
    mask = F.expr(
        f"shiftleft(1L, int(xxhash64({on}) & 63)) | shiftleft(1L, int(shiftright(xxhash64({on}), 6) & 63))"
    )
    bloom_filter_df = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    return probed_df.withColumn(
        "_may_match", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")
