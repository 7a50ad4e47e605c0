"""Read text files line by line, tracking each line's source file and position across input splits."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from speclake.functions.csv_line import ends_inside_quotes, split_fields
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import line_order, with_preceding_aggregate
from speclake.session import collect_bounded, create_local_table
from speclake.sources.files import copy_file, is_hidden, listed_path, literal_path
from speclake.sources.scratch import materialize, release, temporary_folder

# Maximum metadata rows collected per scan. Spark already holds an entry per file and split in memory for planning.
MAX_SPLITS = 5_000_000

# Broadcasting metadata for about a million files or splits is still far cheaper than shuffling their rows.
FILE_TABLE_BYTES = 64 << 20


def read_lines(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Read each `line_text` with its `file`, its split's `start` offset and a `position` increasing within the split."""
    if not paths:
        return create_local_table(
            spark, [], "file string, start bigint, position bigint, line_text string"
        )
    text = spark.read.options(**options).text(
        [literal_path(path) for path in paths], recursiveFileLookup=True
    )
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )


def summarize_splits(text: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect `file`, `start` and `aggregates` for each input split of `read_lines`, sorted by file and offset."""
    splits = collect_bounded(
        text.groupBy("file", "start").agg(*aggregates), MAX_SPLITS, "file splits"
    )
    return sorted(splits, key=lambda split: (split.file, split.start))


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], multi_line: bool = False
) -> tuple[DataFrame, dict[int, str]]:
    """Return all lines as `file_id`, `line_id`, `line_text` and `fields`, plus each file's first line by `file_id`.

    `file_id` is the index in `paths`, and `line_id` is the 0-based line number. Lines end in LF or CRLF. Files are
    read and split into fields once, then materialized. Line numbers come from per-split counts to avoid a shuffle.

    With `multi_line`, a line that ends inside quotes is merged with the remaining lines of its record.
    """
    with _spark_readable_paths(spark, paths) as readable_paths:
        text = read_lines(spark, readable_paths, lineSep="\n")
        materialized = materialize_fields(
            _strip_carriage_return(_join_within_splits(text) if multi_line else text)
        )
    if not multi_line:
        return _assign_line_ids(materialized, readable_paths, F.count("*"))
    fragments, first_lines = _assign_line_ids(
        _with_quote_states(materialized), readable_paths, F.sum("lines")
    )
    return _join_records(fragments.where(F.col("line_id") > 0)), first_lines


def with_fields(lines: DataFrame) -> DataFrame:
    """Split `line_text` into a `fields` column, keeping the quotes, unless that column already exists."""
    # A generator evaluates the split only once, whereas a projection would be inlined into every downstream filter.
    fields = F.explode(F.array(split_fields(F.col("line_text"))))
    return lines if "fields" in lines.columns else lines.withColumn("fields", fields)


def materialize_fields(lines: DataFrame) -> DataFrame:
    """Materialize `with_fields` for reuse, storing `line_text` only where it cannot be rebuilt from `fields`."""
    line = F.col("line_text")
    rejoined = F.array_join("fields", ",")
    materialized = materialize(
        with_fields(lines).withColumn("line_text", F.nullif(line, rejoined))
    )
    return materialized.withColumn("line_text", F.coalesce(line, rejoined))


@contextmanager
def _spark_readable_paths(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[Sequence[str]]:
    """Yield `paths`, replacing each hidden file that Spark would ignore with a temporary copy on shared storage."""
    names = [path.rpartition("/")[2] for path in paths]
    if not any(map(is_hidden, names)):
        yield paths
        return
    with temporary_folder(spark, "copies") as folder:
        # Preserve the file extension, which determines the compression codec.
        copy_paths = [
            f"{folder}/{index}{name.replace('_', '-')}"
            for index, name in enumerate(names)
        ]
        yield [
            copy_file(spark, path, target) if is_hidden(name) else path
            for path, name, target in zip(paths, names, copy_paths)
        ]


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))


def _assign_line_ids(
    df: DataFrame, paths: Sequence[str], line_count: Column
) -> tuple[DataFrame, dict[int, str]]:
    file_ids = {path: file_id for file_id, path in enumerate(paths)}
    file_id_by_first_position = {}
    lines_before = defaultdict(int)
    splits = []
    for file, start, split_line_count, first_position in summarize_splits(
        df, line_count, F.min("position")
    ):
        file_id = file_ids[listed_path(file)]
        if not lines_before[file_id]:
            file_id_by_first_position[first_position] = file_id
        splits.append((file, start, file_id, lines_before[file_id] - first_position))
        lines_before[file_id] += split_line_count
    first_rows = (
        df.where(F.col("position").isin(*file_id_by_first_position))
        .select("position", "line_text")
        .collect()
    )

    offsets_df = create_local_table(
        df.sparkSession,
        splits,
        "file string, start bigint, file_id bigint, shift bigint",
    )
    joined = join_lookup(
        df, offsets_df, ["file", "start"], broadcast_bytes=FILE_TABLE_BYTES
    )
    numbered = joined.withColumn("line_id", F.col("position") + F.col("shift"))
    first_lines = {
        file_id_by_first_position[position]: line.rstrip("\r")
        for position, line in first_rows
    }
    return numbered.drop("file", "start", "position", "shift"), first_lines


def _join_within_splits(text: DataFrame) -> DataFrame:
    """Merge the output of `read_lines` into fragments, nearly all of them complete records, without a shuffle.

    A task cannot know whether its split starts inside quotes, so it tracks both cases and only merges lines that
    belong together in both. `begins` and `ends` are bitmasks of whether a fragment begins or ends inside quotes:
    bit 0 assumes the split starts outside quotes, and bit 1 inside. Each line either *resets* the quote state to a
    fixed value, leaves it unchanged or *toggles* it, so the two cases converge at the first reset. Stray quotes in
    unquoted fields and quotes in the header never open a quoted value.
    """
    always_quoted, unknown_state = 0b11, 0b10

    def compute_end_states(
        lines: pa.RecordBatch, initial_state: int, has_header: bool
    ) -> np.ndarray:
        opens, stays_open = (
            np.array(lines[name], dtype=bool) for name in ("opens", "stays_open")
        )
        if has_header:
            opens[0] = stays_open[0] = False
        toggles = np.cumsum(opens & ~stays_open) % 2 * always_quoted
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(lines)), -1)
        )
        return (
            np.where(
                last_reset < 0,
                initial_state,
                (opens * always_quoted ^ toggles)[last_reset],
            )
            ^ toggles
        )

    def build_fragments(lines: pa.RecordBatch, states: np.ndarray) -> pa.RecordBatch:
        offsets = np.r_[
            0, np.flatnonzero(states[1:-1] != always_quoted) + 1, len(lines)
        ]
        line_groups = pa.ListArray.from_arrays(
            offsets.astype(np.int32), lines["line_text"]
        )
        metadata = {
            name: lines[name].take(offsets[:-1])
            for name in ("file", "start", "position")
        }
        merged = {
            "line_text": pc.binary_join(
                line_groups, pa.scalar(b"\n", line_groups.type.value_type)
            ),
            "lines": np.diff(offsets),
        }
        return pa.RecordBatch.from_pydict(
            metadata
            | merged
            | {"begins": states[offsets[:-1]], "ends": states[offsets[1:]]}
        )

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, state = None, unknown_state
        for batch in filter(len, batches):
            split_changed = pc.or_(
                *[
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                ]
            )
            boundaries = [0, *(np.flatnonzero(np.array(split_changed)) + 1), len(batch)]
            for start_index, end_index in zip(boundaries, boundaries[1:]):
                lines = batch.slice(start_index, end_index - start_index)
                prev_split = split
                split = (lines["file"][0].as_py(), lines["start"][0].as_py())
                state = state if split == prev_split else unknown_state
                states = np.r_[
                    state,
                    compute_end_states(
                        lines, state, has_header=split != prev_split and split[1] == 0
                    ),
                ]
                state = states[-1]
                yield build_fragments(lines, states)

    line = F.col("line_text")
    input_columns = {
        "opens": line.contains('"') & ends_inside_quotes(line),
        "stays_open": ~line.contains('"')
        | ends_inside_quotes(F.concat(F.lit('"'), line)),
        "line_text": line.cast("binary"),
    }
    schema = "file string, start bigint, position bigint, line_text binary, lines bigint, begins bigint, ends bigint"
    fragments = (
        text.withColumns(input_columns)
        .mapInArrow(merge_lines, schema)
        .withColumn("line_text", line.cast("string"))
    )
    return fragments.withColumn(
        "returns", F.octet_length(line) - F.octet_length(F.rtrim(line, F.lit("\r")))
    )


def _with_quote_states(fragments: DataFrame) -> DataFrame:
    """Resolve the `begins` and `ends` bitmasks to booleans, using the end state of the file's preceding splits."""
    in_quotes, splits = defaultdict(int), []
    for file, start, end_state in summarize_splits(
        fragments, F.max_by("ends", "position")
    ):
        splits.append((file, start, in_quotes[file]))
        in_quotes[file] = end_state >> in_quotes[file] & 1
    start_states_df = create_local_table(
        fragments.sparkSession, splits, "file string, start bigint, inside int"
    )
    joined = join_lookup(
        fragments, start_states_df, ["file", "start"], broadcast_bytes=FILE_TABLE_BYTES
    )
    return joined.withColumns(
        {name: F.getbit(name, "inside") == 1 for name in ("begins", "ends")}
    ).drop("inside")


def _join_records(fragments: DataFrame) -> DataFrame:
    """Merge fragments into one row per record, keyed by its first `line_id`. Only partial records are shuffled."""
    is_partial = F.col("begins") | F.col("ends")
    start_line_id = F.when(~F.col("begins"), F.col("line_id"))
    raw_text = F.concat("line_text", F.repeat(F.lit("\r"), F.col("returns"))).alias(
        "line_text"
    )
    partial_df = materialize(
        fragments.where(is_partial).select("file_id", "line_id", "begins", raw_text)
    )
    keyed_df = with_preceding_aggregate(
        partial_df,
        "record_id",
        start_line_id,
        F.max,
        line_order("line_id"),
        ["file_id"],
    )
    record_text = F.expr(r"listagg(line_text, '\n') WITHIN GROUP (ORDER BY line_id)")
    merged_df = keyed_df.groupBy("file_id", F.coalesce(start_line_id, "record_id")).agg(
        record_text
    )
    records = materialize_fields(
        _strip_carriage_return(merged_df.toDF("file_id", "line_id", "line_text"))
    )
    release(partial_df)
    return fragments.where(~is_partial).select(*records.columns).union(records)
