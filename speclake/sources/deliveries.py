"""Select supplier files from a drop folder, read their lines and parse them into records.

Each delivery has its own header and, unless it is read with `multi_line`, one record per line. Files are read as
plain text, so files of any size are splittable and a single scan handles any number of different headers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from speclake.functions.csv_line import field_value, parse_header, get_malformed_reason
from speclake.functions.values import column
from speclake.operators.columns import disambiguate_names, zero_fill
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import id_order, with_row_number
from speclake.session import collect_bounded, create_local_table
from speclake.sources.files import list_files
from speclake.sources.lines import (
    FILE_TABLE_BYTES,
    MAX_SPLITS,
    read_numbered_lines,
    with_fields,
)
from speclake.sources.scratch import materialize
from speclake.sources.snapshots import SnapshotTable
from speclake.sources.tables import read_table

LISTING_SCHEMA = "file_name string, path string, size bigint, modified_ms bigint"


def is_top_level() -> Column:
    """Return a predicate that matches files at the top level of the drop folder."""
    return ~F.col("file_name").contains("/")


def is_csv() -> Column:
    """Return a predicate that matches file names ending in `.csv`."""
    return F.col("file_name").endswith(".csv")


def file_priority_key() -> Column:
    """Return a sort key that puts the most recently modified file first, breaking ties by file name."""
    age = F.lit("2000-01-01").cast("timestamp_ntz") - F.col("modified_at").cast(
        "timestamp_ntz"
    )
    return F.struct(age.alias("age"), "file_name")


def list_deliveries(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """List a drop folder's files, including hidden ones, with `modified_at` in the session time zone. Fail if empty."""
    files = list_files(spark, folder, recursive, hidden=True)
    if not files:
        raise ValueError(f"The drop folder {folder} has no file.")
    return create_local_table(spark, files, LISTING_SCHEMA).withColumn(
        "modified_at", _modified_at()
    )


def latest_file(listing: DataFrame) -> DataFrame:
    """Return the listing row of the latest top-level file, regardless of extension."""
    return listing.where(is_top_level()).orderBy(file_priority_key()).limit(1)


def latest_file_per_day(listing: DataFrame) -> DataFrame:
    """Return the latest top-level file per modification date, with `load_date` and a `files_superseded` count."""
    by_date = listing.where(is_top_level()).groupBy(
        F.to_date("modified_at").alias("load_date")
    )
    latest_df = by_date.agg(
        F.min_by(F.struct(*listing.columns), file_priority_key()).alias("file"),
        (F.count("*") - 1).alias("files_superseded"),
    )
    return latest_df.select("load_date", "file.*", "files_superseded")


@dataclass(frozen=True)
class Deliveries:
    """Delivered files and their lines.

    `files` has `file_id`, `file_name`, `modified_at` and `header_line`, which is null if a file has no header.
    `lines` has `file_id`, `line_id` and `line_text` for all lines after the header; `line_id` increases within a file.
    If `lines` also has a `fields` column, it is reused instead of splitting the lines again.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Load archived deliveries from the `inbound_files` and `inbound_lines` tables."""
        lines = read_table(spark, folder, "inbound_lines", spread_by="line_id")
        return cls(read_table(spark, folder, "inbound_files"), lines)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, condition: Column | None = None
    ) -> "Deliveries":
        """Load a folder's files recursively, optionally filtering the listing by `condition`."""
        listing = list_deliveries(spark, folder, recursive=True)
        filtered_listing = listing if condition is None else listing.where(condition)
        return cls.from_files(
            spark, collect_bounded(filtered_listing, MAX_SPLITS, "delivered files")
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, file_rows: Sequence[Row], multi_line: bool = False
    ) -> "Deliveries":
        """Load the files given as `list_deliveries` rows. `line_id` is a line's position after the header.

        With `multi_line`, quoted values may contain line breaks, and each record gets the `line_id` of its first line.
        """
        lines, headers = read_numbered_lines(
            spark, [file.path for file in file_rows], multi_line
        )
        rows = [
            (i, headers.get(i) or None, f.file_name, f.path, f.size, f.modified_ms)
            for i, f in enumerate(file_rows)
        ]
        files = create_local_table(
            spark, rows, f"file_id bigint, header_line string, {LISTING_SCHEMA}"
        )
        return cls(
            files.withColumn("modified_at", _modified_at()),
            lines.where(F.col("line_id") > 0),
        )

    def where(self, condition: Column) -> "Deliveries":
        """Filter the deliveries to the files that match `condition`."""
        return Deliveries(self.files.where(condition), self.lines)

    def headers(self) -> dict[str, tuple[str, ...]]:
        """Return each file's column names, keyed and sorted by file name."""
        headers_df = self.files.select("file_name", parse_header(F.col("header_line")))
        return dict(
            sorted(
                (file, tuple(header or ()))
                for file, header in collect_bounded(headers_df, MAX_SPLITS, "files")
            )
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all `headers`."""
        return list(
            dict.fromkeys(name for header in self.headers().values() for name in header)
        )

    def records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Parse each non-empty line into a row with its file metadata, field `values` and `problem`, if malformed.

        The `record` struct holds `columns`, resolved by name against the file's header. Missing columns are null.
        """
        header = parse_header(F.col("header_line"))
        requested_columns = F.lit(list(columns)).cast("array<string>")
        layouts = self.files.withColumn("_header", header).select(
            *[name for name in self.files.columns if name != "header_line"],
            F.array_size("_header").alias("_width"),
            F.transform(
                requested_columns,
                lambda name: (F.array_position("_header", name) - 1).cast("int"),
            ).alias("_places"),
        )
        lines = join_lookup(
            self.lines.where("line_text != ''"),
            layouts,
            ["file_id"],
            broadcast_bytes=FILE_TABLE_BYTES,
        )
        reason = get_malformed_reason(
            F.col("line_text"), F.col("fields"), F.col("_width")
        )
        parsed = with_fields(lines).withColumns(
            {"problem": reason, "values": F.transform("fields", field_value)}
        )
        record = F.struct(
            *[
                F.expr(f"get(values, _places[{index}])").alias(name)
                for index, name in enumerate(columns)
            ]
        )
        return parsed.withColumn("record", record).drop("fields", "_width", "_places")

    def good_records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return only the well-formed `records`."""
        return self.records(columns).where(F.col("problem").isNull())


def align_by_name(
    deliveries: Deliveries, columns: Sequence[str] | None = None
) -> DataFrame:
    """Union all files' valid records by column name, selecting `file_name`, `line_id` and `columns` (default: all)."""
    columns = deliveries.column_names() if columns is None else columns
    df = deliveries.good_records(columns).select("file_name", "line_id", "record.*")
    return df.toDF(
        "file_name",
        "line_id",
        *disambiguate_names(columns, ["file_name", "line_id", "record_no"]).values(),
    )


def number_records(df: DataFrame) -> DataFrame:
    """Replace the `line_id` from `align_by_name` with `record_no`, a 1-based row number within each file."""
    numbered = with_row_number(
        df, "record_no", id_order("line_id", like=df), ["file_name"]
    )
    return numbered.select(
        *[column("record_no" if name == "line_id" else name) for name in df.columns]
    )


def file_health(deliveries: Deliveries) -> DataFrame:
    """Return each file's `status` (`read`, `broken` or `empty`), `rows_read`, `bad_lines` and `first_bad_line`.

    A single malformed line marks the file as `broken` and sets its `rows_read` to 0. `first_bad_line` is a 1-based
    position among all lines after the header.
    """
    is_malformed = F.col("problem").isNotNull()
    records = deliveries.where(F.col("header_line").isNotNull()).records()
    counts = materialize(
        records.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if(is_malformed).alias("bad_lines"),
            F.min(F.when(is_malformed, F.col("line_id"))).alias("first_bad_id"),
        )
    )
    first_bad_lines = (
        join_lookup(deliveries.lines.select("file_id", "line_id"), counts, ["file_id"])
        .where(F.col("line_id") <= F.col("first_bad_id"))
        .groupBy("file_id")
        .agg(F.count("*").alias("first_bad_line"))
    )
    files = deliveries.files.join(counts, "file_id", "left").join(
        first_bad_lines, "file_id", "left"
    )
    status = (
        F.when(F.col("header_line").isNull(), "empty")
        .when(F.col("bad_lines") > 0, "broken")
        .otherwise("read")
    )
    return zero_fill(files, ["records", "bad_lines"]).select(
        "file_name",
        status.alias("status"),
        F.when(status == "read", F.col("records")).otherwise(0).alias("rows_read"),
        "bad_lines",
        "first_bad_line",
    )


def skip_broken_files(deliveries: Deliveries) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the fully readable files, aligned by column name, and the `file_health` of all files."""
    health_df = materialize(file_health(deliveries))
    readable_files = deliveries.files.join(
        health_df.where(F.col("status") == "read"), "file_name", "left_semi"
    )
    return align_by_name(Deliveries(readable_files, deliveries.lines)), health_df


def store_readable_files(deliveries: Deliveries, target: SnapshotTable) -> DataFrame:
    """Commit the rows from `skip_broken_files` to `target` and return the `file_health` of all files."""
    valid_df, health_df = skip_broken_files(deliveries)
    target.commit(valid_df)
    return health_df


def _modified_at() -> Column:
    return F.timestamp_millis("modified_ms").cast("timestamp_ntz")
