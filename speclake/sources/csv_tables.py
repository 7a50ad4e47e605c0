"""Lossless CSV reads and writes, and support for directories of CSV files with different headers.

Files are UTF-8 with a header and RFC 4180 quoting. A null is an empty field and an empty string is `""`.
Whitespace, line breaks and strings such as `NA` are preserved. The one exception is a null in a single-column table,
which is a blank line and does not round-trip.
"""

import csv
import gzip
import io
import math
import uuid
import zlib
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from speclake.functions.csv_line import get_malformed_reason, split_fields
from speclake.functions.values import column
from speclake.operators.columns import disambiguate_names
from speclake.schemas import text_schema
from speclake.session import collect_bounded, create_local_table, map_concurrently
from speclake.sources.files import (
    FileInfo,
    listed_path,
    literal_path,
    read_first_bytes,
    require_replaceable,
)
from speclake.sources.lines import MAX_SPLITS, read_lines, summarize_splits

# A file with multiline values is read by a single task, so keep files close to the size of a typical input split.
ROWS_PER_FILE = 500_000

DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
WRITE_OPTIONS = DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}
# Gzip files are not splittable, so write smaller files to preserve read parallelism on medium-sized daily partitions.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": str(ROWS_PER_FILE // 5)}

# A CSV file larger than this is assumed to contain more than a header.
HEADER_BYTES = 1 << 16

# Metadata columns added by `CsvFiles`: the record's source file and a position that increases within that file.
FILE, POSITION = "_file", "_position"
SCAN_COLUMNS = (FILE, POSITION, "_problem", "_odd", "_metadata")

SKIPPED_FILES_SCHEMA = "path string, bad_records bigint, problem string"


class CsvLayout(NamedTuple):
    """The metadata needed to parse a CSV file. A file with multiline values is not splittable."""

    header: tuple[str, ...]
    multi_line: bool


def csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    """Return a reader for `DIALECT`. With `multi_line`, values may contain line breaks, but files are not splittable."""
    # Spark reads `""` as null when `nullValue` is empty. With a random sentinel that matches no real value, only
    # unquoted empty fields are null.
    return spark.read.format("csv").options(
        **DIALECT, multiLine=multi_line, nullValue=uuid.uuid4().hex
    )


def has_line_breaks(table: DataFrame) -> Column:
    """Return a `multi_line` aggregate to observe on write: whether any column name or value contains a line break."""
    strings = F.concat_ws(
        "",
        *[
            column(field.name)
            for field in table.schema
            if field.dataType == StringType()
        ],
    )
    in_header = any(char in name for name in table.columns for char in "\r\n")
    return (
        (F.count_if(strings.contains("\n") | strings.contains("\r")) > 0) | in_header
    ).alias("multi_line")


def has_no_records(spark: SparkSession, file: FileInfo) -> bool:
    """Return whether a plain or gzip file is readable and contains at most a header."""
    if file.size >= HEADER_BYTES:
        return False
    content = read_first_bytes(spark, file.path, file.size)
    if file.name.endswith(".gz"):
        try:
            content = gzip.GzipFile(fileobj=io.BytesIO(content)).read(HEADER_BYTES)
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return False
    return len(content) < HEADER_BYTES and b"\n" not in content.strip()


def write_csv(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write a table as a directory of CSV files, refusing to overwrite anything but a previous export.

    Returns whether any column name or value contains a line break, to be passed to `read_csv` as `multi_line`.
    """
    require_replaceable(table.sparkSession, path)
    observation = Observation()
    writer = (
        table.observe(observation, has_line_breaks(table))
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.options(**WRITE_OPTIONS, partitionOverwriteMode="static").csv(path)
    return observation.get["multi_line"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV table with an explicit schema, failing on any header or record that does not match it.

    Files are splittable unless values contain line breaks. If `multi_line` is None, an extra text scan detects it.
    """
    if multi_line is None:
        multi_line = (
            not read_lines(spark, [path])
            .where(_has_unbalanced_quotes(F.col("line_text")))
            .isEmpty()
        )
    reader = (
        csv_reader(spark, multi_line)
        .schema(schema)
        .options(enforceSchema=False, mode="FAILFAST")
    )
    return reader.option("columnPruning", False).load(literal_path(path))


def export_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV and read it back."""
    return read_csv(table.sparkSession, path, table.schema, write_csv(table, path))


def write_report(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Export the tables concurrently, each to `folder/<name>`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: export_csv(tables[name], f"{folder}/{name}"), tables
            ),
        )
    )


class CsvFiles:
    """Reads CSV files as string columns and unions them by column name.

    Spark matches columns across files by position, so files are grouped by `CsvLayout` and each group is scanned
    separately. External files (written by another tool, so absent from `known_layouts`) first get a text scan to infer
    their layout. With `screen`, that scan also validates each line, so `unreadable` only has to parse suspect files.

    With `ignore_case`, column names are lowercased. `null_tokens` are read as null in external files only. `folders`,
    if given, must contain no other files matching `pattern`; listing them is faster than looking up each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        known_layouts: Mapping[str, CsvLayout],
        *,
        folders: Sequence[str] = (),
        pattern: str = "*.csv",
        ignore_case: bool = False,
        null_tokens: Collection[str] = (),
        screen: bool = False,
    ):
        self._spark = spark
        self._folders = folders
        self._pattern = pattern
        self._null_tokens = null_tokens
        external_paths = {path for path in paths if path not in known_layouts}
        self._torn = (
            _find_corrupt_files(
                spark, sorted(path for path in external_paths if path.endswith(".gz"))
            )
            if screen
            else []
        )
        self._foreign = external_paths.difference(self._torn)
        inferred_layouts, self._suspects = (
            _inspect_files(spark, sorted(self._foreign), screen)
            if self._foreign
            else ({}, set())
        )
        self._layouts = {
            path: (
                layout._replace(header=tuple(map(str.lower, layout.header)))
                if ignore_case
                else layout
            )
            for path, layout in {**known_layouts, **inferred_layouts}.items()
        }
        self.headless = sorted(self._foreign - set(inferred_layouts))

    def read(self, skip_paths: Collection[str] = ()) -> DataFrame:
        """Read the records of all files except `skip_paths`. An unreadable file fails the job."""
        for path in [*self.headless, *self._torn]:
            if path not in skip_paths:
                raise ValueError(
                    f"Cannot read {path}: it {'is damaged' if path in self._torn else 'has no header'}."
                )
        records = self._records(
            [path for path in self._layouts if path not in skip_paths]
        )
        failure = F.raise_error(F.format_string("Cannot read %s: %s", FILE, "_problem"))
        return records.where(
            F.when(F.col("_problem").isNull(), True).otherwise(failure.isNull())
        ).drop("_problem")

    def unreadable(self) -> list[tuple[str, int, str]]:
        """Return the path, malformed record count and a sample error for each file that cannot be fully read."""
        failures = [(path, 0, "no_header") for path in self.headless] + [
            (path, 0, "corrupt_file") for path in self._torn
        ]
        if self._suspects:
            malformed_df = self._records(sorted(self._suspects)).where(
                F.col("_problem").isNotNull()
            )
            file_errors = collect_bounded(
                malformed_df.groupBy(FILE).agg(F.count("*"), F.min("_problem")),
                MAX_SPLITS,
                "broken files",
            )
            failures += [
                (listed_path(file), malformed_count, reason)
                for file, malformed_count, reason in file_errors
            ]
        return sorted(failures)

    def _records(self, paths: Collection[str]) -> DataFrame:
        groups = defaultdict(list)
        for path in sorted(paths):
            groups[
                self._layouts[path], bool(self._null_tokens) and path in self._foreign
            ].append(path)
        if not groups:
            return create_local_table(
                self._spark, [], f"{FILE} string, {POSITION} bigint, _problem string"
            )
        if (
            self._folders
            and len(groups) == 1
            and len(paths) == len(self._layouts)
            and not self.headless
        ):
            groups = dict.fromkeys(groups, self._folders)
        aliases = disambiguate_names(
            (name for layout, _ in groups for name in layout.header), SCAN_COLUMNS
        )
        validate = not self._suspects.isdisjoint(paths)
        scans = [
            self._scan(
                group_paths,
                layout,
                aliases,
                validate,
                self._null_tokens if use_null_tokens else (),
            )
            for (layout, use_null_tokens), group_paths in groups.items()
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
        )

    def _scan(
        self,
        paths: Sequence[str],
        layout: CsvLayout,
        aliases: Mapping[str, str],
        validate: bool,
        null_tokens: Collection[str],
    ) -> DataFrame:
        header, multi_line = layout
        field_names = [
            aliases[name] if header.index(name) == i else f"_repeat_{i}"
            for i, name in enumerate(header)
        ]
        records = (
            csv_reader(self._spark, multi_line)
            .options(
                columnNameOfCorruptRecord="_odd",
                columnPruning=not (validate or multi_line),
            )
            .options(recursiveFileLookup=True, pathGlobFilter=self._pattern)
            .load(
                [literal_path(path) for path in paths],
                schema=text_schema([*field_names, "_odd"]),
            )
        )
        # Without column pruning, Spark flags records whose field count differs from the header's. Short ones are valid.
        corrupt_record = (
            F.btrim("_odd", F.lit("\r\n")) if validate else F.lit(None).cast("string")
        )
        reason = F.when(
            corrupt_record.isNotNull(),
            get_malformed_reason(
                corrupt_record, split_fields(corrupt_record), F.lit(len(header))
            ),
        )
        # A split has fewer records than bytes, so its byte offset plus the row index in the task preserves file order.
        task_row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        data_columns = [aliases[name] for name in dict.fromkeys(header)]
        selected = records.select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start") + task_row_index,
            F.concat(
                reason,
                F.lit(" in the record of "),
                F.coalesce(column(data_columns[0]), F.lit("null")),
            ),
            *[
                F.when(~value.isin(*null_tokens), value) if null_tokens else value
                for value in map(column, data_columns)
            ],
        )
        return selected.toDF(FILE, POSITION, "_problem", *data_columns)


def _find_corrupt_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the files that cannot be fully decompressed, bisecting `paths` whenever a scan fails."""
    try:
        if paths:
            read_lines(spark, paths).count()
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        mid = len(paths) // 2
        return (
            _find_corrupt_files(spark, paths[:mid])
            + _find_corrupt_files(spark, paths[mid:])
            if mid
            else paths
        )
    return []


def _inspect_files(
    spark: SparkSession, paths: Sequence[str], screen: bool
) -> tuple[dict[str, CsvLayout], set[str]]:
    """Return the inferred layout of each file with a header, and the subset of paths that may have malformed records."""
    line = F.col("line_text")
    splits = summarize_splits(
        read_lines(spark, paths),
        F.min_by(F.when(F.col("start") == 0, line), "position").alias("header"),
        F.bool_or(_has_unbalanced_quotes(line)).alias("multi_line"),
        F.max(_field_count(line) if screen else F.lit(math.inf)).alias("widest"),
    )
    multi_line_files = {split.file for split in splits if split.multi_line}
    headers = {
        split.file: tuple(*csv.reader([split.header]))
        for split in splits
        if split.header
    }
    suspect_files = {
        split.file
        for split in splits
        if split.file in headers and split.widest > len(headers[split.file])
    }
    layouts = {
        listed_path(file): CsvLayout(header, file in multi_line_files)
        for file, header in headers.items()
    }
    return layouts, set(map(listed_path, suspect_files))


def _has_unbalanced_quotes(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def _field_count(line: Column) -> Column:
    """Return a line's field count, or infinity if its quoting is malformed. Unquoted lines only need a comma count."""
    fields = split_fields(line)
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    field_count = F.when(~line.contains('"'), comma_count + 1).when(
        F.array_join(fields, ",") == line, F.array_size(fields)
    )
    return field_count.otherwise(math.inf)
