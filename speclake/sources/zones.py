"""Data lake zones: directories with one load per day, partitioned as `year=YYYY/month=MM/date=DD`."""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from speclake.functions.dates import PARTITION_FORMATS, load_date_parts
from speclake.functions.values import column
from speclake.operators.columns import disambiguate_names
from speclake.operators.joins import join_lookup
from speclake.schemas import LINEAGE_COLUMNS
from speclake.session import create_local_table, map_concurrently, unsorted_writes
from speclake.sources.csv_tables import (
    FILE,
    GZIP_OPTIONS,
    POSITION,
    ROWS_PER_FILE,
    SKIPPED_FILES_SCHEMA,
    WRITE_OPTIONS,
    CsvFiles,
    CsvLayout,
    has_line_breaks,
    has_no_records,
)
from speclake.sources.files import (
    FileInfo,
    glob,
    list_files,
    listed_path,
    literal_path,
    read_marker,
    scanned_uri,
    write_marker,
)
from speclake.sources.lines import FILE_TABLE_BYTES
from speclake.sources.parquet_files import is_valid_empty_file, find_unreadable_files

# Lineage columns are stored under these names to keep them separate from the supplier's columns.
STORED_LINEAGE = {"row_id": "_row_id", "file_name": "_file_name"}
RESERVED_NAMES = (
    *LINEAGE_COLUMNS,
    *STORED_LINEAGE.values(),
    *PARTITION_FORMATS,
    "batch",
)

DATE_PARTITION_PATTERN = re.compile(r"/year=(\d{4})/month=(\d\d)/date=(\d\d)(?:/|$)")
FORMAT_OPTIONS = {
    "csv": WRITE_OPTIONS,
    "csv.gz": WRITE_OPTIONS | GZIP_OPTIONS,
    "parquet": {"maxRecordsPerFile": str(10 * ROWS_PER_FILE)},
}

# This marker file identifies the input a partition was built from. It is empty while a write is in progress.
SOURCE_MARKER = "_BUILT_FROM"
PENDING_MARKER_TEXT = ""
# Each CSV directory that a zone writes records its `CsvLayout` in this file, which saves readers an extra scan.
LAYOUT_MARKER = "_LAYOUT"

# Generated row IDs start at this offset so that they sort after stored IDs.
DERIVED_ID_OFFSET = 1 << 62
IDS_PER_FILE = 1 << 42


def day_of(path: str) -> date | None:
    """Parse the partition date from a path, or return None if the path is not in a valid date partition."""
    matches = DATE_PARTITION_PATTERN.findall(path)
    try:
        return date(*map(int, matches[-1])) if matches else None
    except ValueError:
        return None


def fingerprint(files: Iterable[FileInfo]) -> str:
    """Return a hash of the files' metadata that changes whenever a file is added, removed or rewritten."""
    return hashlib.sha256(
        repr([(file.name, file.size, file.modified_ms) for file in files]).encode()
    ).hexdigest()


@dataclass(frozen=True)
class Zone:
    """A date-partitioned zone of CSV or Parquet files. Writing a day overwrites only that partition.

    `format` is `csv`, `parquet` or `csv.gz`. A `csv.gz` zone writes gzipped CSV and also reads uncompressed CSV.

    The remaining fields support zones shared with external tools. `ignore_case` lowercases CSV headers on read.
    `null_tokens` are read as null in externally written CSV files. `id_column` is the column in which those tools
    store the source order. On write, each lowercase column name is replaced by its cased form in `spellings`, if any.
    """

    spark: SparkSession
    root: str
    format: str = "csv"
    ignore_case: bool = False
    null_tokens: Collection[str] = ()
    id_column: str | None = None
    spellings: Collection[str] = ()

    def __post_init__(self):
        if self.format not in FORMAT_OPTIONS:
            raise ValueError(
                f"A zone's format is one of {list(FORMAT_OPTIONS)}, not {self.format!r}."
            )

    @property
    def is_csv(self) -> bool:
        """Whether the zone stores CSV files, compressed or not."""
        return self.format != "parquet"

    def folder(self, day: date) -> str:
        """Return the partition directory for `day`."""
        return (
            f"{self.root}/year={day.year:04d}/month={day.month:02d}/date={day.day:02d}"
        )

    def days(self, candidate_days: Iterable[date] | None = None) -> list[date]:
        """List the days with a data file, oldest first, without reading data. `candidate_days` limits the listing."""
        candidates = (
            self._dated_folders() if candidate_days is None else set(candidate_days)
        )
        return [day for day in sorted(candidates) if self._first_file(day)]

    def day_before(self, day: date) -> date | None:
        """Return the latest load date before `day`, if any. Partitions with no rows are skipped."""
        earlier_days = sorted(
            (other for other in self._dated_folders() if other < day), reverse=True
        )
        return next(filter(self._has_rows, earlier_days), None)

    def latest_day(self) -> date:
        """Return the latest load date."""
        day = self.day_before(date.max)
        if day is None:
            raise ValueError(
                f"The zone {self.root} has no {self.format} file with rows under year=/month=/date=."
            )
        return day

    def files(self, days: Iterable[date] | None = None) -> list[FileInfo]:
        """List the data files for `days`. By default list all, including unpartitioned files in a CSV zone."""
        dirs = [self.root] if days is None else map(self.folder, sorted(set(days)))
        listings = map_concurrently(
            self.spark,
            lambda dir_path: list_files(self.spark, dir_path, recursive=True),
            dirs,
        )
        data_files = (
            file
            for listing in listings
            for file in listing
            if file.name.endswith(self._endings())
        )
        return [file for file in data_files if self.is_csv or day_of(file.path)]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `days` (default: all) as `row_id`, `load_date`, `file_name` and the merged schema of their files.

        CSV columns are read as strings. `row_id` increases in source order within a day. If no ID was stored, one
        is generated from the file name order and the record's position in its file.
        """
        days = self.days(days)
        partition_dirs = [self.folder(day) for day in days]
        if self.format == "parquet" and partition_dirs:
            return self._read_parquet(partition_dirs)
        return self._with_lineage(
            self._csv_files(self.files(days), folders=partition_dirs).read()
        )

    def read_files(self, files: Sequence[FileInfo]) -> DataFrame:
        """Read the given files of the zone, with the same columns as `read`."""
        if self.format == "parquet" and files:
            return self._read_parquet([file.path for file in files])
        return self._with_lineage(self._csv_files(files).read())

    def read_latest(self) -> DataFrame:
        """Read the latest load."""
        return self.read([self.latest_day()])

    def read_history(self, day: date) -> DataFrame:
        """Read everything except `day`. Unpartitioned CSV files are included with a null `load_date`."""
        return self.read_files(
            [file for file in self.files() if day_of(file.path) != day]
        )

    def read_with_history(
        self, day: date, files: Sequence[FileInfo] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of `day` plus all readable history, and a DataFrame listing the skipped files.

        An unreadable file in `day` itself raises an error. `files` restricts the read to a subset of the zone.
        """
        files = self.files() if files is None else files
        csv = self._csv_files(files, screen=True) if self.is_csv or not files else None
        unreadable = (
            csv.unreadable()
            if csv
            else find_unreadable_files(self.spark, [file.path for file in files])
        )
        for path, _, error in unreadable:
            if day_of(path) == day:
                raise ValueError(f"Cannot read {path}: {error}")
        skipped = {path for path, _, _ in unreadable}
        df = (
            self._with_lineage(csv.read(skipped))
            if csv
            else self.read_files([f for f in files if f.path not in skipped])
        )
        return df, create_local_table(self.spark, unreadable, SKIPPED_FILES_SCHEMA)

    def write_day(self, df: DataFrame, day: date, source_id: str) -> None:
        """Overwrite the partition for `day` with `df`."""
        self.write_days(
            df.withColumn("load_date", F.lit(day)), {day: source_id}, grouped=True
        )

    def write_days(
        self, df: DataFrame, source_ids: Mapping[date, str], grouped: bool = False
    ) -> None:
        """Overwrite the partitions for the days in `source_ids` in a single job, partitioning `df` by `load_date`.

        Existing files are kept until all new ones are written. Set `grouped` if each task already holds only one
        or a few days; otherwise the rows are shuffled so that tasks do not each write a file to every partition.
        """
        if not source_ids:
            return

        def mark_pending(day: date) -> str | None:
            write_marker(self.spark, self._marker(day), PENDING_MARKER_TEXT)
            return self._first_file(day)

        def finalize_partition(day: date) -> None:
            # Dynamic overwrite replaces only partitions that receive rows, so clear any that it left untouched.
            if self._first_file(day) == old_first_files[day]:
                self._writer(self._as_stored(df.limit(0))).save(self.folder(day))
            self._record_layout(self.folder(day), layout)
            write_marker(self.spark, self._marker(day), source_ids[day])

        old_first_files = dict(
            zip(source_ids, map_concurrently(self.spark, mark_pending, source_ids))
        )
        layout, _ = self._replace_folders(df, grouped)
        map_concurrently(self.spark, finalize_partition, source_ids)

    def append_batch(
        self, df: DataFrame, batch_id: int | str, grouped: bool = False
    ) -> None:
        """Append rows to their `load_date` partitions, in per-batch subdirectories that a replay overwrites.

        Subdirectories are named by batch ID, so only one stream may append to a zone. See `write_days` for `grouped`.
        """
        layout, days = self._replace_folders(df, grouped, batch=F.lit(batch_id))
        map_concurrently(
            self.spark,
            lambda day: self._record_layout(self.batch_folder(day, batch_id), layout),
            days,
        )

    def batch_folder(self, day: date, batch_id: int | str) -> str:
        """Return the directory that `append_batch` writes to for the given day and batch."""
        return f"{self.folder(day)}/batch={batch_id}"

    def built_from(self, day: date) -> str | None:
        """Return the ID of the partition's source, or None if it was never written or the write did not finish."""
        return read_marker(self.spark, self._marker(day)) or None

    def fingerprints(self, days: Iterable[date] | None = None) -> dict[date, str]:
        """Return the `fingerprint` of each day's files."""
        return {
            day: fingerprint(list_files(self.spark, self.folder(day), recursive=True))
            for day in self.days(days)
        }

    def _dated_folders(self) -> set[date]:
        return set(
            map(day_of, glob(self.spark, self.root, "year=*/month=*/date=*"))
        ) - {None}

    def _marker(self, day: date) -> str:
        return f"{self.folder(day)}/{SOURCE_MARKER}"

    def _endings(self) -> tuple[str, ...]:
        return (".csv", ".csv.gz") if self.format == "csv.gz" else (f".{self.format}",)

    def _name_pattern(self) -> str:
        return "*{" + ",".join(self._endings()) + "}"

    def _first_file(self, day: date) -> str | None:
        """Return the first data file found in a partition or its batch subdirectories, if any."""
        patterns = [
            f"{prefix}[^_.]{self._name_pattern()}" for prefix in ("", "[^_.]*/")
        ]
        return next(
            (
                path
                for pattern in patterns
                for path in glob(self.spark, self.folder(day), pattern)
            ),
            None,
        )

    def _has_rows(self, day: date) -> bool:
        def is_empty(file: FileInfo) -> bool:
            return (
                has_no_records(self.spark, file)
                if self.is_csv
                else is_valid_empty_file(self.spark, file.path)
            )

        return not all(map(is_empty, self.files([day])))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        rename_map = STORED_LINEAGE | {name.lower(): name for name in self.spellings}
        return df.withColumnsRenamed(rename_map).drop(*LINEAGE_COLUMNS)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        file_format = "csv" if self.is_csv else "parquet"
        return (
            df.write.mode("overwrite")
            .format(file_format)
            .options(**FORMAT_OPTIONS[self.format])
        )

    def _replace_folders(
        self, df: DataFrame, grouped: bool, **subpartitions: Column
    ) -> tuple[CsvLayout | None, list[date]]:
        """Write `df` with dynamic partition overwrite. For a CSV zone, return the new layout and the days written."""
        # Rebalancing coalesces a small day into one file and splits a large one across as many tasks as needed.
        output_df = df if grouped else df.hint("rebalance", "load_date")
        observation = Observation()
        if self.is_csv:
            output_df = output_df.observe(
                observation,
                has_line_breaks(df),
                F.collect_set("load_date").alias("days"),
            )
        partition_cols = load_date_parts(F.col("load_date")) | subpartitions
        writer = self._writer(self._as_stored(output_df.withColumns(partition_cols)))
        with unsorted_writes(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_cols
            ).save(self.root)
        if not self.is_csv:
            return None, []
        metrics = observation.get
        return (
            CsvLayout(tuple(self._as_stored(df).columns), metrics["multi_line"]),
            metrics["days"],
        )

    def _record_layout(self, dir_path: str, layout: CsvLayout | None) -> None:
        if layout:
            files = {
                file.name: [file.size, file.modified_ms]
                for file in list_files(self.spark, dir_path)
            }
            write_marker(
                self.spark,
                f"{dir_path}/{LAYOUT_MARKER}",
                json.dumps({**layout._asdict(), "files": files}),
            )

    def _csv_files(self, files: Sequence[FileInfo], **options) -> CsvFiles:
        """Build a `CsvFiles`, reusing the recorded layout of each file unchanged since this library wrote it."""
        dirs = list({file.path.rpartition("/")[0] for file in files})
        markers = map_concurrently(
            self.spark,
            lambda dir_path: read_marker(self.spark, f"{dir_path}/{LAYOUT_MARKER}"),
            dirs,
        )
        manifests = {
            dir_path: json.loads(text) for dir_path, text in zip(dirs, markers) if text
        }
        known_layouts = {}
        for file in files:
            dir_path, _, name = file.path.rpartition("/")
            if (manifest := manifests.get(dir_path)) and manifest["files"].get(
                name
            ) == [file.size, file.modified_ms]:
                known_layouts[file.path] = CsvLayout(
                    tuple(manifest["header"]), manifest["multi_line"]
                )
        options |= {
            "ignore_case": self.ignore_case,
            "null_tokens": self.null_tokens,
            "pattern": self._name_pattern(),
        }
        return CsvFiles(
            self.spark, [file.path for file in files], known_layouts, **options
        )

    def _read_parquet(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet", mergeSchema=True
        )
        df = reader.parquet(*map(literal_path, paths))
        metadata_cols = {
            FILE: F.col("_metadata.file_path"),
            POSITION: F.col("_metadata.row_index"),
        }
        return self._with_lineage(df.withColumns(metadata_cols))

    def _with_lineage(self, df: DataFrame) -> DataFrame:
        """Replace the file path and row position columns with the lineage columns."""
        counts, file_rows = Counter(), []
        for uri in sorted(map(scanned_uri, df.inputFiles()), key=listed_path):
            day = day_of(uri)
            file_rows.append(
                (
                    uri,
                    day,
                    listed_path(uri).rpartition("/")[2],
                    DERIVED_ID_OFFSET + counts[day] * IDS_PER_FILE,
                )
            )
            counts[day] += 1
        schema = f"{FILE} string, _day date, _name string, _first_id bigint"
        lookup_df = create_local_table(self.spark, file_rows, schema)
        joined_df = join_lookup(
            df, lookup_df, [FILE], "left", broadcast_bytes=FILE_TABLE_BYTES
        )

        id_cols = (STORED_LINEAGE["row_id"], self.id_column)
        file_name_cols = (STORED_LINEAGE["file_name"],)
        stored_ids = [
            column(name).try_cast("bigint") for name in id_cols if name in df.columns
        ]
        data_cols = [
            name
            for name in df.columns
            if name not in (FILE, POSITION, *id_cols, *file_name_cols)
        ]
        return joined_df.select(
            F.coalesce(*stored_ids, F.col("_first_id") + F.col(POSITION)).alias(
                "row_id"
            ),
            F.col("_day").alias("load_date"),
            F.coalesce(
                *[name for name in file_name_cols if name in df.columns], "_name"
            ).alias("file_name"),
            *[
                column(name).alias(alias)
                for name, alias in disambiguate_names(data_cols, RESERVED_NAMES).items()
            ],
        )
