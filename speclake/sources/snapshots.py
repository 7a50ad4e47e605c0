"""State tables on plain Parquet that remain readable if a job fails partway through a write."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speclake.operators.ordering import first_per_group
from speclake.sources.files import (
    literal_path,
    read_marker,
    require_replaceable,
    write_marker,
)

ROWS_PER_FILE = 10_000_000


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully overwritten on each commit.

    Versions alternate between two directories. A new version is written to the inactive one and is published by its
    marker file, so it can be derived from the current version, and a failed write leaves that version active.
    """

    spark: SparkSession
    root: str

    def read(self) -> DataFrame | None:
        """Read the current version, or return None if there is none. The second commit from now invalidates it."""
        current = self._current()
        return (
            self._load(current["version"], StructType.fromJson(current["schema"]))
            if current
            else None
        )

    def note(self, default: Any = None) -> Any:
        """Return the metadata committed with the current version, such as the loads it covers."""
        current = self._current()
        return current["note"] if current else default

    def commit(
        self,
        df: DataFrame,
        note: Any = None,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], Any] | None = None,
    ) -> Any:
        """Commit a new version with `note` as its JSON-serializable metadata.

        `check` validates the written rows. If it raises, they are not published; otherwise its result is returned.
        """
        current = self._current()
        version = current["version"] + 1 if current else 0
        require_replaceable(self.spark, self._folder(version))
        writer = df.write.mode("overwrite").options(
            maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
        )
        writer.partitionBy(*partition_by).parquet(self._folder(version))
        check_result = check(self._load(version, df.schema)) if check else None
        marker = {"version": version, "note": note, "schema": df.schema.jsonValue()}
        write_marker(
            self.spark, f"{self._folder(version)}/_VERSION", json.dumps(marker)
        )
        return check_result

    def _folder(self, version: int) -> str:
        return f"{self.root}/{'ab'[version % 2]}"

    def _load(self, version: int, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(literal_path(self._folder(version)))
            .select(*schema.names)
        )

    def _current(self) -> dict | None:
        markers = [
            read_marker(self.spark, f"{self._folder(version)}/_VERSION")
            for version in (0, 1)
        ]
        return max(
            (json.loads(text) for text in markers if text),
            key=lambda marker: marker["version"],
            default=None,
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, updated by idempotent upserts of numbered batches.

    `fold_every` is the compaction interval in batches; with 1, every batch rewrites the table. For a table much
    larger than a batch, a higher value writes only deltas between compactions, and `read` merges the pending ones.
    """

    spark: SparkSession
    root: str
    key: Sequence[str]
    fold_every: int = 1

    def read(self) -> DataFrame | None:
        """Return the latest row for each key, or None before the first batch."""
        return self._newest(self._layers())

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, at most one per key. Batch IDs must be consecutive, but the last batch may be replayed.

        A replay is rewritten rather than skipped because a stream commits its state only when its batch is consumed.
        """
        if batch_id < self._folded.note(-1):
            raise ValueError(
                f"The table {self.root} is ahead of batch {batch_id}; was its checkpoint lost?"
            )
        if (batch_id + 1) % self.fold_every:
            self._pending[batch_id % self.fold_every].commit(updates_df, batch_id)
        else:
            self._folded.commit(self._newest([*self._layers(), updates_df]), batch_id)

    @property
    def _folded(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/rows")

    @property
    def _pending(self) -> list[SnapshotTable]:
        return [
            SnapshotTable(self.spark, f"{self.root}/pending/{slot}")
            for slot in range(self.fold_every - 1)
        ]

    def _layers(self) -> list[DataFrame]:
        """Return the compacted base and the deltas written since, oldest first."""
        last_compacted_id = self._folded.note(-1)
        deltas = {delta.note(-1): delta for delta in self._pending}
        tables = [
            self._folded,
            *(
                deltas[batch_id]
                for batch_id in sorted(deltas)
                if batch_id > last_compacted_id
            ),
        ]
        return [df for df in (table.read() for table in tables) if df is not None]

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame | None:
        if len(layers) < 2:
            return layers[0] if layers else None
        union_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(layers)),
        )
        return first_per_group(union_df, self.key, ["_age"]).drop("_age")
