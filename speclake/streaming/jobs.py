"""Run streaming queries that write to persistent tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from speclake.session import create_local_table
from speclake.sources.scratch import temporary_tables
from speclake.sources.snapshots import UpsertTable

# Late rows are never dropped, so state is never evicted and must be kept on disk. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its micro-batch handler, which must be idempotent because Spark can replay a batch on restart."""

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    checkpoint: str
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without a `trigger_interval`, it processes all available data and then stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with _with_state_store_defaults(self.stream.sparkSession):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.apply_batch(batch_df, batch_id)


class LiveTable:
    """A streaming aggregate persisted as a table in `output_dir`. Each micro-batch upserts the keys it changed."""

    def __init__(
        self,
        aggregate_df: DataFrame,
        key: Sequence[str],
        output_dir: str,
        compact_every: int = 1,
    ):
        self._table = UpsertTable(
            aggregate_df.sparkSession, output_dir, key, compact_every
        )
        self.job = StreamJob(
            aggregate_df,
            self._table.upsert,
            f"{output_dir}/checkpoint",
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        df = self._table.read()
        return (
            create_local_table(self._table.spark, [], self.job.stream.schema)
            if df is None
            else df
        )

    def refresh(self) -> DataFrame:
        """Process all available data, then read the table."""
        self.job.catch_up()
        return self.read()


@contextmanager
def _with_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config, so they matter only at start."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
