"""Test that streaming results match batch results with out-of-order input, multiple micro-batches, restarts and replays."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from speclake import cli
from speclake.plans.rules import Rules
from speclake.plans.standardize import read_devices, standardize
from speclake.quality.rejects import rejected_rows
from speclake.sources.scratch import materialize
from speclake.sources.tables import stream_table
from speclake.sources.zones import Zone
from speclake.streaming import queries, queries_sql
from speclake.streaming.jobs import StreamJob
from speclake.streaming.zones import standardize_listings, watch_drop_folder
from tests.support import (
    assert_matches_sql,
    file_mtimes,
    write_file,
    query_sql_cases,
    sorted_rows,
    list_materialized_tables,
)

STREAMED_TABLES = (
    "inbound_lines",
    "raw_devices",
    "standardized_devices",
    "match_results",
)
STATIC_TABLES = ("inbound_files", "brand_prefixes", "teams")


def write_stream_inputs(source_dir: str, target_dir: Path, parts: range) -> None:
    """Split each streamed table into three parts and write the selected ones to ``target_dir``. Rows are in random order."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(
                table.take(np.arange(part, len(table), 3)),
                target_dir / f"{name}.parquet" / f"{part}.parquet",
            )


def stop_after_second_batch(job: StreamJob) -> None:
    """Run a job and fail it after its second micro-batch is written but before Spark commits it to the checkpoint."""

    def apply_batch(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped on purpose")

    StreamJob(
        job.stream, apply_batch, job.checkpoint, job.output_mode
    ).start().awaitTermination()


@pytest.mark.parametrize(("query", "sql"), query_sql_cases(queries, queries_sql))
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, query, sql
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "job"))
    monkeypatch.setattr(queries, "stream_table", partial(stream_table, batch_bytes=1))
    for name in STATIC_TABLES:
        shutil.copy(f"{awkward}/{name}.parquet", tmp_path)

    write_stream_inputs(awkward, tmp_path, range(2))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StreamJob, "catch_up", stop_after_second_batch)
        query(spark, str(tmp_path))
    write_stream_inputs(awkward, tmp_path, range(2, 3))
    assert_matches_sql(query(spark, str(tmp_path)), sql, awkward)


def test_in_order_rows_are_appended_and_late_rows_renumber_only_their_partition(
    spark, small, tmp_path
):
    table = pq.read_table(f"{small}/raw_devices.parquet").sort_by(
        [("load_date", "ascending"), ("row_id", "ascending")]
    )
    rules = Rules.from_tables(spark, small)
    input_dir = tmp_path / "raw_devices.parquet"
    input_dir.mkdir()
    parsed_zone = Zone(spark, str(tmp_path / "parsed"), "parquet")
    zone = Zone(spark, str(tmp_path / "standardized"))

    def write_input_and_build_job(name, rows):
        pq.write_table(rows, input_dir / f"{name}.parquet")
        raw_stream = stream_table(spark, str(tmp_path), "raw_devices")
        return standardize_listings(
            raw_stream, rules, parsed_zone, zone, str(tmp_path / "checkpoint")
        )

    write_input_and_build_job("first", table[:-300]).catch_up()
    latest_partition = zone.folder(zone.latest_day())
    initial_mtimes = file_mtimes(zone.root)
    other_partition_mtimes = (
        initial_mtimes.items() - file_mtimes(latest_partition).items()
    )

    in_order_job = write_input_and_build_job("following", table[-200:])
    with pytest.raises(Exception, match="stopped on purpose"):
        stop_after_second_batch(in_order_job)
    in_order_job.catch_up()
    assert file_mtimes(zone.root).items() > initial_mtimes.items()
    assert sorted_rows(read_devices(zone, rules)) == sorted_rows(
        standardize(spark.read.parquet(str(input_dir)), rules)
    )

    write_input_and_build_job("overtaken", table[-300:-200]).catch_up()
    assert (
        file_mtimes(zone.root).items() - file_mtimes(latest_partition).items()
        == other_partition_mtimes
    )
    assert_matches_sql(read_devices(zone, rules), queries_sql.STREAM_STANDARDIZE, small)


def test_watch_ingests_each_file_exactly_once_including_late_files(spark, tmp_path):
    drop_dir = tmp_path / "drop [a]"
    folders = {
        "drop": drop_dir,
        "raw": tmp_path / "raw",
        "quarantine": tmp_path / "bad",
        "checkpoint": tmp_path / "state",
    }
    command = ["watch", *(f"--{name}={path}" for name, path in folders.items())]

    # These deliveries are synthetic, including the malformed line.
    write_file(
        drop_dir / "new é 100%.csv",
        'mobile_name,price\nSony A,1\nSony "B,2\n',
        "2024-07-09 08:00",
    )
    write_file(drop_dir / "notes.txt", "mobile_name\nno delivery\n", "2024-07-09 09:00")
    write_file(
        drop_dir / "archive" / "old.csv",
        "mobile_name\nno delivery\n",
        "2024-07-09 09:00",
    )
    cli.main(command)
    write_file(
        drop_dir / "late.csv", "price,mobile_name\n3,Sony C\n", "2023-01-05 08:00"
    )
    cli.main(command)

    raw_df = (
        Zone(spark, str(tmp_path / "raw"))
        .read()
        .selectExpr("string(load_date)", "file_name", "mobile_name")
    )
    assert sorted_rows(raw_df) == [
        ("2023-01-05", "late.csv", "Sony C"),
        ("2024-07-09", "new é 100%.csv", "Sony A"),
    ]
    assert sorted_rows(
        Zone(spark, str(tmp_path / "bad")).read().select("line_text")
    ) == [('Sony "B,2',)]


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_same_day_files_are_assigned_codes_in_arrival_order(
    spark, tmp_path, files_per_batch
):
    write_file(
        tmp_path / "drop" / "z.csv",
        "mobile_name\nSony A1\nSony A2\nSony A3\n",
        "2024-07-09 08:00",
    )
    write_file(
        tmp_path / "drop" / "a.csv",
        "mobile_name\nSony B1\nSony A2\nSony B3\n",
        "2024-07-09 09:00",
    )
    raw_zone = Zone(spark, str(tmp_path / "raw"))
    quarantine_zone = Zone(spark, str(tmp_path / "bad"))
    job = watch_drop_folder(
        str(tmp_path / "drop"),
        raw_zone,
        quarantine_zone,
        str(tmp_path / "state"),
        files_per_batch,
    )
    if files_per_batch == 1:
        with pytest.raises(Exception, match="stopped on purpose"):
            stop_after_second_batch(job)
    job.catch_up()
    devices = standardize(raw_zone.read(), Rules()).orderBy("mobile_code").collect()
    assert [device.mobile_model for device in devices] == ["A1", "A2", "A3", "B1", "B3"]
    dropped_df = (
        rejected_rows(raw_zone.read(), Rules())
        .where("dropped")
        .select("file_name", "mobile_name", "reason")
    )
    assert sorted_rows(dropped_df) == [("a.csv", "Sony A2", "duplicate")]


def test_stream_cleans_up_materialized_tables_after_each_batch(spark, tmp_path):
    spark.range(20, numPartitions=20).write.parquet(f"{tmp_path}/numbers.parquet")
    tables_before = list_materialized_tables(spark)
    materialized_files = []

    def apply_batch(batch_df, _):
        assert not any(
            Path(file.removeprefix("file://")).exists() for file in materialized_files
        )
        materialized_files.extend(materialize(batch_df).inputFiles())

    StreamJob(
        stream_table(spark, str(tmp_path), "numbers", batch_bytes=1),
        apply_batch,
        f"{tmp_path}/state",
    ).catch_up()
    assert (
        len(materialized_files) == 20
        and list_materialized_tables(spark) == tables_before
    )
