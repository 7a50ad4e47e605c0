"""Test readers, writers and persisted state on real files. All file contents, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from speclake.functions.csv_line import NULL_TOKENS
from speclake.session import create_local_table
from speclake.sources import csv_tables
from speclake.sources.csv_tables import export_csv, read_csv
from speclake.sources.deliveries import (
    Deliveries,
    align_by_name,
    latest_file,
    list_deliveries,
    skip_broken_files,
)
from speclake.sources.scratch import materialize, scratch_folder
from speclake.sources.snapshots import SnapshotTable, UpsertTable
from speclake.sources.typed_csv import read_typed_csv
from speclake.sources.zones import Zone
from tests.support import file_mtimes, write_file, sorted_rows, settings

SPECIAL_CHARACTERS = list('",\\ #\t\x00aé₹')
MONDAY = date(2024, 9, 30)
TUESDAY = date(2024, 10, 1)
TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 10,
}


def cell(extra_chars: str = ""):
    return st.text(
        st.sampled_from([*SPECIAL_CHARACTERS, *extra_chars]), max_size=6
    ) | st.sampled_from(NULL_TOKENS)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.none() | cell("\r\n")] * 2), min_size=80, max_size=120))
def test_csv_export_round_trips_arbitrary_text(spark, rows):
    df = create_local_table(spark, rows, "first string, last string")
    assert sorted_rows(export_csv(df, scratch_folder(spark, "export"))) == sorted_rows(
        df
    )


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[cell("\r")] * 3), min_size=80, max_size=120))
def test_deliveries_parse_csv_module_output(spark, tmp_path_factory, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b", "c"), *rows])
    folder = write_file(
        tmp_path_factory.mktemp("drop") / "file.csv", buffer.getvalue()
    ).parent
    result = (
        align_by_name(Deliveries.from_folder(spark, str(folder)))
        .orderBy("line_id")
        .collect()
    )
    assert [row[2:] for row in result] == [
        tuple(None if v in NULL_TOKENS else v for v in row) for row in rows
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    export_csv(spark.range(5), str(tmp_path / "table [1]"))
    assert sorted_rows(export_csv(spark.range(2), str(tmp_path / "table [1]"))) == [
        (0,),
        (1,),
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_file(tmp_path / "deep" / "notes.txt", "keep me")
    with pytest.raises(ValueError, match="deep/notes.txt"):
        export_csv(spark.range(1), str(tmp_path))
    assert notes_path.exists()


def test_selects_latest_top_level_file_even_if_empty(spark, tmp_path):
    write_file(tmp_path / "z.csv", "a\n1\n", "2024-01-01 10:00")
    write_file(tmp_path / "n.txt", "", "2024-01-02 10:00")
    write_file(tmp_path / "o.csv", "a\n1\n", "2024-01-02 10:00")
    write_file(tmp_path / "archive" / "a.csv", "a\n1\n", "2024-01-03 10:00")
    assert (
        latest_file(list_deliveries(spark, str(tmp_path), recursive=True))
        .first()
        .file_name
        == "n.txt"
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    write_file(
        tmp_path / "a.csv",
        "\ufeffn,x\r\n" + "".join(f"{n},padding\r\n" for n in range(1, 3001)),
    )
    write_file(
        tmp_path / "b.csv", '"x","n"\n' + "\n".join(f"p,{n}" for n in range(1, 1001))
    )
    with settings(spark, TINY_SPLIT_SETTINGS):
        rows = align_by_name(Deliveries.from_folder(spark, str(tmp_path))).collect()
    assert len(rows) == 4000
    assert all(row.line_id == int(row.n) for row in rows)


def test_delivery_is_read_once_and_session_config_is_unchanged(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "n,x\n" + "".join(f"{n},padding\n" for n in range(1, 3001))
    )
    conf_before = spark.conf.getAll
    deliveries = Deliveries.from_folder(spark, str(tmp_path))
    assert spark.conf.getAll == conf_before
    write_file(path, "changed\n")
    with settings(spark, TINY_SPLIT_SETTINGS):
        assert sorted_rows(align_by_name(deliveries).select("line_id", "n")) == [
            (n, str(n)) for n in range(1, 3001)
        ]


def test_hidden_and_underscore_files_are_selected_read_and_reported(spark, tmp_path):
    names = ["a.csv", "_old/a.csv", ".hidden/_b.csv", ".x.csv", "_new.csv"]
    for day, name in enumerate(names, 1):
        write_file(tmp_path / name, f"name\n{name}\n", f"2024-01-0{day} 10:00")
    assert (
        latest_file(list_deliveries(spark, str(tmp_path))).first().file_name
        == "_new.csv"
    )
    df, status_df = skip_broken_files(Deliveries.from_folder(spark, str(tmp_path)))
    assert sorted_rows(df.select("file_name", "name")) == [
        (name, name) for name in sorted(names)
    ]
    assert sorted_rows(status_df.select("status", "rows_read")) == [("read", 1)] * 5


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (str(n), *("x" + "".join(rng.choices('",\n\ra', k=6)) for _ in range(2)))
        for n in range(800)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("n", "a", "b"), *rows[:400]])
    buffer.write('stray " quote,1,2\n\n"too\nwide",1,2,3\n')
    csv.writer(buffer).writerows(rows[400:])
    write_file(tmp_path / "a.csv", buffer.getvalue())
    with settings(spark, TINY_SPLIT_SETTINGS):
        deliveries = Deliveries.from_files(
            spark, list_deliveries(spark, str(tmp_path)).collect(), multi_line=True
        )
    assert [
        row[2:] for row in align_by_name(deliveries).orderBy("line_id").collect()
    ] == rows
    malformed_df = (
        deliveries.records().where("problem IS NOT NULL").select("problem", "line_text")
    )
    assert sorted_rows(malformed_df) == [
        ("broken_quoting", 'stray " quote,1,2'),
        ("too_many_fields", '"too\nwide",1,2,3'),
    ]


def test_single_line_csv_is_split_and_multiline_records_stay_intact(spark, tmp_path):
    single_line_path = write_file(tmp_path / "plain.csv", "n,x\n" + '1,"a,b"\n' * 3000)
    multiline_path = write_file(tmp_path / "lines.csv", "n,x\n" + '1,"a\n2,b"\n' * 3000)
    with settings(spark, TINY_SPLIT_SETTINGS):
        assert (
            read_csv(spark, str(single_line_path), "n int, x string")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 5
        )
        assert (
            sorted_rows(read_csv(spark, str(multiline_path), "n int, x string"))
            == [(1, "a\n2,b")] * 3000
        )


def test_malformed_line_rejects_entire_file(spark, tmp_path):
    write_file(tmp_path / "good.csv", "a,b\n1\n")
    write_file(tmp_path / "deep" / "other.csv", "c,a\n2,3\n")
    write_file(tmp_path / "broken.csv", "a,z\n1,2\n\n1,2,3\n")
    write_file(tmp_path / "empty.csv", "")
    df, status_df = skip_broken_files(Deliveries.from_folder(spark, str(tmp_path)))
    assert sorted(sorted_rows(df.select("a", "b", "c"))) == [
        ("1", None, None),
        ("3", None, "2"),
    ]
    assert sorted(sorted_rows(status_df)) == [
        ("broken.csv", "broken", 0, 1, 3),
        ("deep/other.csv", "read", 1, 0, None),
        ("empty.csv", "empty", 0, 0, None),
        ("good.csv", "read", 1, 0, None),
    ]


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    path = write_file(
        tmp_path / "file.csv",
        "whole,mixed,wordy,void\n" + "06,4,1,\n" * 200 + "NA,4.5,one,NaN\n",
    )
    df = read_typed_csv(spark, str(path))
    assert df.dtypes[1:] == [
        ("whole", "bigint"),
        ("mixed", "double"),
        ("wordy", "string"),
        ("void", "string"),
    ]
    assert sorted_rows(df.where("line_id >= 200")) == [
        (200, 6, 4.0, "1", None),
        (201, None, 4.5, "one", None),
    ]


def test_latest_partition_compares_full_dates_and_requires_data_files(spark, tmp_path):
    for folder in (
        "year=2023/month=12/date=31",
        "year=2024/month=09/date=30",
        "year=2024/month=10/date=01",
    ):
        write_file(tmp_path / folder / "rows.csv", "a\n1\n")
    write_file(tmp_path / "year=2024/month=11/date=01/notes.txt", "no data")
    zone = Zone(spark, str(tmp_path))
    assert zone.days() == [date(2023, 12, 31), MONDAY, TUESDAY]
    assert (zone.latest_day(), zone.day_before(TUESDAY)) == (TUESDAY, MONDAY)
    with pytest.raises(ValueError, match="has no csv file"):
        Zone(spark, str(tmp_path / "absent")).latest_day()


def test_partition_read_aligns_columns_by_name_and_preserves_file_order(
    spark, tmp_path
):
    zone = Zone(spark, str(tmp_path / "zone [x] 100%"))
    partition_dir = Path(zone.folder(MONDAY))
    write_file(
        partition_dir / "a.csv", "n,x\n" + "".join(f"{n},left\n" for n in range(1500))
    )
    write_file(
        partition_dir / "b.csv",
        "extra,x,n,n\n" + "".join(f"e,left,{n},ignored\n" for n in range(1500, 2000)),
    )
    write_file(partition_dir / "c.csv", "n,x\r\n2000,left\r\n2001\r\n")
    write_file(
        partition_dir / "d.csv",
        "n,x\n" + "".join(f'{n},"two\nlines"\n' for n in range(2002, 2500)),
    )
    write_file(partition_dir / "e.txt", "n\n-1\n")
    with settings(spark, TINY_SPLIT_SETTINGS):
        rows = (
            zone.read_latest()
            .withColumn("task", F.spark_partition_id())
            .orderBy("row_id")
            .collect()
        )
    assert [int(row.n) for row in rows] == list(range(2500))
    assert [row.x for row in rows] == ["left"] * 2001 + [None] + ["two\nlines"] * 498
    assert len({row.task for row in rows[:1500]}) > 3
    assert {(row.load_date, row.file_name, row.extra) for row in rows[1500:2000]} == {
        (MONDAY, "b.csv", "e")
    }


def test_malformed_csv_is_skipped_in_history_but_fails_requested_partition(
    spark, tmp_path
):
    zone = Zone(spark, str(tmp_path))
    write_file(Path(zone.folder(TUESDAY)) / "new.csv", "a,b\n1,2\n")
    write_file(Path(zone.folder(MONDAY)) / "wide.csv", "a,b\n3,4\n5,6,7\n")
    write_file(tmp_path / "older" / "open.csv", 'a,b,c\n3,"4\n')
    write_file(tmp_path / "older" / "short.csv", "b,a\n8\n")
    write_file(tmp_path / "older" / "void.csv", "")
    write_file(tmp_path / "older" / "two lines.csv", 'a,b\n"x,\ny",9\n')
    df, skipped_df = zone.read_with_history(TUESDAY)
    assert sorted_rows(df.select("load_date", "a", "b")) == [
        (TUESDAY, "1", "2"),
        (None, "x,\ny", "9"),
        (None, None, "8"),
    ]
    assert sorted(Path(row.path).name for row in skipped_df.collect()) == [
        "open.csv",
        "void.csv",
        "wide.csv",
    ]
    with pytest.raises(ValueError, match="wide.csv: too_many_fields"):
        zone.read_with_history(MONDAY)
    with pytest.raises(PySparkException, match="wide.csv: too_many_fields"):
        zone.read([MONDAY]).count()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_overwrites_only_specified_partitions(spark, tmp_path, file_format):
    zone = Zone(spark, str(tmp_path / "zone é"), file_format)
    schema = "row_id bigint, load_date date, text string"
    zone.write_days(
        create_local_table(spark, [(1, MONDAY, "a"), (2, TUESDAY, "b")], schema),
        {MONDAY: "v1", TUESDAY: "v1"},
    )
    monday_mtimes = file_mtimes(zone.folder(MONDAY))

    zone.write_day(
        create_local_table(spark, [(3, TUESDAY, "c")], schema), TUESDAY, "v2"
    )
    assert sorted_rows(zone.read().drop("file_name")) == [
        (1, MONDAY, "a"),
        (3, TUESDAY, "c"),
    ]
    assert sorted_rows(zone.read_history(TUESDAY).drop("file_name")) == [
        (1, MONDAY, "a")
    ]

    zone.write_days(create_local_table(spark, [], schema), {TUESDAY: "v3"})
    assert sorted_rows(zone.read().drop("file_name")) == [(1, MONDAY, "a")]
    assert (zone.built_from(MONDAY), zone.built_from(TUESDAY)) == ("v1", "v3")
    assert file_mtimes(zone.folder(MONDAY)) == monday_mtimes


def test_inspection_and_null_tokens_apply_only_to_external_files(
    spark, tmp_path, monkeypatch
):
    zone = Zone(spark, str(tmp_path), null_tokens=NULL_TOKENS)
    inspected_paths = []
    read_lines = csv_tables.read_lines
    monkeypatch.setattr(
        csv_tables,
        "read_lines",
        lambda *args: inspected_paths.extend(args[1]) or read_lines(*args),
    )
    zone.write_day(
        create_local_table(spark, [(1, "NA"), (2, "two\nlines")], "n int, text string"),
        MONDAY,
        "v1",
    )
    zone.append_batch(
        create_local_table(
            spark, [(TUESDAY, "", 3)], "load_date date, text string, n int"
        ),
        0,
    )
    write_file(Path(zone.folder(TUESDAY)) / "theirs.csv", 'n,text\n4,NA\n5,""\n')
    expected = {"1": "NA", "2": "two\nlines", "3": "", "4": None, "5": None}
    assert dict(zone.read().select("n", "text").collect()) == expected
    assert zone.read_history(TUESDAY).count() == 2
    assert [Path(path).name for path in inspected_paths] == ["theirs.csv"]


def test_corrupt_parquet_is_skipped_in_history_but_fails_requested_partition(
    spark, tmp_path
):
    zone = Zone(spark, str(tmp_path), "parquet")
    for day, num_rows in ((date(2024, 9, 29), 0), (MONDAY, 500), (TUESDAY, 7)):
        zone.write_day(spark.range(num_rows, numPartitions=1), day, "v1")
    (valid_file,) = Path(zone.folder(MONDAY)).glob("*.parquet")
    content = valid_file.read_bytes()
    valid_file.with_name("torn.parquet").write_bytes(content[:100])
    valid_file.with_name("holed.parquet").write_bytes(
        content[:4] + b"\xff" * 60 + content[64:]
    )
    df, skipped_df = zone.read_with_history(TUESDAY)
    assert len(df.collect()) == 507
    assert [Path(row.path).name for row in skipped_df.collect()] == [
        "holed.parquet",
        "torn.parquet",
    ]
    with pytest.raises(ValueError, match="holed.parquet: corrupt_file"):
        zone.read_with_history(MONDAY)


def make_failing_df(spark):
    return spark.range(3).withColumn(
        "id", F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error("stopped"))
    )


def test_partially_written_partition_is_not_marked_as_built(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    zone.write_day(spark.range(1), MONDAY, "v1")
    with pytest.raises(Exception, match="stopped"):
        zone.write_days(
            make_failing_df(spark).withColumn("load_date", F.lit(MONDAY)),
            {MONDAY: "v1"},
        )
    assert zone.built_from(MONDAY) is None


def test_failed_or_rejected_commit_preserves_current_version(spark, tmp_path):
    def failing_check(df):
        raise ValueError(f"{df.count()} rows are too many")

    table = SnapshotTable(spark, str(tmp_path))
    assert table.read() is None
    for size in (1, 2):
        table.commit(spark.range(size), note=size)
    with pytest.raises(Exception, match="stopped"):
        table.commit(make_failing_df(spark), note=3)
    with pytest.raises(ValueError, match="9 rows"):
        table.commit(spark.range(9), note=9, check=failing_check)
    assert (table.note(), sorted_rows(table.read())) == (2, [(0,), (1,)])


@pytest.mark.parametrize("fold_every", [1, 3])
def test_upsert_keeps_latest_row_when_batches_are_replayed(spark, tmp_path, fold_every):
    table = UpsertTable(spark, str(tmp_path), ["key"], fold_every)
    expected = {}
    for batch_id in range(5):
        changes = {batch_id % 2: batch_id, 10 + batch_id: batch_id}
        expected |= changes
        for _ in range(2):
            table.upsert(
                create_local_table(spark, changes.items(), "key int, value int"),
                batch_id,
            )
        assert sorted_rows(table.read()) == sorted(expected.items())


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}):
            materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


@pytest.mark.parametrize("name", ["notes.txt", "_new.csv", ".settings/local"])
def test_writers_do_not_overwrite_folder_with_unrelated_files(spark, tmp_path, name):
    unrelated_file = tmp_path / "a" / name
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(ValueError, match="Will not replace"):
        export_csv(spark.range(1), str(tmp_path / "a"))
    with pytest.raises(ValueError, match="Will not replace"):
        SnapshotTable(spark, str(tmp_path)).commit(spark.range(1))
    assert unrelated_file.read_text() == "keep"


def test_commit_overwrites_old_versions_and_stale_temp_files(spark, tmp_path):
    stale_file = tmp_path / "a" / "_temporary" / "0" / "task.pending"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("")
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(3):
        table.commit(spark.range(version, version + 1))
    assert sorted_rows(table.read()) == [(2,)]
