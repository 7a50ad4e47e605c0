"""End-to-end tests of the jobs from drop folder to report, using small synthetic inbound files."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from speclake import cli
from speclake.plans import daily
from speclake.plans.inbound_report import validate_inbound
from speclake.plans.load_report import validate_standardized
from speclake.plans.rules import Rules
from speclake.plans.standardize import (
    backfill,
    reprocess_late_rows,
    standardize,
    standardize_day,
    read_devices,
)
from speclake.quality.rejects import quarantine_rejected_rows
from speclake.schemas import MONITORED_COLUMNS, SOURCE_COLUMNS
from speclake.sources.tables import read_table
from speclake.sources.zones import Zone, day_of
from tests.support import file_mtimes, write_file, sorted_rows

DAY = date(2024, 7, 9)
DAY_BEFORE = date(2024, 7, 8)

INBOUND_CSV = """mobile_name,price,rating,storage,note
Samsung Z,₹100,4,8 GB RAM,001
Apple One,"₹1,200",NA,12 GB RAM, padded
Acme X,₹300,,,
,₹400,,,
samsung A,₹500,9,1.5 GB RAM,
Samsung Z,₹100,4.0,8 GB RAM,001
Samsung "Broken,₹1
Samsung Z,₹100,4,8 GB RAM,002
"""


def read_files(folder) -> list[dict]:
    """Read a folder's CSV records without Spark, as an external consumer would."""
    texts = [path.read_text() for path in sorted(Path(folder).glob("*.csv"))]
    return [record for text in texts for record in csv.DictReader(text.splitlines())]


@pytest.fixture
def site(spark, tmp_path):
    """Create a drop folder with one inbound file, and zones with one prior day as an external tool would write it."""
    zones = {
        name: Zone(spark, str(tmp_path / name))
        for name in ("raw", "standardized", "quarantine")
    }
    write_file(tmp_path / "drop" / "today.csv", INBOUND_CSV, "2024-07-09 23:59:59")
    write_file(
        Path(zones["raw"].folder(DAY_BEFORE)) / "old.csv",
        "mobile_name,rating,os\nSony Q,4.0,Android\nSony Q,,\n",
    )
    history = "mobile_code,mobile_brand,mobile_NFC,storage_ram\n020240708001,SONY,True,8.0\n020240708002,SONY,False,\n"
    write_file(Path(zones["standardized"].folder(DAY_BEFORE)) / "old.csv", history)
    return SimpleNamespace(
        drop=str(tmp_path / "drop"), reports=str(tmp_path / "reports"), **zones
    )


def run_daily_job(site):
    return daily.run_daily_load(
        site.drop, site.raw, site.standardized, site.reports, Rules()
    )


def test_inbound_report_has_three_tables_and_requires_key_column(site):
    validate_inbound(site.drop, site.raw, site.reports)
    profile = {
        row["metric"]: row for row in read_files(f"{site.reports}/profile_comparison")
    }
    assert (
        profile["Duplicate Count"]["old_value"],
        profile["Duplicate Count"]["new_value"],
    ) == ("1.0", "2.0")
    assert profile["Data Type"]["new_text"] == "string"
    column_stats = [
        row
        for row in read_files(f"{site.reports}/column_comparison")
        if not row["value_text"]
    ]
    assert [row["column_name"] for row in column_stats] == [
        "note",
        "os",
        "price",
        "rating",
        "storage",
    ]
    assert list(column_stats[3].values())[:5] == [
        "rating",
        "double",
        "double",
        "1",
        "2",
    ]
    assert read_files(f"{site.reports}/column_changes") == [{"column_changes": "os"}]

    write_file(
        Path(site.drop) / "renamed.csv", "Mobile_Name\nSony Q\n", "2024-07-10 08:00"
    )
    with pytest.raises(ValueError, match="The delivery lacks .*mobile_name"):
        validate_inbound(site.drop, site.raw, site.reports)


def test_load_report_has_15_tables_and_lists_skipped_history_files(site):
    write_file(
        Path(site.standardized.root) / "stray" / "torn.csv", "mobile_code\n1\n2,3\n"
    )
    report = run_daily_job(site)
    folder = f"{site.reports}/{DAY}/standardized"
    assert [row["count"] for row in read_files(f"{folder}/mobile_code_comparison")][
        :4
    ] == ["2.0", "6.0", "6.0", "4.0"]
    tables = {
        path.name.partition("=")[2]: read_files(path)
        for path in Path(folder).glob("distributions/*=*")
    }
    assert set(tables) == set(MONITORED_COLUMNS)
    ram_counts = [
        (row["value_text"], row["count_new"]) for row in tables["storage_ram"]
    ]
    assert ram_counts == [("5", "1"), ("8", "3"), ("12", "1")]
    assert [row["value_text"] for row in tables["mobile_nfc"]] == ["false", "true"]
    assert tables["display_hz"] == []
    assert [Path(row.path).name for row in report.skipped_files.collect()] == [
        "torn.csv"
    ]

    write_file(
        Path(site.standardized.folder(DAY)) / "torn.csv", "mobile_code\n1\n2,3\n"
    )
    with pytest.raises(ValueError, match="torn.csv"):
        validate_standardized(site.standardized, site.reports, Rules())


def test_restart_completes_remaining_stages(site, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    history_mtimes = file_mtimes(site.raw.root) | file_mtimes(site.standardized.root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "standardize_day", interrupt)
        run_daily_job(site)
    raw_mtimes = file_mtimes(site.raw.root)

    report = sorted_rows(run_daily_job(site).as_one_table())
    assert ("mobile_code_comparison", "Add Base Count", 4.0, None, None, None) in report
    assert read_files(f"{site.reports}/{DAY}/inbound/column_changes") == [
        {"column_changes": "os"}
    ]
    zone_mtimes = file_mtimes(site.raw.root) | file_mtimes(site.standardized.root)
    assert zone_mtimes.items() >= (history_mtimes | raw_mtimes).items()
    assert sorted_rows(run_daily_job(site).as_one_table()) == report
    assert (
        file_mtimes(site.raw.root) | file_mtimes(site.standardized.root) == zone_mtimes
    )


def test_cli_runs_initial_load_into_empty_zones(spark, site, tmp_path, capsys):
    brands = write_file(
        tmp_path / "brands.csv", "mobile_brand,mobile_prefix\nSAMSUNG,077\n"
    )
    folders = {
        "drop": site.drop,
        "raw": tmp_path / "r",
        "standardized": tmp_path / "s",
        "reports": site.reports,
    }
    arguments = [f"--{name}={path}" for name, path in folders.items()]
    cli.main(
        ["daily", *arguments, f"--brands={brands}", "--corrected", "--format=parquet"]
    )
    assert "Old Base Count" in capsys.readouterr().out
    stored_df = (
        Zone(spark, str(tmp_path / "s"), "parquet")
        .read()
        .select("mobile_code", "storage_ram")
    )
    assert sorted_rows(stored_df) == [
        ("077240709001", 8.0),
        ("077240709002", 1.5),
        ("077240709003", 8.0),
    ]
    with pytest.raises(SystemExit, match="has no file"):
        cli.main(["daily", *arguments, f"--drop={tmp_path / 'absent'}"])


def test_reprocessing_late_rows_matches_full_rebuild(spark, small, tmp_path):
    raw = read_table(spark, small, "raw_devices")
    rules = Rules.from_tables(spark, small)
    is_late = F.to_date("landed_at") > F.col("load_date")
    zone = Zone(spark, str(tmp_path))
    days = backfill(raw.where(~is_late), zone, rules)
    mtimes_before = {day: file_mtimes(zone.folder(day)) for day in days}

    rewritten_days = reprocess_late_rows(
        raw.where(~is_late), raw.where(is_late), zone, rules
    )
    assert rewritten_days == [
        day for day in days if file_mtimes(zone.folder(day)) != mtimes_before[day]
    ]
    assert 0 < len(rewritten_days) < len(days)
    assert (
        reprocess_late_rows(raw.where(~is_late), raw.where(is_late), zone, rules) == []
    )
    assert sorted_rows(read_devices(zone, rules).drop("row_id")) == sorted_rows(
        standardize(raw, rules).drop("row_id")
    )


def test_quarantine_is_idempotent(spark, small, tmp_path):
    zone = Zone(spark, str(tmp_path), "parquet")
    for _ in range(2):
        quarantine_rejected_rows(
            read_table(spark, small, "raw_devices"),
            Rules.from_tables(spark, small),
            zone,
        )
    quarantined_df = zone.read()
    assert set(quarantined_df.columns) > {*SOURCE_COLUMNS, "reason"}
    assert (
        quarantined_df.count()
        == quarantined_df.select("row_id", "reason").distinct().count()
        > 0
    )


def test_missing_name_column_fails_load_and_leaves_zones_unchanged(site):
    write_file(
        Path(site.drop) / "renamed.csv", "Mobile_Name\nSony Q\n", "2024-07-10 08:00"
    )
    zone_mtimes = file_mtimes(site.raw.root) | file_mtimes(site.standardized.root)
    with pytest.raises(ValueError, match="The delivery lacks .*mobile_name"):
        run_daily_job(site)
    assert (
        file_mtimes(site.raw.root) | file_mtimes(site.standardized.root) == zone_mtimes
    )


def test_incremental_report_parses_only_changed_day_and_matches_full_recompute(
    site, tmp_path, monkeypatch
):
    run_daily_job(site)
    write_file(Path(site.drop) / "next.csv", INBOUND_CSV, "2024-07-10 08:00")
    parsed_files = []
    original_read = Zone.read_with_history
    with monkeypatch.context() as patch:
        patch.setattr(
            Zone,
            "read_with_history",
            lambda *args: parsed_files.extend(args[2]) or original_read(*args),
        )
        report = run_daily_job(site).as_one_table()
    assert {day_of(file.path) for file in parsed_files} == {date(2024, 7, 10)}
    recomputed_report = validate_standardized(
        site.standardized, str(tmp_path / "afresh"), Rules()
    )
    assert sorted_rows(report) == sorted_rows(recomputed_report.as_one_table())
