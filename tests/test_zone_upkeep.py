"""Test load publishing, code repair, listing recovery and external zone migration on small synthetic tables."""

from datetime import date
from pathlib import Path

import pytest

from speclake import cli
from speclake.plans.code_repair import repair_codes, with_new_codes
from speclake.plans.publishing import Limits, publish_loads
from speclake.plans.rules import Rules
from speclake.plans.standardize import backfill, read_devices, cast_device_columns
from speclake.session import create_local_table
from speclake.sources.zones import Zone
from tests.support import file_mtimes, write_file, sorted_rows

LOAD_DATE = date(2024, 7, 9)


@pytest.fixture
def zone(spark, tmp_path):
    return lambda name, file_format="parquet": Zone(
        spark, str(tmp_path / name), file_format
    )


def make_devices(spark, rows):
    schema = "row_id bigint, load_date date, mobile_code string, mobile_brand string, rating double"
    return cast_device_columns(
        create_local_table(
            spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
        ),
        Rules(),
    )


def test_loads_are_validated_against_last_published_load(spark, zone):
    loads = {
        1: [(None, "SONY")] * 4,
        2: [(code, "SONY") for code in "abcd"],
        3: [(code, "LAVA") for code in "abcd"],
        4: [("a", "SONY")],
        5: [("a", "SONY"), ("b", "LAVA")],
    }
    devices_df = make_devices(
        spark,
        [
            (date(2024, 7, day), *row, None)
            for day, rows in loads.items()
            for row in rows
        ],
    )
    published = zone("published")
    quarantine = zone("held")
    decisions = (
        publish_loads(devices_df, published, quarantine).orderBy("load_date").collect()
    )
    actual = [
        (row.baseline_date and row.baseline_date.day, row.max_drift, row.published_rows)
        for row in decisions
    ]
    assert actual == [
        (None, None, 0),
        (None, None, 4),
        (2, 1.0, 0),
        (2, 0.0, 0),
        (2, 0.5, 2),
    ]
    failed_checks_df = (
        quarantine.read().selectExpr("day(load_date)", "failed_checks").distinct()
    )
    assert sorted_rows(failed_checks_df) == [(1, "codes"), (3, "drift"), (4, "volume")]
    assert sorted_rows(read_devices(published, Rules())) == sorted_rows(
        devices_df.where("day(load_date) IN (2, 5)")
    )

    mtimes_before = file_mtimes(published.root) | file_mtimes(quarantine.root)
    publish_loads(devices_df, published, quarantine)
    assert file_mtimes(published.root) | file_mtimes(quarantine.root) == mtimes_before
    publish_loads(devices_df, published, quarantine, Limits(drift=0.4))
    assert (published.read().count(), quarantine.read().count()) == (4, 11)


def test_code_repair_keeps_restores_or_reissues_codes_and_is_idempotent(spark, zone):
    cases = [
        ("20240709007", "SONY", 1.0, "020240709013", "reissued"),
        ("020240709007", "SONY", None, "020240709007", "kept"),
        ("020240709007", "SONY", float("nan"), None, "copy"),
        ("20240709012", "SONY", 2.0, "020240709012", "restored"),
        ("020240708001", "SONY", 3.0, "020240709014", "reissued"),
        (None, "LAVA", 4.0, "016240709001", "reissued"),
        ("020240709099", "Sony", 5.0, None, "no_brand"),
    ]
    repaired = zone("repaired")
    quarantine = zone("quarantine")
    devices_df = make_devices(spark, [(LOAD_DATE, *case[:3]) for case in cases])
    changes_df = repair_codes(
        devices_df, Rules(), repaired, quarantine, zone("changes")
    )
    assert [row[2:] for row in changes_df.orderBy("row_id").collect()] == [
        (case[0], *case[3:]) for case in cases
    ]
    assert sorted_rows(quarantine.read().select("row_id", "reason")) == [
        (2, "copy"),
        (6, "no_brand"),
    ]
    assert (
        sorted_rows(
            with_new_codes(read_devices(repaired, Rules()), Rules()).select("action")
        )
        == [("kept",)] * 5
    )


def test_listing_recovery_continues_code_sequence_and_is_idempotent(zone):
    raw, standardized, quarantine = (
        zone(name, "csv") for name in ("raw", "standardized", "quarantine")
    )
    names = [
        " Sony  Two (8GB)",
        "Sony One",
        "Soni Three",
        "Soni Three",
        "Vio Either",
        "Acme None",
    ]
    write_file(
        Path(raw.folder(LOAD_DATE)) / "rows.csv", "\n".join(["mobile_name", *names])
    )
    backfill(raw, standardized, Rules())
    zone_args = [
        f"--raw={raw.root}",
        f"--standardized={standardized.root}",
        f"--quarantine={quarantine.root}",
    ]
    for _ in range(2):
        cli.main(["recover", *zone_args])
        devices_df = read_devices(standardized, Rules()).select(
            "mobile_code", "mobile_model"
        )
        assert sorted_rows(devices_df) == [
            ("020240709001", "One"),
            ("020240709002", "Two"),
            ("020240709003", "Three"),
        ]
    assert sorted_rows(quarantine.read().select("mobile_name")) == [
        ("Acme None",),
        ("Vio Either",),
    ]


def test_external_zone_is_normalized_and_written_with_mixed_case_headers(zone):
    raw = zone("raw", "csv")
    standardized = zone("standardized", "csv")
    csv_text = 'id,mobile_name,battery,price\n9,Sony B,NA,N/A\n8,Sony B,"NULL",\n7,Sony A,５０００ mAh,₹१२३\n'
    source_mtimes = file_mtimes(
        write_file(Path(raw.folder(LOAD_DATE)) / "theirs.csv", csv_text).parent
    )
    cli.main(
        [
            "take-over",
            f"--raw={raw.root}",
            f"--standardized={standardized.root}",
            "--id-column=id",
        ]
    )
    devices_df = read_devices(standardized, Rules()).select(
        "mobile_code", "battery_capacity", "price_rupees"
    )
    assert sorted_rows(devices_df) == [
        ("020240709001", 5000, 123),
        ("020240709002", None, None),
    ]
    assert all(
        ",mobile_NFC," in path.read_text()
        for path in Path(standardized.folder(LOAD_DATE)).glob("*.csv")
    )
    assert file_mtimes(raw.root) == source_mtimes
