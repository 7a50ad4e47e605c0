"""Tests for repeated and out-of-order catalogue merges, and for spelling clusters against a brute-force reference."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from speclake.catalogue import queries, queries_sql
from speclake.catalogue.devices import (
    assemble_device_record,
    merge_into_catalogue,
    stable_device_ids,
)
from speclake.catalogue.prices import load_changes, merge_into_price_history
from speclake.catalogue.spellings import cluster_model_spellings
from speclake.operators.loads import load_dates, split_latest_load
from speclake.plans.rules import Rules
from speclake.plans.standardize import read_devices
from speclake.quality.drift import drift_scores
from speclake.quality.queries_sql import DRIFT_SCORES
from speclake.session import create_local_table
from speclake.sources.snapshots import SnapshotTable
from speclake.sources.tables import read_table
from speclake.sources.zones import Zone
from tests.brute_force import edit_distance, groups_of
from tests.support import assert_matches_sql, file_mtimes, sorted_rows, sql_rows


@pytest.fixture
def devices(spark, awkward):
    return read_table(spark, awkward, "standardized_devices")


def test_catalogue_merge_is_order_independent_and_idempotent(
    spark, awkward, devices, tmp_path
):
    catalogue = SnapshotTable(spark, str(tmp_path))
    days = load_dates(devices)
    for batch_days in (days[1:3], days[-1:], days[:2], days[2:]):
        merge_into_catalogue(
            catalogue, devices.where(F.col("load_date").isin(batch_days))
        )
    mtimes_before = file_mtimes(tmp_path)
    assert_matches_sql(
        merge_into_catalogue(catalogue, devices),
        queries_sql.UPSERT_CURRENT_CATALOGUE,
        awkward,
    )
    assert file_mtimes(tmp_path) == mtimes_before


def test_incremental_price_history_matches_sql(spark, awkward, devices, tmp_path):
    history = SnapshotTable(spark, str(tmp_path))
    for day in load_dates(devices):
        merge_into_price_history(history, devices.where(F.col("load_date") <= day))
    assert_matches_sql(
        merge_into_price_history(history, devices),
        queries_sql.PRICE_HISTORY_VERSIONS,
        awkward,
    )


def test_price_history_rejects_out_of_order_load(spark, devices, tmp_path):
    history, (earlier_df, latest_df) = SnapshotTable(
        spark, str(tmp_path)
    ), split_latest_load(devices)
    merge_into_price_history(history, latest_df)
    with pytest.raises(ValueError, match="build a new one"):
        merge_into_price_history(history, earlier_df)


def test_device_ids_are_stable_across_loads(devices):
    earlier_df, _ = split_latest_load(devices)
    assert set(sorted_rows(stable_device_ids(earlier_df))) < set(
        sorted_rows(stable_device_ids(devices))
    )


@pytest.mark.parametrize(
    ("view", "sql"),
    [
        (load_changes, queries_sql.LOAD_CHANGES),
        (stable_device_ids, queries_sql.STABLE_DEVICE_IDS),
        (assemble_device_record, queries_sql.ASSEMBLE_DEVICE_RECORD),
        (drift_scores, DRIFT_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_views_match_sql_on_csv_zone(spark, awkward, devices, tmp_path, view, sql):
    zone = Zone(spark, str(tmp_path))
    zone.write_days(devices, dict.fromkeys(load_dates(devices), "test rows"))
    assert_matches_sql(view(read_devices(zone, Rules())), sql, awkward)


def test_spelling_clusters_match_brute_force(spark, folder):
    sql = "SELECT mobile_brand, mobile_model, count(*) FROM standardized_devices GROUP BY ALL"
    counts = {
        (brand, model): row_count
        for brand, model, row_count in sql_rows(sql, folder)
        if None not in (brand, model)
    }

    def is_spelling_variant(first, second) -> bool:
        left, right = ("".join(model.lower().split()) for _, model in (first, second))
        same_digits = re.findall("[0-9]", left) == re.findall("[0-9]", right)
        return (
            first[0] == second[0]
            and bool(left and right)
            and same_digits
            and edit_distance(left, right) <= 1
        )

    clusters = groups_of(
        counts, [pair for pair in combinations(counts, 2) if is_spelling_variant(*pair)]
    )
    expected = [
        (
            *device,
            counts[device],
            min(cluster, key=lambda member: (-counts[member], member))[1],
            len(cluster),
        )
        for device, cluster in clusters.items()
    ]
    assert max(map(len, clusters.values())) > 1
    assert sorted_rows(queries.model_spelling_clusters(spark, folder)) == sorted(
        expected
    )


def test_long_names_cluster_only_within_one_non_digit_edit(spark):
    name = "abcdé" * 40
    rows = []
    for pos in (0, 62, 63, 64, 65, 128, 199):
        typos = {
            "replaced": name[:pos] + "x" + name[pos + 1 :],
            "dropped": name[:pos] + name[pos + 1 :],
        }
        typos |= {
            "added": name[: pos + 1] + "x" + name[pos + 1 :],
            "digit": name[:pos] + "7" + name[pos + 1 :],
        }
        typos |= {"two": "y" + typos["replaced"]}
        rows += [
            (f"{kind} at {pos}", model)
            for kind, misspelled in typos.items()
            for model in (name, misspelled)
        ]
    clusters = cluster_model_spellings(
        create_local_table(spark, rows, "mobile_brand string, mobile_model string")
    ).collect()
    sizes = {(row.mobile_brand.split()[0], row.cluster_size) for row in clusters}
    assert sizes == {
        ("replaced", 2),
        ("dropped", 2),
        ("added", 2),
        ("digit", 1),
        ("two", 1),
    }
