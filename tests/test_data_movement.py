"""Tests for the broadcasts, shuffles and sorts that the jobs perform. All rows are synthetic."""

import gzip
import re
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from speclake.catalogue.market import build_market_summary_cube
from speclake.catalogue.spellings import build_spelling_edges
from speclake.learning.outcomes import score_held_out_matches
from speclake.operators import joins, link_blocks
from speclake.operators.loads import (
    TARGET_ROWS_PER_FILE,
    group_by_load,
    is_grouped_by_load,
)
from speclake.plans import standardize
from speclake.plans.compaction import compact_zone
from speclake.plans.rules import Rules
from speclake.quality import rejects
from speclake.quality.raw_profiles import conflicting_listings
from speclake.schemas import SPEC_FIELDS
from speclake.session import (
    OPEN_FILES,
    OPEN_FILES_SETTING,
    create_local_table,
    unsorted_writes,
)
from speclake.sources import lines
from speclake.sources.files import list_files
from speclake.sources.scratch import materialize
from speclake.sources.tables import stream_table
from speclake.sources.zones import Zone
from speclake.streaming.zones import standardize_listings
from speclake.tournament import ratings
from tests.support import final_plan, write_file, sorted_rows, settings


@pytest.mark.parametrize("adaptive", [True, False])
def test_model_name_patterns_are_never_broadcast(spark, monkeypatch, adaptive):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    names = create_local_table(
        spark,
        [(1, "Nova 5"), (2, "Novo 5"), (3, "Nova 6")],
        "node bigint, mobile_model string",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        edges = build_spelling_edges(
            materialize(names.withColumn("mobile_brand", F.lit("ACME")))
        )
        assert "BroadcastExchange" not in final_plan(edges)
    assert sorted_rows(edges) == [(2, 1)]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(1 << 20, 10_000), (3000, 170)]
)
def test_multiline_records_are_assembled_before_materialization(
    spark, tmp_path, monkeypatch, split_bytes, batch_rows
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(lines, "materialize", materialize_and_count)
    records = [f'{number},"a\r\nb\n\nc",d' for number in range(500)] + [
        '500,"' + "long\r\n" * 1500 + '"'
    ]
    write_file(tmp_path / "a.csv", "\r\n".join(['n,"open', *records]))
    split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
    with settings(
        spark, split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        lines_df, headers = lines.read_numbered_lines(
            spark, [list_files(spark, str(tmp_path))[0].path], multi_line=True
        )
    assert headers == {0: 'n,"open'}
    assert sorted_rows(lines_df.select("line_id", "line_text")) == [
        (1 + 4 * n, text) for n, text in enumerate(records)
    ]
    assert max(row_counts) <= 2100


def test_unsorted_writes_preserves_session_config(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 0
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with settings(spark, {OPEN_FILES_SETTING: 3}), unsorted_writes(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "3"


def make_transitive_league(spark):
    """Return the matches and teams of a six-team league in which the lower team ID always wins."""
    rows = [(number, *pair) for number, pair in enumerate(combinations(range(6), 2))]
    teams = spark.range(6).select(
        F.col("id").alias("team_id"), F.lit(1).alias("league_id")
    )
    return (
        create_local_table(
            spark, rows, "match_number bigint, winner bigint, loser bigint"
        ),
        teams,
    )


def assert_edges_not_shuffled(plans):
    iteration_plans = [plan for plan in plans if "CollectMetrics" in plan]
    assert iteration_plans and not any(
        re.search(r"Exchange hashpartitioning\((winner|loser)", plan)
        for plan in iteration_plans
    )


def test_team_strengths_does_not_shuffle_matches_per_iteration(
    spark, no_broadcast, written
):
    strengths = [
        row[2]
        for row in sorted_rows(ratings.team_strengths(*make_transitive_league(spark)))
    ]
    assert strengths == sorted(set(strengths), reverse=True)
    assert_edges_not_shuffled(written)


def test_edges_join_both_endpoint_values_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "BLOCK_BITS", 2)
    edges = sorted(
        [(0, neighbour) for neighbour in range(1, 40)]
        + [(node, node * 7 % 40) for node in range(1, 40)]
    )
    node_values = spark.range(39).select(
        F.col("id").alias("node"), (F.col("id") / 2).alias("x")
    )
    with link_blocks.resident_links(
        create_local_table(spark, edges, "a bigint, b bigint"), ["a", "b"]
    ) as join_values:
        assert sorted_rows(join_values(node_values)) == [
            (a, b, a / 2, b / 2) for a, b in edges if 39 not in (a, b)
        ]


def test_dates_scattered_across_partitions_are_not_grouped_by_load(spark):
    def make_loads(day):
        return spark.range(0, 800, 1, 8).select(
            F.date_from_unix_date(day.cast("int")).alias("load_date")
        )

    assert is_grouped_by_load(make_loads(F.col("id") / 70)) and is_grouped_by_load(
        make_loads(F.col("id")).limit(0)
    )
    assert not is_grouped_by_load(make_loads(F.col("id") % 10))


def test_group_by_load_coalesces_few_scattered_dates_and_rebalances_many(spark):
    cores = spark.sparkContext.defaultParallelism

    def group_scattered(num_rows, num_days):
        day = F.date_from_unix_date((F.col("id") % num_days).cast("int"))
        return group_by_load(
            spark.range(0, num_rows, 1, 8 * cores).select(day.alias("load_date"))
        )

    few_days = group_scattered(400 * cores, 4)
    many_days = group_scattered(400 * cores, OPEN_FILES + 1)
    assert "Exchange" not in final_plan(few_days) and "REBALANCE" in final_plan(
        many_days
    )
    assert (few_days.rdd.getNumPartitions(), few_days.count(), many_days.count()) == (
        cores,
        400 * cores,
        400 * cores,
    )
    assert (
        group_scattered(4 * cores * TARGET_ROWS_PER_FILE, 2).rdd.getNumPartitions()
        == 2 * cores
    )


def listings(spark):
    """Build a load with a listing, a duplicate, a conflicting listing, a null name and an unlisted brand."""
    offers = [
        ("Sony A", "x"),
        ("Sony A", "x"),
        ("Sony A", "y"),
        (None, "x"),
        ("Acme B", "x"),
    ]
    rows = [
        (n, date(2024, 7, 9), name, "9", *[text] * 6)
        for n, (name, text) in enumerate(offers)
    ]
    string_fields = ", ".join(
        f"{name} string" for name in ("mobile_name", "price", *SPEC_FIELDS, "os")
    )
    return materialize(
        create_local_table(
            spark, rows, f"row_id bigint, load_date date, {string_fields}"
        ).coalesce(1)
    )


def test_duplicates_are_rejected_without_grouping_by_text_columns(spark):
    rejected = rejects.rejected_rows(listings(spark), Rules())
    assert sorted_rows(rejected.select("row_id", "reason")) == [
        (1, "duplicate"),
        (3, "no_name"),
        (4, "unlisted_brand"),
    ]
    assert not re.search(r"keys=\[[^\]]*connectivity", final_plan(rejected))


def test_compaction_does_not_shuffle_rows_already_partitioned_by_day(
    spark, tmp_path, written
):
    raw = Zone(spark, str(tmp_path / "raw"))
    target = Zone(spark, str(tmp_path / "compact"), "parquet")
    raw.append_batch(listings(spark), 0)
    written.clear()
    assert compact_zone(raw, target).first().row_count == 5
    assert len(target.files()) == 1 and not any("REBALANCE" in plan for plan in written)


def test_outcome_training_does_not_shuffle_matches_per_iteration(
    spark, no_broadcast, written
):
    scored = score_held_out_matches(
        *make_transitive_league(spark), held_out=F.col("match_number") == 4
    )
    assert scored.first().probability > 0.5
    assert_edges_not_shuffled(written)


def test_outcome_training_deduplicates_matches_only_once(spark, no_broadcast, written):
    matches, teams = make_transitive_league(spark)
    scored = score_held_out_matches(
        matches.union(matches), teams, held_out=F.col("match_number") == 4
    )
    assert (
        sum(
            "Exchange hashpartitioning(match_number" in plan
            for plan in [*written, final_plan(scored)]
        )
        == 1
    )
    assert [row[:4] for row in sorted_rows(scored)] == [(4, 0, 5, True)]


def test_reprocessing_a_day_does_not_buffer_whole_splits(spark, tmp_path, written):
    raw = listings(spark)
    zone = Zone(spark, str(tmp_path), "parquet")
    standardize.reprocess_late_rows(
        raw.where("row_id = 0"), raw.where("row_id > 0"), zone, Rules()
    )
    assert zone.read().count() == 2
    assert re.search(
        r"Exchange hashpartitioning\(load_date.*price.*REPARTITION_BY_NUM", written[-1]
    )


def test_pagerank_does_not_shuffle_matches_per_iteration(spark, no_broadcast, written):
    scores = [
        row[1]
        for row in sorted_rows(ratings.team_pagerank(*make_transitive_league(spark)))
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert_edges_not_shuffled(written)


def test_row_accounting_does_not_group_by_text_columns(spark):
    counts = rejects.load_row_accounting(listings(spark), Rules())
    assert sorted_rows(counts) == [(date(2024, 7, 9), 5, 1, 1, 1, 2, 40.0)]
    assert not re.search(r"keys=\[[^\]]*connectivity", final_plan(counts))


def test_cube_does_not_shuffle_devices_per_grouping_set(spark):
    offers = [
        ("A", "m", "IOS", "4G"),
        ("A", "m", "IOS", None),
        ("B", "m", "KAI", "4G"),
        (None, "m", "KAI", "4G"),
    ]
    schema = (
        "mobile_brand string, mobile_model string, mobile_os string, mobile_freq string"
    )
    constant_columns = {
        "load_date": F.lit(date(2024, 7, 9)),
        "price_rupees": F.lit(9),
        "rating": F.lit(4.0),
    }
    cube = build_market_summary_cube(
        materialize(
            create_local_table(spark, offers, schema).withColumns(constant_columns)
        )
    )
    assert sorted_rows(cube.where("rolled_up = 7").select("listings", "devices")) == [
        (4, 2)
    ]
    after_expansion = re.split("Expand|Generate", final_plan(cube))[:-1]
    assert not re.search(
        r"Exchange hashpartitioning.*(device|mobile_model)#", "".join(after_expansion)
    )


def test_standardize_does_not_aggregate_in_scan_stage(spark):
    devices = standardize.standardize(listings(spark), Rules())
    assert [row[:3:2] for row in sorted_rows(devices)] == [
        (0, "020240709001"),
        (2, "020240709002"),
    ]
    scan_stage = final_plan(devices).partition("FileScan")[0].rpartition("Exchange")[2]
    assert "Aggregate" not in scan_stage


def test_standardizing_compressed_day_does_not_buffer_whole_splits(
    spark, tmp_path, written
):
    raw = Zone(spark, str(tmp_path / "raw"), "csv.gz")
    zone = Zone(spark, str(tmp_path / "standardized"))
    raw.append_batch(listings(spark), 0)
    written.clear()
    standardize.standardize_day(raw, zone, Rules())
    assert sorted_rows(zone.read().select("mobile_code")) == [
        ("020240709001",),
        ("020240709002",),
    ]
    assert (
        "Aggregate" not in written[0].partition("FileScan")[0].rpartition("Exchange")[2]
    )


def test_compressed_zone_round_trips_text_and_reads_uncompressed_files(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), "csv.gz")
    day = date(2024, 7, 9)
    rows = list(enumerate([None, "", " NA ", 'a,"b"', "two\nlines", "₹9"]))
    df = create_local_table(spark, rows, "row_id bigint, text string")
    zone.write_day(df, day, "a")
    zone.write_day(df.limit(0), date(2024, 7, 10), "b")
    assert (
        all(file.name.endswith(".csv.gz") for file in zone.files())
        and len(zone.days()) == 2
    )
    assert dict(zone.read_latest().select("row_id", "text").collect()) == dict(rows)

    folder = write_file(
        tmp_path / "year=2024/month=07/date=09/plain.csv", "text,_row_id\nplain,6\n"
    ).parent
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"_row_id,text\n7,packed\n"))
    assert dict(zone.read_latest().select("row_id", "text").collect()) == dict(rows) | {
        6: "plain",
        7: "packed",
    }
    assert sorted_rows(Zone(spark, zone.root).read().select("text")) == [("plain",)]


def test_compressed_day_written_by_one_task_is_scanned_in_parallel(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), "csv.gz")
    zone.write_day(
        spark.range(0, 250_000, 1, 1).selectExpr("id AS row_id", "'x' AS text"),
        date(2024, 7, 9),
        "a",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        rows_per_task = (
            zone.read_latest().groupBy(F.spark_partition_id()).count().select("count")
        )
        assert sorted_rows(rows_per_task) == [(50_000,), (100_000,), (100_000,)]


def test_truncated_gzip_is_skipped_in_history_but_fails_its_own_day(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), "csv.gz")
    day = date(2024, 7, 9)
    zone.append_batch(listings(spark), 0)
    folder = tmp_path / "year=2024/month=07/date=08"
    compressed = gzip.compress(b"mobile_name\nSony B\n")
    folder.mkdir()
    (folder / "sound.csv.gz").write_bytes(compressed)
    # Simulate corruption by truncating the file.
    (folder / "torn.csv.gz").write_bytes(compressed[:-12])
    df, skipped_files = zone.read_with_history(day)
    assert df.count() == 6
    assert sorted_rows(skipped_files) == [
        (f"file:{folder}/torn.csv.gz", 0, "corrupt_file")
    ]
    with pytest.raises(ValueError, match="torn.csv.gz"):
        zone.read_with_history(date(2024, 7, 8))


def test_conflict_detection_uses_one_shuffle(spark):
    conflicts = conflicting_listings(listings(spark), ["battery", "os"])
    assert [row[1:] for row in sorted_rows(conflicts)] == [
        ("Sony A", name, 2, 3, "x", 2) for name in ("battery", "os")
    ]
    assert final_plan(conflicts).count("Exchange") == 1


def test_stream_writes_parsed_listings_with_one_shuffle(spark, tmp_path, written):
    listings(spark).write.parquet(str(tmp_path / "raw.parquet"))
    parsed, zone = (
        Zone(spark, str(tmp_path / name), "parquet")
        for name in ("parsed", "standardized")
    )
    written.clear()
    raw = stream_table(spark, str(tmp_path), "raw")
    standardize_listings(
        raw, Rules(), parsed, zone, str(tmp_path / "checkpoint")
    ).catch_up()
    assert sorted_rows(zone.read().select("row_id")) == [(0,), (2,)]
    assert written[0].count("Exchange") == 1
