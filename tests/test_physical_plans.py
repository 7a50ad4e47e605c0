"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from speclake.catalogue import queries as catalogue
from speclake.operators import queries as operators
from speclake.plans import queries as plans
from speclake.quality import queries as quality
from speclake.tournament import queries as tournament
from tests.support import final_plan, settings

SINGLE_SCAN_QUERIES = [
    plans.newest_devices,
    operators.distribution_drift,
    operators.load_reconciliation,
    quality.column_value_dictionary,
    quality.reconcile_every_load,
    quality.code_sequence_gaps,
    quality.distribution_drift_by_load,
    quality.drift_scores,
    quality.numeric_column_summary,
    catalogue.assemble_device_record,
    catalogue.catalogue_month_end,
    catalogue.load_changes,
    catalogue.market_summary_cube,
    tournament.shuffle_renumber_matches,
]


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


@pytest.fixture
def plan_of(spark, small, monkeypatch):
    """Return a function that captures the plans of a query's materialized intermediates, followed by its final plan."""
    intermediate_plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        intermediate_plans.append(final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def get_plans(query) -> str:
        query_plan = final_plan(query(spark, small))
        return "\n".join([*intermediate_plans, query_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return get_plans


def find_file_scans(plan: str, table: str = "") -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


@pytest.mark.parametrize("query", SINGLE_SCAN_QUERIES)
def test_query_scans_once_without_python_udfs_or_cross_joins(plan_of, small, query):
    plan = plan_of(query)
    assert len(find_file_scans(plan, small)) == 1
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [catalogue.price_outliers, catalogue.stable_device_ids]
)
def test_per_device_aggregation_and_join_back_use_two_scans(plan_of, small, query):
    assert len(find_file_scans(plan_of(query), small)) == 2


@pytest.mark.parametrize("query", [tournament.win_leaderboard, tournament.win_streaks])
def test_row_numbering_does_not_rescan_matches(spark, small, query):
    assert len(find_file_scans(final_plan(query(spark, small)), "match_results")) == 1


def test_latest_load_filter_is_pushed_down(spark, small):
    (scan,) = find_file_scans(final_plan(plans.newest_devices(spark, small)))
    assert "EqualTo(load_date," in scan
    assert "landed_at" not in scan


def test_unused_columns_are_pruned(spark, small):
    (scan,) = find_file_scans(final_plan(quality.reconcile_every_load(spark, small)))
    assert "ReadSchema: struct<load_date:date,mobile_code:string>" in scan


@pytest.mark.parametrize(
    "query",
    [catalogue.top_rated_devices, quality.audit_sample, quality.unparsed_spec_shapes],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, query):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(query(spark, small)))


def test_attribute_tables_are_merged_from_one_scan_without_extra_shuffles(
    spark, small, no_broadcast, monkeypatch
):
    captured_plans = []
    monkeypatch.setattr(
        operators, "materialize", lambda df: captured_plans.append(final_plan(df))
    )
    operators.assemble_attributes(spark, small)
    assert (
        len(
            {
                scan.partition("FileScan")[2]
                for scan in find_file_scans(captured_plans[0], "raw_devices")
            }
        )
        == 1
    )
    assert "ENSURE_REQUIREMENTS" not in captured_plans[0]
