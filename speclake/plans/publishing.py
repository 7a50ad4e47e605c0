"""Data quality gate for the published table: only loads that pass key, volume and drift checks are published."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speclake.operators.columns import zero_fill
from speclake.operators.joins import join_lookup
from speclake.operators.loads import MAX_LOADS
from speclake.plans.standardize import compute_load_fingerprints
from speclake.quality.drift import value_counts
from speclake.session import collect_bounded, create_local_table
from speclake.sources.scratch import materialize, temporary_tables
from speclake.sources.zones import Zone

DECISION_SCHEMA = (
    "load_date date, baseline_date date, row_count bigint, bad_codes bigint, max_drift double, "
    "codes_ok boolean, volume_ok boolean, drift_ok boolean"
)


class Limits(NamedTuple):
    """Maximum share of null or duplicate codes, minimum row count relative to the baseline, and maximum drift."""

    bad_code_share: float = 0.05
    volume_share: float = 0.5
    drift: float = 0.5


class PublishDecision(NamedTuple):
    """Quality check results for a load against its baseline, the last load published before it."""

    load_date: date
    baseline_date: date | None
    row_count: int
    bad_codes: int
    max_drift: float | None
    codes_ok: bool
    volume_ok: bool
    drift_ok: bool

    @property
    def failed_checks(self) -> str:
        """Comma-separated names of the failed checks; empty if the load passes."""
        checks = {
            "codes": self.codes_ok,
            "volume": self.volume_ok,
            "drift": self.drift_ok,
        }
        return ", ".join(name for name, passed in checks.items() if not passed)


@temporary_tables()
def check_loads(
    devices: DataFrame, thresholds: Limits = Limits()
) -> list[PublishDecision]:
    """Run the quality checks and return a publish decision for each load, in date order.

    Each baseline depends on earlier decisions. To avoid one job per load, this assumes that pending drift checks
    pass, computes drift for all resulting load/baseline pairs in one job, and repeats only if one of them fails.
    """
    load_stats = devices.groupBy("load_date").agg(
        F.count("*"), F.count("*") - F.count_distinct("mobile_code")
    )
    loads = sorted(collect_bounded(load_stats, MAX_LOADS, "load dates"))
    shares, drifts = _value_shares(devices), {}
    while True:
        decisions = list(_evaluate_loads(loads, drifts, thresholds))
        pending_pairs = [
            decision[:2]
            for decision in decisions
            if decision.baseline_date and decision[:2] not in drifts
        ]
        if not pending_pairs:
            return decisions
        drifts |= _compute_max_drifts(shares, pending_pairs)


def publish_loads(
    devices: DataFrame, published: Zone, quarantine: Zone, thresholds: Limits = Limits()
) -> DataFrame:
    """Write passing loads to `published` and failing loads, with their `failed_checks`, to `quarantine`.

    A partition becomes visible only once fully written, and a rerun rewrites only partitions whose data or check
    results changed. Returns the decision and published row count for each load.
    """
    spark = devices.sparkSession
    decisions = check_loads(devices, thresholds)
    fingerprints = compute_load_fingerprints(devices)
    failures = {
        decision.load_date: decision.failed_checks
        for decision in decisions
        if decision.failed_checks
    }
    passed_markers = {
        day: fingerprint
        for day, fingerprint in fingerprints.items()
        if day not in failures
    }
    _sync_partitions(published, devices, passed_markers, withdrawn=list(failures))
    failures_df = F.broadcast(
        create_local_table(
            spark, failures.items(), "load_date date, failed_checks string"
        )
    )
    failed_markers = {
        day: f"{fingerprints[day]}, failed {checks}" for day, checks in failures.items()
    }
    _sync_partitions(
        quarantine,
        devices.join(failures_df, "load_date"),
        failed_markers,
        withdrawn=list(passed_markers),
    )

    published_counts = (
        published.read(fingerprints)
        .groupBy("load_date")
        .agg(F.count("*").alias("published_rows"))
    )
    decisions_df = create_local_table(spark, decisions, DECISION_SCHEMA)
    return zero_fill(
        decisions_df.join(published_counts, "load_date", "left"), ["published_rows"]
    )


def _evaluate_loads(
    loads: Sequence[tuple], drifts: Mapping[tuple, float | None], thresholds: Limits
) -> Iterator[PublishDecision]:
    baseline_date, baseline_row_count = None, 0
    for day, row_count, bad_codes in loads:
        drift = drifts.get((day, baseline_date))
        checks = (
            bad_codes <= Fraction(str(thresholds.bad_code_share)) * row_count,
            row_count >= Fraction(str(thresholds.volume_share)) * baseline_row_count,
            drift is None or round(drift, 9) <= thresholds.drift,
        )
        yield PublishDecision(day, baseline_date, row_count, bad_codes, drift, *checks)
        if all(checks):
            baseline_date, baseline_row_count = day, row_count


def _value_shares(devices: DataFrame) -> DataFrame:
    group_keys = ["load_date", "column_name"]
    counts = materialize(value_counts(devices).dropna(subset=["value_text"]))
    totals = materialize(
        counts.groupBy(*group_keys).agg(F.sum("row_count").alias("filled"))
    )
    share = (F.col("row_count") / F.col("filled")).alias("share")
    return materialize(
        join_lookup(counts, totals, group_keys).select(*group_keys, "value_text", share)
    )


def _compute_max_drifts(
    shares: DataFrame, date_pairs: Sequence[tuple]
) -> dict[tuple, float | None]:
    """Return the maximum drift across columns for each (load date, baseline date) pair.

    Drift is the total variation distance, computed as the sum of the decreases in the baseline values' shares.
    """
    pairs_df = F.broadcast(
        create_local_table(
            shares.sparkSession, date_pairs, "load_date date, baseline_date date"
        )
    )
    baseline_shares = shares.withColumnsRenamed(
        {"load_date": "baseline_date", "share": "old_share"}
    )
    joined = baseline_shares.join(pairs_df, "baseline_date").join(
        shares, ["load_date", "column_name", "value_text"], "left"
    )
    distance = F.sum(F.greatest(F.col("old_share") - F.zeroifnull("share"), F.lit(0.0)))
    column_drifts = joined.groupBy("load_date", "baseline_date", "column_name").agg(
        distance.alias("drift")
    )
    max_drifts = (
        column_drifts.groupBy("load_date", "baseline_date")
        .agg(F.max("drift"))
        .collect()
    )
    return dict.fromkeys(date_pairs) | {
        (day, baseline_date): round(drift, 12)
        for day, baseline_date, drift in max_drifts
    }


def _sync_partitions(
    zone: Zone,
    df: DataFrame,
    target_markers: Mapping[date, str],
    withdrawn: Sequence[date],
) -> None:
    """Write the missing or stale partitions in `target_markers`, and truncate any existing `withdrawn` partitions."""
    markers = dict.fromkeys(zone.days(withdrawn), "withdrawn") | target_markers
    stale_markers = {
        day: marker for day, marker in markers.items() if zone.built_from(day) != marker
    }
    zone.write_days(
        df.where(
            F.col("load_date").isin(*(stale_markers.keys() & target_markers.keys()))
        ),
        stale_markers,
    )
