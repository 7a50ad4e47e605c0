"""Source mixing to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Among all sampling rates that meet each source's target word count, entropy balancing picks those closest to uniform
sampling in relative entropy. The rates are `min(cap, budget * exp(tilt * size))`, where a source's tilt is the
Lagrange multiplier of its constraint in the convex dual. The tilts are solved by Newton's method; each iteration is a
single aggregation because the Hessian is diagonal. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.llm.sieve import unpack_documents
from speclake.operators.ordering import Order, with_preceding_sum
from speclake.session import collect_bounded, create_local_table
from speclake.sources.scratch import materialize, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Per-source tables are collected and broadcast, so exceeding this many sources raises an error.
MAX_SOURCES = 200_000
# Newton's method stops once every source's expected word count is within this relative tolerance of its target.
TOLERANCE = 1e-6
MAX_ITERATIONS = 100

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


class Mix(NamedTuple):
    """Settings that split `budget` times the corpus word count by `weights`, with at most `max_copies` per document.

    `weights` is either a mapping from source to weight (omitted sources get 0) or a function that builds one from the
    list of sources, sorted by code point with null last. Null is treated as a regular source.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 4
    seed: int = 0


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Return a function that assigns weights to the sources in order, cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `rate` and `copies`, plus its source's `source_size` and `target`.

    Sizes are word counts. `copies` is the rate rounded up or down so that each source is within half a document of
    its target. Text that is null or has no words has size 0 and is kept once. Rows with the same id and text are all
    counted and are rounded together. The result depends on the rows and the seed, not on row order or partitioning.
    """
    doc_sizes = materialize(documents.select("doc_id", *_sampling_columns(mix)))
    plan = _with_copies(doc_sizes, _solve_sampling_params(doc_sizes, mix), mix)
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each document by its `copies` from `plan_mix`. The text is scanned twice and never shuffled."""
    doc_sizes = materialize(documents.select(*_sampling_columns(mix)))
    params = _solve_sampling_params(doc_sizes, mix)
    release(doc_sizes)
    plan = _with_copies(
        documents.select(F.struct("*").alias("document"), *_sampling_columns(mix)),
        params,
        mix,
    )
    return unpack_documents(
        plan.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))),
        {},
    )


def compute_source_targets(
    sizes: Mapping[Source, int], mix: Mix
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, redistributing whatever a source cannot supply within `max_copies`."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    raw_weights = mix.weights(sources) if callable(mix.weights) else mix.weights
    if (
        mix.budget <= 0
        or mix.max_copies < 1
        or any(weight < 0 for weight in raw_weights.values())
    ):
        raise ValueError(
            "A mix needs a positive budget, at least one copy, and no negative weight."
        )
    weights = {
        source: Fraction(raw_weights[source])
        for source in sources
        if raw_weights.get(source)
    }
    words_left = Fraction(mix.budget) * sum(sizes.values())
    weight_left = sum(weights.values())
    targets = dict.fromkeys(sources, Fraction(0))
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            words_left * weights[source] / weight_left,
            Fraction(mix.max_copies * sizes[source]),
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - weights[source]
    return targets


def _sampling_columns(mix: Mix) -> list[Column]:
    """Return `origin` (the source in a struct, for null-safe joins), `size` and `draw` (uniform between 0 and 1)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mix.seed), F.col("doc_id").cast("bigint"), text), 12
    )
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ]


def _solve_sampling_params(doc_sizes: DataFrame, mix: Mix) -> DataFrame:
    """Return each source's `source_size`, `target`, `tilt` and `cutoff`, the largest `_pareto_priority` rounded up."""
    histogram = materialize(
        doc_sizes.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    totals = collect_bounded(
        histogram.groupBy("origin.source").sum("words"), MAX_SOURCES, "sources"
    )
    sizes = dict(map(tuple, totals))
    targets = compute_source_targets(sizes, mix)
    tilts = _solve_tilts(histogram, sizes, targets, mix)
    release(histogram)
    rows = [
        (source, sizes[source], float(target), tilts[source])
        for source, target in targets.items()
    ]
    params = _build_source_lookup(
        doc_sizes, rows, "source_size bigint, target double, tilt double"
    )
    return materialize(
        params.join(_compute_rounding_cutoffs(doc_sizes, params, mix), "origin", "left")
    )


def _solve_tilts(
    histogram: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    mix: Mix,
) -> dict[Source, float]:
    """Solve for each source's tilt, which is -inf if its target is zero and +inf if its target is at the cap."""
    tilts = {
        source: math.inf if target else -math.inf for source, target in targets.items()
    }
    brackets = {}
    for source, target in targets.items():
        if 0 < target < mix.max_copies * sizes[source]:
            # Non-empty documents have at least one word, so the tilt lies between 0 and that for one-word documents.
            brackets[source] = sorted(
                (0.0, math.log(target / sizes[source] / mix.budget))
            )
            tilts[source] = 0.0
    for _ in range(MAX_ITERATIONS):
        if not brackets:
            return tilts
        for source, words, curvature in _compute_dual_derivatives(
            histogram, {name: tilts[name] for name in brackets}, mix
        ):
            gradient = words - targets[source]
            if abs(gradient) <= TOLERANCE * targets[source]:
                del brackets[source]
                continue
            brackets[source][gradient > 0] = tilts[source]
            low, high = brackets[source]
            next_tilt = tilts[source] - gradient / curvature if curvature else math.nan
            tilts[source] = next_tilt if low <= next_tilt <= high else (low + high) / 2
    raise ArithmeticError(
        f"The rates of {len(brackets)} sources did not settle in {MAX_ITERATIONS} steps."
    )


def _compute_dual_derivatives(
    histogram: DataFrame, tilts: Mapping[Source, float], mix: Mix
) -> list:
    """Return each source's expected word count at its tilt, and the derivative with respect to the tilt."""
    joined = histogram.join(
        F.broadcast(
            _build_source_lookup(histogram, list(tilts.items()), "tilt double")
        ),
        "origin",
    )
    expected_words = F.col("words") * _sampling_rate(mix)
    curvature = F.when(
        _sampling_rate(mix) < mix.max_copies, expected_words * F.col("size")
    ).otherwise(0.0)
    # Decimal sums are order-independent, which keeps the iterations deterministic across runs.
    sums = [
        F.sum(term.cast("decimal(38,9)")).cast("double")
        for term in (expected_words, curvature)
    ]
    return joined.groupBy("origin.source").agg(*sums).collect()


def _compute_rounding_cutoffs(
    doc_sizes: DataFrame, params: DataFrame, mix: Mix
) -> DataFrame:
    """Return each source's `cutoff`, rounding documents up in priority order while that moves it closer to target."""
    with_rates = doc_sizes.join(F.broadcast(params), "origin").withColumn(
        "rate", _sampling_rate(mix)
    )
    shortfall = F.max("target") - F.sum(F.floor("rate") * F.col("size"))
    shortfalls = with_rates.groupBy("origin").agg(shortfall.alias("missing"))
    fractional = with_rates.where(F.col("rate") % 1 > 0)
    by_priority = fractional.groupBy(
        "origin", _pareto_priority().alias("priority")
    ).agg(F.sum("size").alias("size"))
    order = Order([F.floor(F.col("priority") * 2**14)], ["priority"])
    cumulative = with_preceding_sum(
        by_priority, "before", F.col("size"), order, ["origin"]
    )
    reduces_error = F.col("before") + F.col("size") / 2 <= F.col("missing")
    rounded_up = cumulative.join(F.broadcast(shortfalls), "origin").where(reduces_error)
    return rounded_up.groupBy("origin").agg(F.max("priority").alias("cutoff"))


def _with_copies(doc_sizes: DataFrame, params: DataFrame, mix: Mix) -> DataFrame:
    with_rates = doc_sizes.join(F.broadcast(params), "origin").withColumn(
        "rate", _sampling_rate(mix)
    )
    rounds_up = (F.col("rate") % 1 > 0) & (_pareto_priority() <= F.col("cutoff"))
    return with_rates.withColumn(
        "copies", (F.floor("rate") + F.when(rounds_up, 1).otherwise(0)).cast("int")
    )


def _sampling_rate(mix: Mix) -> Column:
    capped_rate = F.least(
        F.lit(float(mix.max_copies)), mix.budget * F.exp(F.col("tilt") * F.col("size"))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(1.0)


def _pareto_priority() -> Column:
    """Return the Pareto sampling priority (Rosén, 1997), where P(priority < 0.5) is the rate's fractional part."""
    fraction, draw = F.col("rate") % 1, F.col("draw")
    return draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))


def _build_source_lookup(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    table = create_local_table(df.sparkSession, rows, f"source string, {schema}")
    return table.withColumn("origin", F.struct("source")).drop("source")
