"""Data profiling of a table's key and columns, and comparison of two profiles."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.functions.values import safe_ratio, type_name, infer_type_rank
from speclake.operators.columns import cells, interleave_columns, require_columns
from speclake.operators.joins import join_lookup
from speclake.operators.ordering import id_order, with_row_number
from speclake.session import create_local_table
from speclake.sources.scratch import materialize

# Key profile metrics and their labels in the inbound report.
KEY_METRICS = {
    "total_rows": "Total_Rows",
    "null_count": "Null Count",
    "null_percentage": "Null Percentage",
    "duplicate_count": "Duplicate Count",
    "duplicate_percentage": "Duplicate Percentage",
    "data_type": "Data Type",
}


@dataclass(frozen=True)
class Profile:
    """The frequency and first occurrence of each value in a set of columns, from which all metrics are derived.

    `tally` has `column_name`, `value_text` (null for missing values), `row_count` and `first_seen`. If it also has a
    `first_load` column, `first_seen` is the position within that load.
    """

    tally: DataFrame
    names: Sequence[str]
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        names: Sequence[str],
        order: str = "row_id",
        load: str | None = None,
    ) -> "Profile":
        """Profile the named columns in a single scan.

        Rows are ordered by the low-cardinality `load` column, if given, and then by the unique integer column `order`.
        """
        value_keys = ["column_name", "value_text"]
        load_columns = [load] if load else []
        unpivoted_df = cells(
            require_columns(df, [*names, order, *load_columns]),
            names,
            keep=[order, *load_columns],
        )
        counts_df = unpivoted_df.groupBy(*value_keys, *load_columns).agg(
            F.count("*").alias("row_count"), F.min(order).alias("first_seen")
        )
        if load:
            counts_df = counts_df.groupBy(*value_keys).agg(
                F.sum("row_count").alias("row_count"),
                F.min_by("first_seen", load).alias("first_seen"),
                F.min(load).alias("first_load"),
            )
        return cls(counts_df, names)

    def stored(self) -> "Profile":
        """Return this profile with its value counts materialized for reuse."""
        return (
            self
            if self.is_stored
            else Profile(materialize(self.tally), self.names, is_stored=True)
        )

    def without(self, name: str) -> "Profile":
        """Return this profile with the named column excluded."""
        remaining_names = [
            column_name for column_name in self.names if column_name != name
        ]
        return Profile(
            self.tally.where(F.col("column_name") != name),
            remaining_names,
            self.is_stored,
        )

    def key(self, name: str) -> DataFrame:
        """Return one row with a column's `KEY_METRICS`. Every occurrence of a value after the first is a duplicate.

        Repeated nulls also count as duplicates. Percentages range from 0 to 100 and are null for an empty table.
        """
        total_rows = F.coalesce(F.sum("row_count"), F.lit(0))
        null_count = F.coalesce(
            F.sum(F.when(F.col("value_text").isNull(), F.col("row_count"))), F.lit(0)
        )
        duplicate_count = total_rows - F.count("*")
        return self.tally.where(F.col("column_name") == name).agg(
            total_rows.alias("total_rows"),
            null_count.alias("null_count"),
            safe_ratio(null_count, total_rows, 100).alias("null_percentage"),
            duplicate_count.alias("duplicate_count"),
            safe_ratio(duplicate_count, total_rows, 100).alias("duplicate_percentage"),
            type_name(
                F.coalesce(F.max(infer_type_rank(F.col("value_text"))), F.lit(0))
            ).alias("data_type"),
        )

    def cardinality(self) -> DataFrame:
        """Return each column's inferred `data_type` and the exact `unique_count` of its non-null values."""
        all_columns_df = create_local_table(
            self.tally.sparkSession,
            [(name, None) for name in self.names],
            "column_name string, value_text string",
        )
        return (
            self.tally.select("column_name", "value_text")
            .unionByName(all_columns_df)
            .groupBy("column_name")
            .agg(
                type_name(F.max(infer_type_rank(F.col("value_text")))).alias(
                    "data_type"
                ),
                F.count("value_text").alias("unique_count"),
            )
        )

    def values(self) -> DataFrame:
        """Return each column's distinct non-null values, ranked by first occurrence in `appearance`."""
        non_null_df = self.stored().tally.where(F.col("value_text").isNotNull())
        load_columns = [name for name in non_null_df.columns if name == "first_load"]
        ranked_df = with_row_number(
            non_null_df,
            "appearance",
            id_order("first_seen", load_columns, like=non_null_df),
            ["column_name"],
        )
        return ranked_df.select("column_name", "value_text", "appearance")

    def value_lists(self, page_size: int = 1000) -> DataFrame:
        """Return each column's `values` as a comma-separated string. Long lists are paginated, not truncated."""
        page = F.ceil(F.col("appearance") / page_size).alias("page")
        value_list = F.expr(
            "listagg(value_text, ', ') WITHIN GROUP (ORDER BY appearance)"
        )
        return (
            self.values()
            .groupBy("column_name", page)
            .agg(value_list.alias("unique_values"))
        )

    def columns(self, page_size: int = 1000) -> DataFrame:
        """Join `cardinality` to `value_lists`. A column with no values gets one page containing an empty string."""
        stats_df = materialize(self.cardinality())
        empty_columns_df = stats_df.where(F.col("unique_count") == 0).withColumns(
            {"page": F.lit(1), "unique_values": F.lit("")}
        )
        return empty_columns_df.unionByName(
            join_lookup(self.value_lists(page_size), stats_df, ["column_name"])
        )


def compare_keys(old: Profile, new: Profile, key: str) -> DataFrame:
    """Return one row per key metric with its old and new values. The data type row uses the text columns instead."""
    metrics_df = (
        old.key(key)
        .withColumn("is_new", F.lit(False))
        .union(new.key(key).withColumn("is_new", F.lit(True)))
    )
    pivoted_df = metrics_df.agg(
        F.min_by(F.struct("*"), "is_new").alias("old"),
        F.max_by(F.struct("*"), "is_new").alias("new"),
    )

    def build_metric(position: int, name: str, label: str) -> Column:
        is_text = F.lit(name == "data_type")
        values = {side: F.col(side)[name] for side in ("old", "new")}
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("metric"),
            *[
                F.when(~is_text, value.try_cast("double")).alias(f"{side}_value")
                for side, value in values.items()
            ],
            *[
                F.when(is_text, value.cast("string")).alias(f"{side}_text")
                for side, value in values.items()
            ],
        )

    return pivoted_df.select(
        F.inline(
            F.array(
                *[
                    build_metric(i, *entry)
                    for i, entry in enumerate(KEY_METRICS.items(), 1)
                ]
            )
        )
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with the same schema, placing each `_old` column next to its `_new` counterpart."""
    left_df, right_df = (
        df.withColumnsRenamed(
            {name: name + suffix for name in df.columns if name not in keys}
        )
        for df, suffix in ((old_df, "_old"), (new_df, "_new"))
    )
    return interleave_columns(left_df.join(right_df, list(keys), "full"), keys)


def compare_columns(old: Profile, new: Profile) -> DataFrame:
    """Return a summary row of old and new statistics per column, followed by one row per value, sorted by column name.

    Summary rows have a null `value_text`. A column or value missing from one profile has nulls on that side.
    """
    stats_df = join_old_and_new(old.cardinality(), new.cardinality(), ["column_name"])
    values_df = join_old_and_new(
        old.values(), new.values(), ["column_name", "value_text"]
    )
    return stats_df.unionByName(values_df, allowMissingColumns=True).orderBy(
        "column_name",
        F.col("value_text").isNotNull(),
        F.asc_nulls_last("appearance_old"),
        "appearance_new",
    )
