"""Column-level DataFrame operators. Column names are case-sensitive, so `Rating` and `rating` are distinct."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from speclake.functions.values import column, from_text, to_text


def resolve_case_sensitive_columns(
    df: DataFrame,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` with positional column names, and a mapping from each original name to its column.

    A duplicate name maps to its first occurrence. Spark resolves names case-insensitively, so it would otherwise
    confuse or reject columns that differ only in case.
    """
    columns: dict[str, Column] = {}
    for position, name in enumerate(df.columns):
        columns.setdefault(name, column(f"_c{position}"))
    return df.toDF(*[f"_c{position}" for position in range(len(df.columns))]), columns


def disambiguate_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to one that is case-insensitively unique and does not collide with `reserved`.

    On a collision, the lowercase name is kept and the others get a numeric suffix: `rating`, `Rating_2`.
    """
    name_mapping = dict.fromkeys(names, "")
    used_names = {name.lower() for name in reserved}
    for name in sorted(name_mapping, key=lambda name: name != name.lower()):
        base_name = name or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name_mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name_mapping[name].lower())
    return name_mapping


def require_columns(
    df: DataFrame, names: Iterable[str], label: str = "The table"
) -> DataFrame:
    """Return `df` unchanged, or raise a `ValueError` listing the required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{label} lacks the required columns {missing}; it has {df.columns}."
        )
    return df


def conform_columns(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then cast to the columns of `schema`. Missing columns and failed casts become null."""
    positional_df, columns = resolve_case_sensitive_columns(df)

    def cast_column(name: str, data_type: DataType) -> Column:
        if name not in columns:
            return F.lit(None).cast(data_type)
        is_string = df.schema[name].dataType == StringType()
        return (
            from_text(columns[name], data_type)
            if is_string
            else columns[name].try_cast(data_type)
        )

    exprs = [
        *(columns[name] for name in keep),
        *(cast_column(field.name, field.dataType) for field in schema),
    ]
    return positional_df.select(*exprs).toDF(*keep, *schema.names)


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the `keep` columns (all by default) except those in `drop`, and apply the `rename` mapping."""
    positional_df, columns = resolve_case_sensitive_columns(
        require_columns(df, keep or ())
    )
    names = [name for name in (columns if keep is None else keep) if name not in drop]
    return positional_df.select(
        *[columns[name].alias((rename or {}).get(name, name)) for name in names]
    )


def interleave_columns(
    df: DataFrame, keys: Sequence[str], suffixes: tuple[str, str] = ("_old", "_new")
) -> DataFrame:
    """Select the key columns, then each `_old` column followed by its `_new` counterpart."""
    old, new = (
        [name.removesuffix(suffix) for name in df.columns if name.endswith(suffix)]
        for suffix in suffixes
    )
    if set(old) != set(new):
        raise ValueError(
            f"These columns have only one of the suffixes {suffixes}: {sorted({*old} ^ {*new})}."
        )
    return df.select(
        *keys, *[column(base_name + suffix) for base_name in old for suffix in suffixes]
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. Missing columns become null, and conflicting types are cast to string."""
    types: dict[str, set] = {}
    for field in chain.from_iterable(df.schema for df in dfs):
        types.setdefault(field.name, set()).add(
            "number" if isinstance(field.dataType, NumericType) else field.dataType
        )
    name_mapping = disambiguate_names(types)

    def align_schema(df: DataFrame) -> DataFrame:
        positional_df, columns = resolve_case_sensitive_columns(df)
        widened = {
            name: col.cast("string") if len(types[name]) > 1 else col
            for name, col in columns.items()
        }
        return positional_df.select(
            *[col.alias(name_mapping[name]) for name, col in widened.items()]
        )

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_schema, dfs),
    )


def dropped_columns(old: Sequence[str], new: Sequence[str]) -> list[str]:
    """Return the sorted column names that are in `old` but not in `new`."""
    return sorted(set(old) - set(new))


def zero_fill(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns, such as count columns after an outer join."""
    return df.fillna(0, subset=list(names))


def cells(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the `names` columns into rows of the `keep` columns, `column_name` and `value_text` (null if missing).

    The long format lets a single aggregation cover all columns instead of scanning the table once per column.
    """
    positional_df, columns = resolve_case_sensitive_columns(df)
    values = F.array(
        *[to_text(columns[name], df.schema[name].dataType) for name in names]
    ).cast("array<string>")
    exploded_df = positional_df.select(
        *[columns[name].alias(name) for name in keep],
        F.posexplode(values).alias("_position", "value_text"),
    )
    column_name = F.lit(list(names)).cast("array<string>")[F.col("_position")]
    return exploded_df.select(*keep, column_name.alias("column_name"), "value_text")
