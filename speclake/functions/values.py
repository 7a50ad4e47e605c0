"""Safe conversions between numbers and strings that never raise on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from speclake.functions.text import normalize_digits, strip

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("empty", "bigint", "double", "string")


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def nan_to_null(number: Column) -> Column:
    """Convert NaN to null so missing values have a single representation. Also normalizes -0.0 to 0.0."""
    return F.nanvl(number, F.lit(None).cast("double")) + 0.0


def to_number(value: Column) -> Column:
    """Parse text as a double, or null if NaN or non-numeric. A plain cast would accept Java literals such as `4f`."""
    return nan_to_null(
        F.when(~value.rlike(r"(?i)x|[0-9.][df]"), value).try_cast("double")
    )


def to_integer(text: Column) -> Column:
    """Parse Unicode digits as a 64-bit integer, ignoring surrounding whitespace. Returns null for invalid input."""
    return normalize_digits(
        F.regexp_substr(strip(text), F.lit(r"(?U)\A[+-]?\d+\z"))
    ).try_cast("bigint")


def from_text(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, or null on failure.

    `8.0` is accepted as an integer because other tools write integer columns containing nulls that way.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        return to_number(text).cast(data_type)
    if isinstance(data_type, IntegralType):
        text = F.when(
            text.endswith(".0"), F.regexp_replace(text, r"\A([+-]?[0-9]++)\.0\z", "$1")
        ).otherwise(text)
    return text.try_cast(data_type)


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value for reports (`true`, `8`, `4.0`), returning null for null and NaN."""
    if not isinstance(data_type, (DoubleType, FloatType)):
        return value.cast("string")
    magnitude = F.abs(value)
    # Spark uses scientific notation for these magnitudes, whereas spreadsheets and Python use fixed-point notation.
    use_fixed_point = ((magnitude >= 1e7) & (magnitude < 1e16)) | (
        (magnitude >= 1e-4) & (magnitude < 1e-3)
    )
    fixed_point = F.regexp_replace(
        value.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return F.when(use_fixed_point, fixed_point).otherwise(
        nan_to_null(value).cast("string")
    )


def infer_type_rank(text: Column) -> Column:
    """Return the `INFERRED_TYPES` index of the narrowest type that fits the text. The max gives the column's type."""
    return (
        F.when(text.isNull(), 0)
        .when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), 1)
        .when(text.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?\z"), 2)
        .otherwise(3)
    )


def type_name(rank: Column) -> Column:
    """Return the type name for a rank produced by `infer_type_rank`."""
    return F.get(F.lit(list(INFERRED_TYPES)), rank)


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """Compute a ratio, or a percentage with `scale=100`. Returns null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * scale


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    """Clamp the number to the range [`min_value`, `max_value`]."""
    return F.least(F.greatest(number, F.lit(min_value)), F.lit(max_value))


def quantize(number: Column, bits: int) -> Column:
    """Round to the nearest multiple of 2^-bits. These values sum exactly, so totals do not depend on task order."""
    return F.rint(number * 2.0**bits) / 2.0**bits


def positive_or_null(number: Column) -> Column:
    """Return the number if it is positive, otherwise null. A price of 0 means the price is unknown."""
    return F.when(number > 0, number)


def random_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Generate a uniform pseudorandom 64-bit key by hashing the seed, salt and key columns.

    Unlike `rand(seed)`, the result is independent of partitioning, so it is deterministic across task retries.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def descending_key(int_col: Column | str) -> Column:
    """Return a sort key that reverses integer order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(int_col)


def condition_labels(**conditions: Column) -> Column:
    """Build an array with one element per condition: its keyword name if true, otherwise null."""
    return F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
