"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs broken quoting, but ingestion needs to detect and quarantine those lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that suppliers use to represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Matches one quoted or unquoted field and its trailing comma. \G stops matching at the first malformed field.
FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

# Matches zero or more complete fields followed by an unterminated quoted field.
UNTERMINATED_RECORD_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|[^",]*+),)*+"(?:[^"]++|"")*+\z'
)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, meaning the record continues on the next line."""
    return line.rlike(UNTERMINATED_RECORD_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with broken quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted, untrimmed field value, or null for any of the `NULL_TOKENS`, quoted or not."""
    return F.when(
        ~field.isin(*NULL_TOKENS, *[f'"{token}"' for token in NULL_TOKENS]),
        unquote(field),
    )


def parse_header(header: Column) -> Column:
    """Parse a header line into column names, falling back to a plain comma split if its quoting is broken."""
    fields = split_fields(header)
    return F.when(
        F.array_join(fields, ",") == header, F.transform(fields, unquote)
    ).otherwise(F.split(header, ","))


def get_malformed_reason(line: Column, fields: Column, header_width: Column) -> Column:
    """Return the reason a line is malformed, or null if it is valid. Fewer fields than the header is valid."""
    return (
        F.when(header_width.isNull(), "no_header")
        .when(F.array_join(fields, ",") != line, "broken_quoting")
        .when(F.array_size(fields) > header_width, "too_many_fields")
    )
