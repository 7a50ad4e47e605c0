"""Load date formatting for partition paths, file names and mobile codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone's partition columns and their date formats; `date` is the day of the month.
PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "date": "dd"}


def load_date_parts(timestamp: Column) -> dict[str, Column]:
    """Return the zero-padded year, month and day of a date or timestamp, keyed by partition column."""
    return {
        name: F.date_format(timestamp.cast("date"), pattern)
        for name, pattern in PARTITION_FORMATS.items()
    }


def partition_path(load_date: Column) -> Column:
    """Build the partition path `year=YYYY/month=MM/date=DD`."""
    return F.concat_ws(
        "/",
        *[
            F.concat(F.lit(f"{name}="), part)
            for name, part in load_date_parts(load_date).items()
        ],
    )


def code_stamp(load_date: Column) -> Column:
    """Format the date as `yyMMdd` for use in mobile codes."""
    return F.date_format(load_date, "yyMMdd")


def file_stamp(load_date: Column) -> Column:
    """Format the date as `yyyyMMdd` for use in file names."""
    return F.date_format(load_date, "yyyyMMdd")
