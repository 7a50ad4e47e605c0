"""Synthetic test documents and the edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speclake.session import create_local_table

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "document",
    "text_key",
    "group",
    "size",
    "piece",
    "origin",
    "removed",
    "_word",
    "_salt",
    "count",
    "a.b",
)


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate deterministic random text that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with null, empty, blank, very long, duplicate and non-Latin values."""
    duplicate_row = (9006, random_text(9006, 30))
    return [
        (9000, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, random_text(9004, 30_000)),
        (9005, "İstanbul ΣΟΦΟΣ 東京 🙂 a\x00b c d"),
        duplicate_row,
        duplicate_row,
        (9007, random_text(9007, 20)),
        (9007, random_text(9008, 20)),
        (None, random_text(9009, 25)),
        (-(2**63), "12345 !!!"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the columns in `extra_schema`.

    Also adds `CONFLICTING_COLUMNS` and a map column, which Spark cannot hash.
    """
    df = create_local_table(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    conflicting_cols = [
        F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS
    ]
    return df.select(
        "*", *conflicting_cols, F.create_map(F.lit("id"), "doc_id").alias("notes")
    ).coalesce(3)


def assert_input_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row.notes == {"id": row.doc_id} for row in rows)
