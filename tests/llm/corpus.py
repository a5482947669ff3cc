"""Test data and helpers for the corpus operator tests. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.sources.inline import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "digest",
    "score",
    "spans",
    "words",
    "label",
    "size",
    "key",
    "host",
    "whole",
    "_salt",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, non-Latin and very long text.

    Also includes null, duplicate and extreme IDs, and a fully duplicated row.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "Ünï\u00a0cödé 語 😀 İ\x00x"),
        (9006, generate_text(9006, 60_000)),
        (None, generate_text(9007, 50)),
        (None, None),
        (9008, generate_text(9008, 45)),
        (9008, generate_text(9008, 45)),
        (9009, generate_text(9009, 45)),
        (9009, generate_text(9010, 45)),
        (-(2**63), generate_text(9011, 40)),
        (2**63 - 1, generate_text(9011, 40)),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that every operator must tolerate: conflicting names and a non-orderable map column."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"dotted.name": F.create_map(F.lit(1), F.lit(2))}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(
            tuple,
            (
                rows.select(*columns or "*").collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
