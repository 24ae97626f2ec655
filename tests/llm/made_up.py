"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "one",
    "One",
    "two joined words",
    "ünï 😀 çödé\x00 nul",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row token size spans host digest block score start queue page window".split()
)

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "aa": ["ka", "to", "mi"],
    "bb": ["ko", "ti", "ma"],
    "cc": ["жа", "ñu", "語"],
}

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Return random words with a Zipf-like frequency distribution, as in natural text."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(num_words)]


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"x{rng.randrange(10**9)}"
    return edited


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame in up to three partitions, with extra columns to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows, optionally followed by `lang` and `source`."""
    string_type = pa.string()
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=string_type,
        lang=string_type,
        source=string_type,
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to the texts and add edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, texts[2]),
        (None, None),
    ]
