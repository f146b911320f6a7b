"""Small test corpora and reference implementations for verifying results. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "wh", "sh", "ly"],
    "de": ["sch", "ein", "ü", "ß", "keit", "ung", "ch", "tz", "ge"],
    "ru": ["ст", "ов", "ни", "ра", "ко", "ый", "жи"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÄÖ İ ſ K",
    "\x00\x1f\x7f",
    "🙂 é\u0301 中文",
    "no\u00a0break\u2003here",
]

# Names that the operators use for temporary columns.
INTERNAL_COLUMN_NAMES = [
    "id",
    "row",
    "row_key",
    "text_hash",
    "block",
    "node",
    "leaf",
    "name",
    "label",
    "key",
    "_salt",
]


def random_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def add_edge_case_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal names, a column with a dotted name and an unhashable map column."""
    extra_columns = {
        name: F.lit(f"own {name}")
        for name in (*INTERNAL_COLUMN_NAMES, *extra_names, "odd.name")
    }
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))})


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
