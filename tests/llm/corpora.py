"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "block shard row key draw count _salt high rank last epochs score leaks n_lines n_tokens component".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\n",
    "nul \x00 and no-break separators \x1c 😀 İ ß",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu én ñó".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_TO_LOWER)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns that collide with operator column names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def labelled(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, label int", rows)
