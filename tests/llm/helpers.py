"""Test corpus helpers. All texts, pages and conversations in this directory are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "label score count key node root shard block part line words start fields content metadata "
    "fingerprint component_id n_words section payload digest original place rank"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an be ci do el fu ga hi jo ka lu mé no pa qui ro sü ta ve wo".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choices(["", ",", "."], [20, 1, 2])[0] for word in words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, adding columns with conflicting names."""
    return with_conflicting_columns(create_df(spark, list(rows), DOCS_SCHEMA))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_table(output_dir, name: str, df) -> None:
    pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
