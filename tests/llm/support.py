"""Helpers for building small test corpora. All text, names, numbers and credentials are fake."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.session import create_local_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = """
    base block bucket component content count doc_key fingerprint key kind length lists offset
    original position rank row rules score sentence_ids size spans start text_hash toxic words
""".split()


def documents(spark, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba den fo gu ka lem mi nor pa ru sen ti va wo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_rows(long_text: str) -> list[tuple]:
    """Return rows covering nulls, blanks, a duplicate row, a duplicate ID and a very long text."""
    duplicate_row = (9004, generate_text(9004, 30))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        duplicate_row,
        duplicate_row,
        (9004, generate_text(9005, 30)),
        (None, generate_text(9006, 30)),
        (None, None),
        (9007, long_text),
    ]


def sorted_rows(rows) -> list:
    return sorted(rows, key=repr)
