"""Small synthetic text corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Null, empty, blank, short, non-ASCII and duplicate rows; null ids and sources; a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c\n", None),
    (4, "One", None),
    (5, "ÉTÉ été\u00a0Été \U0001f600 İı\u2003x\n\n  tail <#> \n", "b"),
    (6, "the same row twice over", "b"),
    (6, "the same row twice over", "b"),
    (7, "one id with a first text", "a"),
    (7, "and then a second one", "b"),
    (None, "a row without an id", "a"),
    (None, None, None),
    (-(2**63), "the least id", "a"),
    (2**63 - 1, "the greatest id", "a"),
]


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    lang = F.lit(None).cast("string").alias("lang")
    return df.select("doc_id", "text", lang, "source", n_chars)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "_input_0", "a.b c")}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_text(seed: int, n_words: int, words_per_line: int = 10) -> str:
    """Generate lines of random words that are almost all unique."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )
