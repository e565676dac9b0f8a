"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "ka": ("ka", "ki", "ru", "mo", "ta", "shi", "no"),
    "el": ("el", "lo", "ar", "qué", "ción", "es", "da"),
    "zh": ("zh", "ov", "sk", "ij", "pr", "ny", "ta"),
}


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    """Generate one line of sentences in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def lines(seed: int, n_lines: int) -> list[str]:
    return [generate_text(seed * 10_000 + line_no, 8) for line_no in range(n_lines)]


# Null, empty and very long texts, special characters, null ids, and duplicate ids with the same or different text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (
        904,
        "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u00a0x\u2028y 日本語。😀 \x00 it's 12 <|endoftext|>",
    ),
    (905, "\n".join(lines(905, 9_000))),
    (906, "x" * 70_000),
    (None, generate_text(1, 60)),
    (None, generate_text(2, 60)),
    (907, generate_text(3, 60)),
    (907, generate_text(3, 60)),
    (908, generate_text(4, 60)),
    (908, generate_text(5, 60)),
]

# Names of the operators' internal and output columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "doc_key",
        "_salt",
        "sealed",
        "lines",
        "words",
        "span",
        "chunk",
        "digest",
        "first",
        "recipe",
        "n",
        "i",
    ),
    *(
        "fingerprint",
        "component",
        "Score",
        "lang_pred",
        "found",
        "leaf",
        "identity",
        "epoch",
        "n_tokens",
        "draw",
    ),
    *(
        "kept",
        "n_words",
        "quality",
        "label",
        "statistics",
        "host",
        "path",
        "number",
        "page",
        "payload",
        "count",
    ),
    *("removed_lines", "length", "offset", "a.b", "back`tick"),
)


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with two partitions and an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_small_df(spark, rows, schema).repartition(2).select("*", *extra_columns)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
