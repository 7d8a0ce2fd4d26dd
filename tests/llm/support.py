"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.runtime import local_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = """
    doc row kept size taken draw score hits spans terms digest node count position payload content _salt _maybe _word
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic prose. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 0:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(3)
        )

    return " ".join(map(generate_word, range(n_words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "É é İ 日本語 😀 a\u00a0b\x00c\x1cd",
    "a" * 200_000,
    "7" * 20_000,
    generate_prose(-1, 20_000),
]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (assigned ids from 0) or ``(id, text[, source])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, "en", (*rest, "web")[0], None if text is None else len(text))
        for doc_id, text, *rest in tuples
    ]
    return local_table(spark, records, DOCUMENTS)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, plus a map column that cannot be hashed or sorted."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in CLASHING_COLUMNS],
        F.expr("map('k', 1)").alias("a.map"),
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def spans_by_id(spans_df: DataFrame) -> dict:
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in spans_df.collect()
    }
