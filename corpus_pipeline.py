"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the output of the previous one. All but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelforge.llm import decontamination, mixing, near_duplicates, quality, secret_scan
from reelforge.llm.corpus import read_table
from reelforge.llm.jobs import SOURCE_WEIGHTS
from reelforge.runtime import work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Folders


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: Folders
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Folders
) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate cluster. Texts without words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: Folders) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table. Null and empty texts never match and are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: Folders) -> DataFrame:
    """Redact credentials and update ``n_chars``, without dropping any rows.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    return secret_scan.redact_secrets(docs, secret_scan.learn_secret_formats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Folders) -> DataFrame:
    """Return one row per document and ``epoch`` it is sampled in, with the ``n_words`` of that copy.

    Null and empty texts have no words and are dropped. Duplicate rows all count, and are kept or dropped together.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix. Empty input gives an empty result.

    Each stage is written to a new table ``NAME.parquet`` in ``output_dir`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back by the next, so losing an executor only recomputes part of one stage.
    """
    base_dir = output_dir or work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.join_path(base_dir, f"{name}.parquet")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
