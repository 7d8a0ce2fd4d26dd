"""Corpus table reader and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.core.joins import sparse_left_join
from reelforge.runtime import materialize_and_measure, repartition_across_cluster
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TEXT_TABLE_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}
_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read a corpus Parquet table, such as ``documents``, ``pages`` or ``conversations``.

    Text is much more expensive to process than to read, so a text table too small to give every core an
    input split is repartitioned by id. Larger tables are returned without a shuffle.
    """
    path = Dataset(spark, data_dir).path(name, (".parquet",))
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if (
        name in _TEXT_TABLE_ID_COLUMNS
        and len(df.inputFiles()) < cores
        and files.byte_count(spark, path) < cores * _BYTES_PER_CORE
    ):
        return repartition_across_cluster(df, _TEXT_TABLE_ID_COLUMNS[name])
    return df


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def pack_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add ``columns`` alongside it, avoiding column name collisions."""
    return docs.select(
        F.struct("*").alias("doc"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_documents(
    packed_docs: DataFrame, text: Column, **columns: Column
) -> DataFrame:
    """Reverse ``pack_documents``, replacing the text and adding ``columns``. Updates ``n_chars`` if present."""
    updates = {"text": text} | columns
    doc_schema = packed_docs.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length(text).cast(doc_schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            text.eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")
        ).otherwise(length)
    doc = F.col("doc")
    for name, value in updates.items():
        doc = doc.withField(name, value)
    return packed_docs.select(doc.alias("doc")).select("doc.*")


def row_key() -> Column:
    """Build a composite key ``row`` that identifies a document even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("row")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, deduplicated by ``row_key`` and otherwise unchanged.

    ``keep_flags`` has one row per document. Very little of the retained, non-duplicate text is shuffled.
    """
    keep_flags = (
        keep_flags.groupBy("row", "kept").count().filter("count > 1 OR NOT kept")
    )
    keep_flags, (n_duplicate_keys,) = materialize_and_measure(
        keep_flags.drop("count"), F.count_if("kept")
    )
    flagged_docs = sparse_left_join(
        pack_documents(docs, row=row_key()), keep_flags, "row"
    )
    retained_docs = flagged_docs.filter("kept IS NULL")
    if n_duplicate_keys:
        retained_docs = retained_docs.unionByName(
            flagged_docs.filter("kept").dropDuplicates(["row"])
        )
    return retained_docs.select("doc.*")


def hash_sample(df: DataFrame, size: int, *key: str) -> DataFrame:
    """Sample at most ``size`` rows for model fitting, deterministically across runs and partitionings.

    A hash filter first reduces the input to about twice that size, so the final limit never sorts the full table.
    """
    hash_fraction = F.xxhash64(*key) / 2.0**64 + 0.5
    return (
        df.filter(hash_fraction <= (2 * size + 100) / max(df.count(), 1))
        .orderBy(hash_fraction, *key)
        .limit(size)
    )
