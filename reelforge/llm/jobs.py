"""Jobs that run the operators on a directory of corpus tables and return row-level reports."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm import (
    capture_index,
    conversation_repair,
    decontamination,
    licences,
    mixing,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from reelforge.llm.corpus import read_table
from reelforge.plans.definitions import sql_definitions
from reelforge.runtime import local_table, work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def mix_sources(spark: SparkSession, data_dir: Folders, seed: int = 0) -> DataFrame:
    """Allocate a word budget equal to the corpus size across documents, using at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.allocate_word_budget(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), seed=seed
    )


def filter_urls(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Flag whether each page is allowed, matching rules on its URL and falling back to its aliases.

    Aliases come from the pages themselves and from an optional ``redirects`` table (url, target).
    """
    pages = read_table(spark, data_dir, "pages")
    rules = local_table(spark, URL_RULES, url_filter.RULES_SCHEMA)
    has_redirects = Dataset(spark, data_dir).find("redirects", (".parquet",))
    return url_filter.apply_url_rules(
        pages,
        rules,
        read_table(spark, data_dir, "redirects") if has_redirects else None,
    )


def scan_personal_data(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report the spans in each document that contain personal data (PII) or terms that reveal it."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = personal_data.find_personal_data(
        docs, personal_data.find_revealing_terms(docs)
    )
    return _build_span_report(spans_df, personal_data.ENTITY_KINDS)


def scan_secrets(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report the spans in each document that contain credentials."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = secret_scan.find_secrets(docs, secret_scan.learn_secret_formats(docs))
    return _build_span_report(spans_df, secret_scan.PATTERN_KINDS)


def scan_contamination(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report benchmark contamination per document: matched word and item counts, and passage offsets."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    passages = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage["start"], passage["end"])
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(passages, ",").alias("passages"),
    )


def score_toxicity(
    spark: SparkSession, data_dir: Folders, cut_off: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability. A 25% split, chosen by ID hash, is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.train_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    predicted = (F.col("score") >= cut_off).cast("int")
    scored_df = toxicity.with_toxicity(docs, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archive_pages(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and index each capture in its URL's history."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        output_dir or work_folder(spark, "archives"),
    )
    history_df = capture_index.with_capture_history(
        capture_index.index_captures(warc.read_archives(archives))
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return history_df.select(
        *record_columns, "url_key", "position", "capture_no", "n_captures"
    )


def scan_licences(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs = read_table(spark, data_dir, "documents")
    licences_df = licences.find_licences(docs, licences.train_licence_model(docs))
    formatted_columns = {
        name: F.array_join(name, ",") for name in ("licences", "mentioned")
    }
    return licences_df.withColumns(
        {"probability": F.round("probability", 4)} | formatted_columns
    )


def check_quality(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report word, symbol and repetition counts, and the failed quality rules, for each document."""
    base_measures = F.lit([rule.measure for rule in quality.BASE_RULES])
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_measures).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def group_by_simhash(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its group, using a maximum Hamming distance of two."""
    groups = simhash.group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def drop_by_simhash(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each SimHash group."""
    return simhash.drop_by_simhash(read_table(spark, data_dir, "documents"))


def find_periodic_runs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report the number of periodic runs and the most repetitive run in each document."""
    return build_periodic_run_report(
        periodic_runs.find_runs(read_table(spark, data_dir, "documents"))
    )


def collapse_periodic_runs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return all documents with each periodic run collapsed to a single period."""
    return periodic_runs.collapse_runs(read_table(spark, data_dir, "documents"))


def repair_conversations(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Repair role ordering, write the result to ``conversations.parquet``, and report the edits per conversation."""
    repairs = conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    path = files.join_path(
        output_dir or work_folder(spark, "conversations"), "conversations.parquet"
    )
    files.write_parquet(conversation_repair.get_repaired_turns(repairs), path)
    return conversation_repair.build_repair_report(repairs)


def build_periodic_run_report(found: DataFrame) -> DataFrame:
    """Summarise ``find_runs`` output: run count, most repetitive run, and digests for comparing results."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return found.withColumn("top", periodic_runs.most_repetitive_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def get_reference_queries() -> dict[str, str]:
    """Return DuckDB reference queries keyed by job name, for the jobs that can be expressed in SQL."""
    return sql_definitions(Path(__file__).parent / "sql")


def _build_span_report(found: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Report fixed-pattern span counts, a digest of those spans for comparing job runs, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return found.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
