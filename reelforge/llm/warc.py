"""Write pages to WARC archives with payload deduplication, and read the archives back.

Tasks stream files through ``pyarrow.fs``, so the directory must be accessible through it from every
executor: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelforge.errors import JobError
from reelforge.llm.corpus import or_empty
from reelforge.llm.warc_records import RESPONSE, decode_records, encode_record
from reelforge.operators.core.joins import (
    lookup_join,
    apply_bloom_filter,
    sparse_left_join,
)
from reelforge.runtime import materialize
from reelforge.sources import files

MANIFEST = "manifest.parquet"
CAPTURES_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, record_id string, refers_to long, "
    "refers_to_record string, payload_digest string, payload_bytes long, file string, offset long, length long"
)
_RECORDS_PER_BATCH = 256
# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write a record per row of ``pages`` to a new ``folder``, and return its manifest: ``file`` and ``n_records``.

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the highest ``page_id`` becomes the response record and the rest become revisit
    records. Rows tied for the highest ID are all responses, and null IDs sort lowest. The record date comes
    from the ``fetched_at`` timestamp column, defaulting to the Unix epoch. A null or empty URL is read back
    as null, and characters that are invalid in a header are percent-encoded.

    Each task attempt writes its own files, and only successful tasks are committed to the manifest, so
    orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    if files.exists(spark, files.join_path(folder, MANIFEST)):
        raise JobError(f"{folder} holds archives already; they need a new folder.")
    folder = files.qualify_path(spark, folder)
    has_timestamp = dict(pages.dtypes).get("fetched_at", "").startswith("timestamp")
    epoch = F.timestamp_seconds(F.lit(0))
    fetched_at = (
        F.coalesce(F.col("fetched_at").cast("timestamp"), epoch)
        if has_timestamp
        else epoch
    )
    fetched_at_utc = F.convert_timezone(
        None, F.lit("UTC"), fetched_at.cast("timestamp_ntz")
    ).cast("string")
    warc_date = F.concat(F.translate(fetched_at_utc, " ", "T"), F.lit("Z"))
    capture = F.struct("page_id", warc_date.alias("date"), "url")
    payload = or_empty("html").cast("binary")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    refers_to = F.when(
        ~F.col("capture.page_id").eqNullSafe(F.col("original.page_id")),
        F.col("original"),
    )
    records = sparse_left_join(captures, originals, "content").select(
        "capture", "payload", refers_to.alias("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        chunk_size = _RECORDS_PER_BATCH
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )
        encoded_records = (
            encode_record(**row, level=level)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(encoded_records):
            uri = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}-{file_index:03d}.warc.gz"
            n_records = _write_file(
                uri, itertools.chain([first_record], encoded_records), file_bytes
            )
            yield pa.record_batch({"file": [uri], "n_records": [n_records]})

    records.mapInArrow(write_partition, "file string, n_records long").write.parquet(
        files.join_path(folder, MANIFEST)
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``file`` path from the manifest, or glob ``*.warc.gz`` if there is no manifest."""
    if files.exists(spark, files.join_path(folder, MANIFEST)):
        return spark.read.parquet(files.join_path(folder, MANIFEST))
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return listing.select(F.col("path").alias("file"))


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Read responses and revisits as ``CAPTURES_SCHEMA`` rows, adding the response ``payload`` if ``payloads`` is set.

    Size and digest are computed from the bytes read for responses. For revisits they come from the headers and
    describe the full payload. Other record types are skipped. A corrupt archive fails the job with an error
    naming the file.
    """
    schema = StructType.fromDDL(CAPTURES_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            file_system, path = _resolve_filesystem(uri)
            with file_system.open_input_stream(path, compression=None) as stream:
                records = (record | {"file": uri} for record in decode_records(stream))
                try:
                    while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{uri} is damaged: {error}") from error

    return (
        archives.select("file")
        .repartitionByRange(max(archives.count(), 1), "file")
        .mapInArrow(read_files, schema)
    )


def restore_pages(archives: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``fetched_at`` and ``html`` per capture. Revisits use their response's HTML."""
    captures = read_archives(archives, payloads=True)
    responses = captures.where(F.col("record_type") == RESPONSE)
    revisits = materialize(
        captures.where(F.col("record_type") != RESPONSE).drop("payload")
    )
    payloads_df = responses.select(
        F.col("record_id").alias("refers_to_record"), F.col("payload").cast("string")
    )
    payloads_df = apply_bloom_filter(
        payloads_df, revisits, "refers_to_record"
    ).dropDuplicates(["refers_to_record"])
    columns = [
        "page_id",
        "url",
        "captured_at AS fetched_at",
        "make_valid_utf8(string(payload)) AS html",
    ]
    resolved_revisits = lookup_join(revisits, payloads_df, "refers_to_record", "left")
    return responses.selectExpr(*columns).union(resolved_revisits.selectExpr(*columns))


def _resolve_filesystem(name: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file path, which is not percent-encoded, to an Arrow filesystem and path."""
    if name.startswith(("file:", "/")):
        return LocalFileSystem(), name.removeprefix("file:")
    scheme, _, location = name.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _write_file(name: str, records: Iterator[bytes], file_bytes: int) -> int:
    """Write until ``records`` is exhausted or the file size reaches ``file_bytes``, and return the record count."""
    file_system, path = _resolve_filesystem(name)
    file_system.create_dir(path.rpartition("/")[0])
    count = 0
    with file_system.open_output_stream(path, compression=None) as stream:
        for record in records:
            stream.write(record)
            count += 1
            if stream.tell() >= file_bytes:
                break
    return count
