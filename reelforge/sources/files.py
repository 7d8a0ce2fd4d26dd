"""Readers and writers for Parquet tables, CSV tables and small JSON documents."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from reelforge.errors import JobError, MissingInputError
from reelforge.functions.csv_fields import is_well_formed, extract_raw_fields
from reelforge.sources.csv_records import read_records

log = logging.getLogger(__name__)

# Standard CSV options, so titles with quotes or surrounding whitespace round-trip unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs in the data, an empty field reads as null and a quoted one as an empty string.
_NULL_MARKER = "\uffff"
# Exceptions that Spark raises for corrupt or inaccessible files.
READ_ERRORS = (PySparkException, Py4JJavaError)
# Sibling directory for previous versions of a table. Spark's readers skip it because of the leading underscore.
REPLACED = "_replaced"


def join_path(base: str, *parts: str) -> str:
    """Join path components onto ``base``, which may be a URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, normalised URI of a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and directory names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, join_path(folder, "*"))
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def byte_count(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files matching or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document, such as a manifest or a report, as one JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def replace_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document to a staging file and rename it to ``path``, so readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, staging_path, document)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    source, target = (
        hadoop.Path(qualify_path(spark, name)) for name in (staging_path, path)
    )
    hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source, target, options)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories that the caller named and created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, paths: list[str]) -> int:
    """Hash the path, size and modification time of every file under ``paths``, without reading file contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_report(spark: SparkSession, output_dir: str, name: str, metrics: Any) -> None:
    """Log a job's summary metrics and write them to ``NAME.json`` in ``output_dir``."""
    log.info("%s: %s", name, json.dumps(metrics))
    write_json(spark, join_path(output_dir, f"{name}.json"), metrics)


def report_rows(summary: DataFrame) -> list[dict]:
    """Collect a fixed-size summary, such as one row per side or cluster, as a list of dicts for a report."""
    return [row.asDict() for row in summary.collect()]


def csv_options(schema: str | StructType) -> dict:
    """Return the CSV reader options for a schema.

    String columns may contain line breaks and need ``multiLine``. Numeric tables, the large ones, stay splittable.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_strings = any(isinstance(field.dataType, StringType) for field in struct)
    return CSV_DIALECT | (
        {"multiLine": True, "nullValue": _NULL_MARKER} if has_strings else {}
    )


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files with a header. Columns are matched to the schema by position, not by header name.

    Files too large for one task are read in splits, even if their fields contain line breaks.
    """
    options = csv_options(schema)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if options.get("multiLine") and byte_count(spark, path) > split_bytes:
        options["multiLine"] = False
        if _has_open_quotes(spark, path):
            schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
            row = F.from_csv("record", schema_ddl, options | {"header": False})
            return nan_as_null(
                read_records(spark, path).select(row.alias("row")).select("row.*")
            )
    return nan_as_null(spark.read.schema(schema).options(**options).csv(path))


def _has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line is not a complete CSV record, using a parallel scan."""
    line = F.col("value")
    return (
        not spark.read.text(path)
        .filter(~is_well_formed(line, extract_raw_fields(line)))
        .isEmpty()
    )


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace ``NaN`` with null in double columns, since DataFrame exports write missing numbers as ``NaN``."""
    return rows.withColumns(
        {
            name: F.nanvl(name, F.lit(None))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )


def replace_table(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write the table at ``path`` with ``write_fn``, moving any existing table to ``REPLACED`` instead of deleting it.

    The old table stays in place until the new one is complete, so the job can read it and a failure leaves it intact.
    """
    if not exists(spark, path):
        write_fn(path)
        return
    parent_dir, _, name = qualify_path(spark, path).rpartition("/")
    backup_path = join_path(
        parent_dir,
        REPLACED,
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{name}",
    )
    staging_path = f"{backup_path}.draft"
    write_fn(staging_path)
    _move(spark, path, backup_path)
    _move(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def _move(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise JobError(f"{path} could not be moved to {target}.")


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back."""
    replace_table(rows.sparkSession, path, rows.write.options(**CSV_DIALECT).csv)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    replace_table(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names found in the files. A declared schema would read a missing column as null."""
    if path.endswith(".csv"):
        return spark.read.options(**CSV_DIALECT).csv(path).columns
    return spark.read.parquet(path).columns


def require_columns(
    actual_columns: list[str], required_columns: list[str], source_name: str
) -> None:
    """Raise ``MissingInputError`` if any required columns are missing, naming them and ``source_name``."""
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingInputError(
            f"{source_name} lacks the required columns: {', '.join(missing)}."
        )
