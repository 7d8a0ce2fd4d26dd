"""Jobs that ingest raw CSV files into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.catalog import deliveries
from reelforge.runtime import materialize, run_concurrently, work_folder
from reelforge.sources import files
from reelforge.sources.dataset import Dataset, Folders


def ingest_catalog_csv(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the raw ``movie_lines`` input into a typed catalog, quarantining malformed lines.

    Writes ``movies.parquet`` and ``rejected_movies.parquet``, and returns each line's validation result.
    """
    parsed = deliveries.parse_catalog_lines(
        Dataset(spark, data_dir).delivery("movie_lines")
    )
    return _write_ingest_outputs(
        parsed, deliveries.CATALOG_FIELDS, output_dir, "movies"
    )


def ingest_ratings_csv(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the raw ``rating_lines`` input into a typed, validated ratings table, quarantining invalid lines.

    Writes ``ratings.parquet`` and ``rejected_ratings.parquet``, and returns each line's validation result.
    ``Dataset(spark, output_dir).table("ratings", columns)`` reads back just the columns needed.
    """
    parsed = deliveries.parse_rating_lines(
        Dataset(spark, data_dir).delivery("rating_lines")
    )
    return _write_ingest_outputs(
        parsed, deliveries.RATING_FIELDS, output_dir, "ratings"
    )


def _write_ingest_outputs(
    parsed: DataFrame, fields: list[str], output_dir: str | None, table_name: str
) -> DataFrame:
    spark = parsed.sparkSession
    folder = output_dir or work_folder(spark, "ingest")
    # Parsing is expensive, so materialize once for both outputs. Keep the raw text only for rejected lines.
    parsed = materialize(
        parsed.withColumn("line_text", F.when(~F.col("accepted"), F.col("line_text")))
    )
    outputs = {
        f"{table_name}.parquet": parsed.filter("accepted").select(*fields),
        f"rejected_{table_name}.parquet": parsed.filter("NOT accepted").select(
            "file_name", "line_no", "line_text"
        ),
    }
    write_tasks = [
        partial(files.write_parquet, df, files.join_path(folder, name))
        for name, df in outputs.items()
    ]
    run_concurrently(spark, *write_tasks)
    return parsed.select("line_id", "accepted", *fields)
