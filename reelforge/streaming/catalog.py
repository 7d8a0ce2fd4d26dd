"""Streaming enrichment of catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.catalog.enrichment import enrich
from reelforge.plans.enrichment import open_enrichment
from reelforge.sources.dataset import Dataset, Folders
from reelforge.streaming.arrivals import Arrivals


def stream_enrichment(
    spark: SparkSession, data_dir: Folders, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Enrich arriving catalog entries, appending each movie to ``enriched_movies.parquet`` at most once.

    The table starts with the dataset's enriched movies. It is returned with the others marked ``is_new``.
    """
    dataset = Dataset(spark, data_dir)
    table, provider_responses = open_enrichment(dataset, output_dir)
    initial_df = dataset.optional("enriched_movies")

    def enrich_batch(movies_df: DataFrame, _: int) -> None:
        table.append(enrich(table.missing(movies_df), provider_responses))

    arrivals.run(arrivals.read(spark, "movies"), enrich_batch, table.path)
    if initial_df is None:
        return table.read().withColumn("is_new", F.lit(True))
    initial_ids_df = initial_df.select("movie_id", F.lit(False).alias("is_new"))
    return (
        table.read().join(initial_ids_df, "movie_id", "left").fillna({"is_new": True})
    )
