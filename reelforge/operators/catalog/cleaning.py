"""Clean and join the base and enriched movie catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions.lists import join_items, piece_count, token_set, tokens
from reelforge.functions.numbers import or_default
from reelforge.functions.text import clean_title, empty_as_null, title_year
from reelforge.operators.core.quantiles import fill_with_medians
from reelforge.operators.ratings.statistics import with_rating_stats

# Defaults for a missing runtime or release year.
DEFAULT_RUNTIME = 95.0
DEFAULT_YEAR = 2000
# Runtime used for all movies when no enrichment table is provided.
UNENRICHED_RUNTIME = 90.0


def parse_titles(movies: DataFrame) -> DataFrame:
    """Parse each movie's year, clean title and genre list. ``filled_year`` imputes missing years with the median."""
    parsed = movies.select(
        "movie_id",
        title_year("title").alias("release_year"),
        clean_title("title").alias("clean_title"),
        title_year("title").alias("filled_year"),
        join_items(tokens("genres")).alias("genre_list"),
    )
    return fill_with_medians(parsed, ["filled_year"])


def clean_enriched(enriched: DataFrame) -> DataFrame:
    """Clean the runtime, cast and genres of both sources: fill nulls, trim whitespace and drop empty tokens."""
    return enriched.select(
        "movie_id",
        or_default("runtime", DEFAULT_RUNTIME).alias("runtime"),
        join_items(tokens("cast_names")).alias("cast_list"),
        F.size(tokens("cast_names")).alias("cast_size"),
        piece_count("cast_names").alias("raw_cast_size"),
        join_items(token_set("genres", "provider_genres")).alias("all_genres"),
    )


def with_enrichment(
    movies: DataFrame, enriched: DataFrame | None, how: str = "left"
) -> DataFrame:
    """Add ``runtime``, ``cast_size`` (raw token count), ``provider_genres`` and ``is_enriched`` to the catalog."""
    if enriched is None:
        return movies.select(
            "*",
            F.lit(UNENRICHED_RUNTIME).alias("runtime"),
            F.lit(0).alias("cast_size"),
            F.lit(None).cast("string").alias("provider_genres"),
            F.lit(False).alias("is_enriched"),
        )
    details = enriched.select(
        "movie_id",
        "runtime",
        piece_count("cast_names").alias("cast_size"),
        "provider_genres",
        F.lit(True).alias("is_enriched"),
    )
    return movies.join(details, "movie_id", how).fillna(
        {"cast_size": 0, "is_enriched": False}
    )


def repair_enriched(enriched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Recompute the enriched catalog's year, mean rating and rating count, and convert empty strings to null."""
    base = enriched.select(
        "movie_id", "title", "genres", "runtime", "cast_names", "provider_genres"
    )
    string_cols = {
        name: empty_as_null(name) for name, dtype in base.dtypes if dtype == "string"
    }
    return with_rating_stats(
        base.withColumns(string_cols | {"release_year": title_year("title")}), ratings
    )
