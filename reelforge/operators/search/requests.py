"""Batch search over a table of requests.

Each search runs once per distinct query and is then joined back to the requests, so a frequently
requested title costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.functions.lists import join_items
from reelforge.functions.text import (
    clean_title,
    search_key,
    title_year,
    trim_whitespace,
)
from reelforge.operators.catalog.cleaning import DEFAULT_YEAR
from reelforge.operators.catalog.provider import (
    flatten_details,
    typed_query_hits,
    with_details,
)
from reelforge.operators.core.joins import adaptive_join, lookup_join
from reelforge.operators.core.ranking import Order, top_per_group
from reelforge.operators.search.fuzzy import FuzzyIndex, clean_titles, closest_movies
from reelforge.operators.search.patterns import find_pattern_matches
from reelforge.operators.search.substring import (
    IndexedTexts,
    Texts,
    find_substring_matches,
    distinct_titles,
    find_top_k_matches,
    build_searchable_texts,
    summarise_matches,
)
from reelforge.runtime import materialize, run_concurrently
from reelforge.sources.indexes import Index, Table, prune_to_keys, nested_index

LOCAL, PROVIDER = "local", "provider"
# Skip fuzzy matching for queries with at least this many substring matches.
SUFFICIENT_MATCH_COUNT = 3
# The same movie's release year can differ by this much between sources.
YEAR_TOLERANCE = 1
# Maximum number of provider hits considered per lookup.
LOOKUP_HITS = 10
# Result limits: movies per actor request, and candidates per source for a title request.
ACTOR_MOVIES, CANDIDATES = 5, 5


def title_requests(requests: DataFrame) -> DataFrame:
    """Return the non-blank movie requests (the default type) with their ``query_key``."""
    return with_query_key(
        requests.filter(F.coalesce("query_type", F.lit("movie")) == "movie")
    )


def actor_requests(requests: DataFrame) -> DataFrame:
    """Return the non-blank actor requests with their ``query_key``."""
    return with_query_key(requests.filter(F.col("query_type") == "actor"))


def with_query_key(requests: DataFrame) -> DataFrame:
    """Add ``query_key`` and drop blank requests."""
    return requests.withColumn("query_key", search_key("query_text")).filter(
        F.col("query_key") != ""
    )


def distinct_queries(requests: DataFrame) -> DataFrame:
    """Return the requests' distinct ``query_key`` values."""
    return requests.select("query_key").distinct()


def _top_k_substring_matches(
    queries: DataFrame, movies: DataFrame, column: str, order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` movies per query whose ``column`` contains it, ignoring case."""
    return find_top_k_matches(
        queries, build_searchable_texts(movies, F.lower(column), order, k), order, k
    )


def join_query_results(
    requests: DataFrame, results: DataFrame, rank_column: str, *columns: str
) -> DataFrame:
    """Join per-query results back to the requests, renaming ``place`` to ``rank_column``."""
    ranked_results = results.select(
        "query_key", F.col("place").alias(rank_column), *columns
    )
    return adaptive_join(
        requests.select("request_id", "query_key"), ranked_results, "query_key"
    ).drop("query_key")


def _match_summary_columns() -> list[Column]:
    return [
        F.coalesce("match_count", F.lit(0)).alias("match_count"),
        F.coalesce(
            join_items(F.col("first_ids").cast("array<string>")), F.lit("")
        ).alias("first_ids"),
    ]


def count_matches(requests: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each title request, count the titles that contain its query and list their ``k`` lowest ids."""
    matches = find_substring_matches(
        distinct_queries(requests), distinct_titles(movies, F.lower("title"), k)
    )
    results = adaptive_join(
        requests.select("request_id", "query_key"),
        summarise_matches(matches, "query_key", k),
        "query_key",
        "left",
    )
    return results.select("request_id", *_match_summary_columns())


def count_pattern_matches(
    requests: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Count matches like ``count_matches``, treating the query as a regex. An invalid pattern matches nothing."""
    patterns = requests.select(
        "request_id", trim_whitespace("query_text").alias("pattern")
    )
    results = lookup_join(
        patterns,
        find_pattern_matches(patterns.select("pattern").distinct(), movies, k),
        "pattern",
        "left",
    )
    return results.select("request_id", "is_valid", *_match_summary_columns())


def _rating_sort_order() -> Order:
    return [F.desc("avg_rating"), "movie_id"]


def build_searchable_casts(
    rated_enriched: DataFrame, k: int = ACTOR_MOVIES
) -> DataFrame:
    """Build searchable texts from each enriched movie's full lowercased cast string, so that partial names match."""
    movies = rated_enriched.select("movie_id", "title", "cast_names", "avg_rating")
    return build_searchable_texts(
        movies, F.lower("cast_names"), _rating_sort_order(), k
    ).drop("cast_names")


def best_movies_by_actor(
    requests: DataFrame, casts: Texts, k: int = ACTOR_MOVIES
) -> DataFrame:
    """For each actor request, return the ``k`` best-rated movies from ``build_searchable_casts`` that contain the query."""
    top_matches = find_top_k_matches(
        distinct_queries(requests), casts, _rating_sort_order(), k
    )
    return join_query_results(
        requests, top_matches, "rec_rank", "movie_id", "title", "avg_rating"
    )


def most_rated_matches(
    requests: DataFrame, titles: DataFrame, k: int, *columns: str
) -> DataFrame:
    """For each title request, return ``columns`` for the ``k`` most-rated movies whose title contains the query."""
    movies = titles.select(
        *dict.fromkeys(["movie_id", "title", "rating_count", *columns])
    )
    top_matches = _top_k_substring_matches(
        distinct_queries(requests),
        movies,
        "title",
        [F.desc("rating_count"), "movie_id"],
        k,
    )
    return join_query_results(requests, top_matches, "list_rank", *columns)


@dataclass(frozen=True)
class TitleIndex(Index):
    """Catalog index on full and cleaned titles, for searches that return up to ``k`` movies."""

    whole: Texts = nested_index(IndexedTexts)
    clean: DataFrame | FuzzyIndex = nested_index(FuzzyIndex)
    k: int

    @classmethod
    def of(cls, movies: DataFrame, k: int = 1) -> TitleIndex:
        """Create a lazy index that is computed at search time."""
        titles = movies.select("movie_id", "title")
        return cls(
            build_searchable_texts(titles, F.lower("title"), ["movie_id"], k),
            clean_titles(titles, k),
            k,
        )

    @classmethod
    def built(cls, movies: DataFrame, k: int) -> TitleIndex:
        """Build the full index, including its n-grams and segments, so that it can be saved."""
        lazy_index = cls.of(movies, k)
        builders = partial(IndexedTexts.of, lazy_index.whole), partial(
            FuzzyIndex.of, lazy_index.clean
        )
        return cls(*run_concurrently(movies.sparkSession, *builders), k)

    def listing(self, k: int) -> TitleIndex:
        """Return a copy of the index with its result limit lowered to ``k``."""
        if k > self.k:
            raise JobError(
                f"The title index serves lists of up to {self.k} movies, not {k}."
            )
        return replace(self, k=k)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's substring matches, then fuzzy matches if there are fewer than ``SUFFICIENT_MATCH_COUNT``."""
        substring_matches, fuzzy_index = run_concurrently(
            queries.sparkSession,
            lambda: materialize(
                find_top_k_matches(queries, self.whole, ["movie_id"], self.k)
            ),
            partial(FuzzyIndex.of, self.clean),
        )
        completed_queries = substring_matches.filter(
            F.col("place") == min(SUFFICIENT_MATCH_COUNT, self.k)
        )
        fuzzy_matches = closest_movies(
            queries.join(completed_queries.hint("merge"), "query_key", "left_anti"),
            fuzzy_index,
            self.k,
        )
        all_matches = substring_matches.withColumn(
            "matched_by", F.lit("substring")
        ).unionByName(
            fuzzy_matches.drop("score").withColumns(
                {"matched_by": F.lit("fuzzy"), "place": F.col("place") + self.k}
            )
        )
        # A query has at most 2k rows here, so both windows can share one shuffle.
        deduplicated = top_per_group(
            all_matches.repartition("query_key"),
            ["query_key", "movie_id"],
            ["place"],
            1,
        )
        return top_per_group(deduplicated, ["query_key"], ["place"], self.k, "place")


def find_title_candidates(
    requests: DataFrame, title_index: TitleIndex, hits: DataFrame
) -> DataFrame:
    """For each title request, return up to ``title_index.k`` candidates per source: catalog first, then provider."""
    queries = materialize(distinct_queries(requests))
    k = title_index.k
    local_matches = title_index.search(queries).select(
        "query_key",
        "place",
        F.lit(LOCAL).alias("source"),
        F.col("movie_id").alias("candidate_id"),
        "title",
        title_year("title").alias("release_year"),
    )
    provider_matches = queries.join(typed_query_hits(hits, k), "query_key").select(
        "query_key",
        (F.col("place") + k).alias("place"),
        F.lit(PROVIDER).alias("source"),
        F.col("provider_id").alias("candidate_id"),
        "title",
        "release_year",
    )
    results = top_per_group(
        local_matches.unionByName(provider_matches),
        ["query_key"],
        ["place"],
        2 * k,
        "place",
    )
    return join_query_results(
        requests,
        results,
        "list_rank",
        "source",
        "candidate_id",
        "title",
        "release_year",
    )


def resolve_titles(
    requests: DataFrame, title_index: TitleIndex, top_hits: Table | None = None
) -> DataFrame:
    """Resolve each title request to one movie or provider id, and record the method in ``matched_by``.

    The order of precedence is the user's selection, the first substring match, the best fuzzy match,
    and the query's row in ``top_hits``, if given.
    """
    has_selection = F.coalesce("selected_movie_id", "selected_provider_id").isNotNull()
    selections = requests.filter(has_selection).select(
        "request_id",
        F.lit("selected").alias("matched_by"),
        F.col("selected_movie_id").alias("movie_id"),
        F.when(
            F.col("selected_movie_id").isNull(), F.col("selected_provider_id")
        ).alias("provider_id"),
    )
    search_requests = requests.filter(~has_selection).select("request_id", "query_key")
    queries = materialize(distinct_queries(search_requests))
    best_matches = (
        title_index.search(queries)
        .filter(F.col("place") == 1)
        .select("query_key", "matched_by", "movie_id")
    )
    if top_hits is not None:
        provider_hits = prune_to_keys(top_hits, queries).select(
            "query_key", F.lit(PROVIDER).alias("matched_by"), "provider_id"
        )
        candidates = best_matches.unionByName(
            queries.join(provider_hits, "query_key"), allowMissingColumns=True
        )
        best_matches = top_per_group(
            candidates, ["query_key"], [F.asc_nulls_last("movie_id")], 1
        )
    search_results = adaptive_join(
        search_requests, best_matches, "query_key", "left"
    ).fillna({"matched_by": "none"})
    return selections.unionByName(
        search_results.drop("query_key"), allowMissingColumns=True
    )


def _near_year(left_year: Column, right_year: Column) -> Column:
    return F.abs(left_year.cast("long") - right_year) <= YEAR_TOLERANCE


def federated_results(
    requests: DataFrame, rated_enriched: DataFrame, hits: DataFrame, k: int = 5
) -> DataFrame:
    """For each title request, return ``k`` enriched matches, then the non-duplicates among the top ``k`` provider hits."""
    queries = distinct_queries(requests)
    movies = rated_enriched.select("movie_id", "title", "avg_rating", "rating_count")
    local_matches = _top_k_substring_matches(
        queries, movies, "title", ["movie_id"], k
    ).select(
        "query_key",
        "place",
        F.lit(LOCAL).alias("source"),
        "title",
        title_year("title").alias("release_year"),
        F.col("avg_rating").alias("rating"),
        F.col("rating_count").alias("votes"),
        F.lower(clean_title("title")).alias("name"),
    )
    provider_matches = queries.join(typed_query_hits(hits, k), "query_key").select(
        "query_key",
        (F.col("place") + k).alias("place"),
        F.lit(PROVIDER).alias("source"),
        "title",
        "release_year",
        F.col("vote_average").alias("rating"),
        F.col("vote_count").alias("votes"),
        F.lower("title").alias("name"),
    )

    # A dropped hit must not suppress later ones, so each query's rows (at most 2k) are deduplicated sequentially.
    def append_unless_duplicate(acc: Column, row: Column) -> Column:
        is_duplicate = F.exists(
            acc,
            lambda seen: (seen["name"] == row["name"])
            & _near_year(seen["release_year"], row["release_year"]),
        )
        return F.when((row["source"] == PROVIDER) & is_duplicate, acc).otherwise(
            F.array_append(acc, row)
        )

    columns = ["source", "title", "release_year", "rating", "votes"]
    results = (
        local_matches.unionByName(provider_matches)
        .groupBy("query_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "name", *columns))).alias(
                "rows"
            )
        )
        .select(
            "query_key",
            F.posexplode(
                F.aggregate("rows", F.slice("rows", 1, 0), append_unless_duplicate)
            ),
        )
        .select(
            "query_key",
            (F.col("pos") + 1).alias("place"),
            *[f"col.{name}" for name in columns],
        )
    )
    return join_query_results(requests, results, "list_rank", *columns)


def look_up_title_details(
    requests: DataFrame, rated_enriched: DataFrame, hits: DataFrame, details: DataFrame
) -> DataFrame:
    """Return each title request's details from the first provider hit near its year, else an exact enriched title match."""
    queries = distinct_queries(requests)
    provider_hits = queries.join(typed_query_hits(hits, LOOKUP_HITS), "query_key")
    provider_matches = with_details(provider_hits, flatten_details(details)).select(
        "query_key",
        "place",
        F.col("release_year").alias("known_year"),
        F.lit(PROVIDER).alias("source"),
        "title",
        F.coalesce("release_year", F.lit(DEFAULT_YEAR)).alias("release_year"),
        "runtime",
        F.col("provider_genres").alias("genres"),
        "cast_names",
        F.col("vote_average").alias("rating"),
    )
    keyed_movies = rated_enriched.withColumn("query_key", search_key("title"))
    most_rated = top_per_group(
        keyed_movies, ["query_key"], [F.desc("rating_count"), "movie_id"], 1
    )
    local_matches = queries.join(most_rated, "query_key").select(
        "query_key",
        F.lit(LOOKUP_HITS + 1).alias("place"),
        title_year("title").alias("known_year"),
        F.lit(LOCAL).alias("source"),
        "title",
        title_year("title").alias("release_year"),
        "runtime",
        "genres",
        "cast_names",
        F.col("avg_rating").alias("rating"),
    )
    request_keys = requests.select("request_id", "query_key", "query_year")
    candidates = lookup_join(
        request_keys, provider_matches.unionByName(local_matches), "query_key"
    )
    year_matches = candidates.filter(
        F.col("query_year").isNull()
        | _near_year(F.col("known_year"), F.col("query_year"))
    )
    return top_per_group(year_matches, ["request_id"], ["place"], 1).drop(
        "query_key", "query_year", "place", "known_year"
    )
