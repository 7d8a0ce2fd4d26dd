"""Explicit schemas for the input tables. Schemas are never inferred from the files."""

MOVIES = "movie_id long, title string, genres string"
ENRICHED_MOVIES = f"{MOVIES}, runtime double, cast_names string, provider_genres string"
REPAIRED_MOVIES = (
    f"{ENRICHED_MOVIES}, release_year int, avg_rating double, rating_count long"
)
RATINGS = "user_id long, movie_id long, rating double, rated_at long"
RATING_CHUNKS = "movie_id long, chunk_mean double, chunk_count long"
PROVIDER_HITS = (
    "search_id long, hit_rank int, query_text string, query_year int, fetched_at timestamp, "
    "provider_id long, title string, release_date string, vote_average double, vote_count long"
)
PROVIDER_DETAILS = (
    "fetch_id long, provider_id long, fetched_at timestamp, payload string"
)
SEARCH_REQUESTS = (
    "request_id long, requested_at timestamp, query_text string, query_type string, query_year int, "
    "selected_movie_id long, selected_provider_id long"
)
LOOSE_SEARCHES = "request_id long, requested_at timestamp, query_text string"
SCORING_REQUESTS = (
    "request_id long, requested_at timestamp, title string, release_year int, runtime int, "
    "genres array<string>, cast_names array<string>, cast_size int, user_rating double"
)
GENRE_RULES = "rule_rank int, antecedents string, consequents string, support double, confidence double, lift double"
DELIVERED_LINES = "line_id long, file_name string, line_no int, line_text string"

TABLES = {
    "movies": MOVIES,
    "enriched_movies": ENRICHED_MOVIES,
    "ratings": RATINGS,
    "holdout_ratings": RATINGS,
    "rating_chunks": RATING_CHUNKS,
    "provider_hits": PROVIDER_HITS,
    "provider_details": PROVIDER_DETAILS,
    "search_requests": SEARCH_REQUESTS,
    "loose_searches": LOOSE_SEARCHES,
    "scoring_requests": SCORING_REQUESTS,
    "genre_rules": GENRE_RULES,
    "movie_lines": DELIVERED_LINES,
    "rating_lines": DELIVERED_LINES,
    "upload_lines": DELIVERED_LINES,
}
