"""Substring matching between two large tables, as an equi-join on n-grams.

A text that contains a query also contains all of its n-grams. Each query therefore uses one n-gram, its
anchor, as the join key. Texts are split into n-grams, and only those that contain the anchor are verified.
The anchor is the n-gram shared by the fewest other queries, which keeps the join fan-out low, so the cost
grows with the size of the texts rather than with the product of the two tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.core.joins import (
    adaptive_join,
    fits_broadcast,
    lookup_join,
    apply_bloom_filter,
)
from reelforge.operators.core.ranking import Order, top_per_group
from reelforge.runtime import (
    materialize,
    materialize_all,
    materialize_and_measure,
    run_concurrently,
    repartition_across_cluster,
    stored_size,
)
from reelforge.settings import INDEXED_QUERIES, TILE_ROWS
from reelforge.sources.indexes import (
    Index,
    Table,
    read_all_rows,
    prune_to_keys,
    keyed_by,
)

# Widths in bytes. A query uses the largest one that does not exceed its length.
NGRAM_WIDTHS = [1, 2, 4, 8, 16]
# Stride in bytes per width. A saved index stores only the stride-aligned n-grams of these widths.
_STRIDES = {4: 2, 8: 6}
# In a top-k search, the cumulative number of texts scanned grows by this factor with each segment.
_SEGMENT_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class IndexedTexts(Index):
    """Texts with a sparse n-gram index. A small search reads only its anchor n-grams and the texts that contain them.

    A query has one anchor for each possible alignment with the indexed n-grams, so no match is missed.
    """

    texts: Table = keyed_by("movie_id")
    pieces: Table = keyed_by("piece")

    @classmethod
    def of(cls, texts: DataFrame) -> IndexedTexts:
        """Build the n-gram index from the output of ``build_searchable_texts``."""
        texts = materialize(texts)
        ngram_dfs = [
            _extract_ngrams(texts, "text", F.lit(width)).filter(
                _is_stride_aligned(stride)
            )
            for width, stride in _STRIDES.items()
        ]
        return cls(
            texts,
            reduce(DataFrame.union, ngram_dfs).select("movie_id", "start", "piece"),
        )


Texts = DataFrame | IndexedTexts


def build_searchable_texts(
    movies: DataFrame, text: Column, order: Order, k: int
) -> DataFrame:
    """Return the movies that can appear in a top-``k`` search, with the ``text`` to search.

    Movies with the same text match the same queries, so only the top ``k`` per text are kept.
    ``namesake`` is their rank within that group.
    """
    texts = movies.withColumn("text", text).filter(F.col("text") != "")
    return repartition_across_cluster(
        top_per_group(texts, ["text"], order, k, "namesake"), "movie_id"
    )


def find_top_k_matches(
    queries: DataFrame, texts: Texts, order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows from ``build_searchable_texts`` that contain each query, ranked in ``place``."""

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_per_group(
            matches.drop("text", "namesake", "_part"), ["query_key"], order, k, "place"
        )

    spark, (anchors, texts) = queries.sparkSession, _prepare_search(queries, texts)
    n_partitions = (
        0
        if isinstance(texts, IndexedTexts)
        else stored_size(texts).rows // TILE_ROWS.of(spark)
    )
    if n_partitions < _SEGMENT_GROWTH_FACTOR // 2:
        return select_top_k(_match_anchors(anchors, texts))

    # A common query matches a sizeable fraction of all texts. Scanning in sort order lets it stop early at k matches.
    partitioned = materialize(
        texts.repartitionByRange(n_partitions, *order).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    segment_matches, start, end = [], 0, 1
    while True:
        is_last = 2 * end > n_partitions
        segment = partitioned.filter(
            F.col("_part").between(start, n_partitions if is_last else end - 1)
        )
        segment_matches.append(
            materialize(select_top_k(_match_anchors(anchors, segment)))
        )
        accumulated_matches = reduce(DataFrame.unionByName, segment_matches)
        if is_last:
            return select_top_k(accumulated_matches)
        completed_queries = (
            accumulated_matches.groupBy("query_key").count().filter(F.col("count") >= k)
        )
        anchors = materialize(anchors.join(completed_queries, "query_key", "left_anti"))
        start, end = end, end * _SEGMENT_GROWTH_FACTOR


def find_substring_matches(queries: DataFrame, texts: Texts) -> DataFrame:
    """Join each distinct, non-empty ``query_key`` to the rows of ``texts`` whose ``text`` contains it.

    ``movie_id`` must be unique in ``texts``. The result has ``query_key`` and all columns of ``texts``.
    """
    return _match_anchors(*_prepare_search(queries, texts))


def _match_anchors(anchors: DataFrame, texts: Texts) -> DataFrame:
    if not isinstance(texts, IndexedTexts):
        return _verify_candidates(_scan_for_anchors(texts, anchors), texts)
    postings = lookup_join(prune_to_keys(texts.pieces, anchors), anchors, "piece")
    postings = materialize(
        postings.filter(_is_stride_aligned(_widest_ngram_spec(_STRIDES)["stride"]))
    )
    candidate_texts = prune_to_keys(texts.texts, postings)
    return _verify_candidates(
        lookup_join(postings, candidate_texts, "movie_id"), candidate_texts
    )


def _prepare_search(queries: DataFrame, texts: Texts) -> tuple[DataFrame, Texts]:
    """Return the query anchors and either the index to look them up in or the materialized texts to scan."""
    if isinstance(texts, IndexedTexts):
        is_indexable = _widest_ngram_spec(_STRIDES).isNotNull()
        queries, (n_indexable,) = materialize_and_measure(
            queries.select("query_key"), F.count_if(is_indexable)
        )
        # Skip the index for many queries or a very short one, as they would read nearly all the texts anyway.
        if (
            stored_size(queries).rows
            == n_indexable
            <= INDEXED_QUERIES.of(queries.sparkSession)
        ):
            return _select_anchors(queries, _STRIDES), texts
        texts = read_all_rows(texts.texts)
    return tuple(
        run_concurrently(
            texts.sparkSession,
            partial(_select_anchors, queries),
            partial(materialize, texts),
        )
    )


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep only candidates at the query's first occurrence, which deduplicates pairs without another shuffle."""
    bytes_before_query = F.expr("octet_length(substring_index(text, query_key, 1))")
    is_first_occurrence = bytes_before_query == F.col("start") - F.col("anchor_start")
    return candidates.filter(is_first_occurrence).select("query_key", *texts.columns)


def _scan_for_anchors(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join materialized texts to the anchors they contain, dropping most non-anchor n-grams before any shuffle."""

    def join_anchors(anchor_subset: DataFrame, widths: list[int]) -> DataFrame:
        if fits_broadcast(anchor_subset):
            return _extract_ngrams(texts, "text", F.explode(F.lit(widths))).join(
                F.broadcast(anchor_subset), "piece"
            )
        # Shuffle only ids, to avoid copying a text once for each of its n-grams.
        anchor_subset = materialize(_widen_anchors(anchor_subset))
        ngrams = _extract_widened_ngrams(texts, anchor_subset, widths)
        return lookup_join(
            lookup_join(ngrams, anchor_subset, "piece", costly=True).drop("lead"),
            texts,
            "movie_id",
            costly=True,
        )

    if fits_broadcast(anchors):
        return join_anchors(anchors, NGRAM_WIDTHS)
    # Short queries' anchors occur in most texts, but there are few of them, so they may still be broadcast separately.
    short_widths = NGRAM_WIDTHS[:-2]
    long_widths = NGRAM_WIDTHS[-2:]
    is_short = F.octet_length("query_key") < long_widths[0]
    short_anchors, long_anchors = materialize_all(
        anchors.filter(is_short), anchors.filter(~is_short)
    )
    return join_anchors(short_anchors, short_widths).unionByName(
        join_anchors(long_anchors, long_widths)
    )


def _widen_anchors(anchors: DataFrame) -> DataFrame:
    """Use the full query as the anchor if it is shorter than the widest n-gram, so that only true matches join.

    A shorter n-gram occurs in a sizeable fraction of all texts. The query's prefix n-gram is kept as ``lead``.
    """
    query_bytes = F.col("query_key").cast("binary")
    width = _widest_ngram_spec(dict.fromkeys(NGRAM_WIDTHS, 1))["width"]
    is_narrow = width < NGRAM_WIDTHS[-1]
    return anchors.select(
        "query_key",
        F.when(is_narrow, F.xxhash64(F.substring(query_bytes, 1, width)))
        .otherwise(F.col("piece"))
        .alias("lead"),
        F.when(is_narrow, F.xxhash64(query_bytes))
        .otherwise(F.col("piece"))
        .alias("piece"),
        F.when(is_narrow, 1).otherwise(F.col("anchor_start")).alias("anchor_start"),
    )


def _extract_widened_ngrams(
    texts: DataFrame, anchors: DataFrame, widths: list[int]
) -> DataFrame:
    """Extract candidate n-grams for widened anchors. Sizes between ``widths`` are generated only where a prefix matches."""
    texts_by_width = texts.select(
        "movie_id",
        F.col("text").cast("binary"),
        F.explode(F.lit(widths)).alias("width"),
    )
    text_bytes, start, width, size = map(F.col, ("text", "start", "width", "size"))
    prefixes = apply_bloom_filter(
        _extract_ngrams(texts_by_width, "text", width).withColumnRenamed(
            "piece", "lead"
        ),
        anchors,
        "lead",
    )
    max_size = F.coalesce(
        *[F.when(width == lower, upper - 1) for lower, upper in pairwise(NGRAM_WIDTHS)],
        width,
    )
    expanded = prefixes.withColumn(
        "size",
        F.explode(
            F.sequence(width, F.least(max_size, F.length(text_bytes) - start + 1))
        ),
    )
    ngram_hash = F.xxhash64(F.substring(text_bytes, start, size)).alias("piece")
    return apply_bloom_filter(
        expanded.select("movie_id", "start", ngram_hash), anchors, "piece"
    )


def _is_stride_aligned(stride: Column | int) -> Column:
    return (F.col("start") - 1) % stride == 0


def _extract_ngrams(df: DataFrame, text_column: str, width: Column) -> DataFrame:
    """Explode ``text_column`` into one row per n-gram, with its position in ``start`` and its hash in ``piece``.

    N-grams are sliced from the UTF-8 bytes, because slicing by character would rescan the text for each one.
    """
    last_start = F.length("_bytes") - F.col("_width") + 1
    ngram = F.substring("_bytes", F.col("start"), F.col("_width"))
    return (
        df.select(
            "*",
            F.col(text_column).cast("binary").alias("_bytes"),
            width.alias("_width"),
        )
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(*df.columns, "start", F.xxhash64(ngram).alias("piece"))
    )


def _widest_ngram_spec(strides: dict[int, int]) -> Column:
    """Return the largest ``width``, with its ``stride``, for which the query has at least ``stride`` n-grams, or null."""
    query_length = F.octet_length("query_key")
    widest_spec = F.lit(None)
    for width, stride in sorted(strides.items()):
        spec = F.struct(F.lit(width).alias("width"), F.lit(stride).alias("stride"))
        widest_spec = F.when(query_length >= width + stride - 1, spec).otherwise(
            widest_spec
        )
    return widest_spec


def _select_anchors(
    queries: DataFrame, strides: dict[int, int] | None = None
) -> DataFrame:
    """Select and materialize each query's least shared n-gram (``piece``) and its position (``anchor_start``).

    With ``strides``, a query gets one anchor for each start position modulo the stride.
    """
    spec = _widest_ngram_spec(strides or dict.fromkeys(NGRAM_WIDTHS, 1))
    ngrams = _extract_ngrams(
        repartition_across_cluster(queries.select("query_key"), "query_key"),
        "query_key",
        spec["width"],
    )
    shared_ngrams = ngrams.groupBy("piece").count().filter(F.col("count") > 1)
    with_counts = adaptive_join(ngrams, shared_ngrams, "piece", "left").withColumn(
        "phase", F.col("start") % spec["stride"]
    )
    rarest_ngrams = top_per_group(
        with_counts, ["query_key", "phase"], [F.asc_nulls_first("count"), "start"], 1
    )
    return materialize(
        rarest_ngrams.select("query_key", "piece", F.col("start").alias("anchor_start"))
    )


def distinct_titles(movies: DataFrame, text: Column, k: int) -> DataFrame:
    """Deduplicate movies by ``text``, keeping the row count (``copies``), ``k`` lowest ``ids`` and lowest ``movie_id``."""
    texts = movies.select("movie_id", text.alias("text")).dropna()
    counts = texts.groupBy("text").agg(F.count("*").alias("copies"))
    titles = (
        counts.unionByName(
            top_per_group(texts, ["text"], ["movie_id"], k), allowMissingColumns=True
        )
        .groupBy("text")
        .agg(
            F.min("movie_id").alias("movie_id"),
            F.sum("copies").alias("copies"),
            F.collect_list("movie_id").alias("ids"),
        )
    )
    return repartition_across_cluster(titles, "movie_id")


def summarise_matches(matches: DataFrame, key: str, k: int) -> DataFrame:
    """Aggregate matched ``distinct_titles`` by ``key`` into an exact ``match_count`` and the ``k`` lowest ``first_ids``."""
    matches = materialize(matches.select(key, "movie_id", "copies", "ids"))
    counts = matches.groupBy(key).agg(F.sum("copies").alias("match_count"))
    top_matches = top_per_group(
        matches.select(key, "movie_id", "ids"), [key], ["movie_id"], k
    )
    first_ids = F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k)
    return counts.join(
        top_matches.groupBy(key).agg(first_ids.alias("first_ids")).hint("merge"), key
    )
