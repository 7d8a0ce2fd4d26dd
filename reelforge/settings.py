"""Size limits that select physical plans or cap memory use. None of them affects exact results.

Each can be set like any other Spark setting, for example ``--conf spark.reelforge.tileRows=50000``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Limit("spark.reelforge.broadcastBytes", 64 << 20)
# Maximum rows per join key sent to one task before the key is salted.
ROWS_PER_KEY = Limit("spark.reelforge.rowsPerKey", 1_000_000)
# Maximum distinct values that one task sorts to compute a quantile.
QUANTILE_BINS = Limit("spark.reelforge.quantileBins", 100_000)
# Rows on each side of a search tile.
TILE_ROWS = Limit("spark.reelforge.tileRows", 20_000)
# Rating matrix cells on each side of a neighbour tile.
TILE_CELLS = Limit("spark.reelforge.tileCells", 3_000_000)
# Maximum movies per actor, actor pair or title word that a plain join compares with a seed or query.
JOIN_FAN_OUT = Limit("spark.reelforge.joinFanOut", 512)
# Maximum replication factor per rating for computing neighbours from a tile grid instead of per-user lists.
GRID_COPIES = Limit("spark.reelforge.gridCopies", 6)
# Movies per user above which that user's ratings are bounded instead of replicated to every tile.
LONG_LIST_THRESHOLD = Limit("spark.reelforge.longList", 2_048)
# Maximum index entries per core that the first pass of a fuzzy search may match.
PASS_ROWS = Limit("spark.reelforge.passRows", 50_000_000)
# Maximum queries for an index lookup. Larger batches would read most of the index, so they scan the texts directly.
INDEXED_QUERIES = Limit("spark.reelforge.indexedQueries", 200)
# Maximum texts for which a fuzzy index stores segments. Larger indexes store the texts by length for tiled search.
SEGMENTED_TEXTS = Limit("spark.reelforge.segmentedTexts", 25_000)
# Keys per file in an append-only table's ledger.
LEDGER_ROWS = Limit("spark.reelforge.ledgerRows", 1_000_000)
# Rows per bucket in a saved index.
BUCKET_ROWS = Limit("spark.reelforge.bucketRows", 250_000)
# Maximum genres in a fitted model. Above this, the job fails instead of dropping genres.
MODEL_GENRES = Limit("spark.reelforge.modelGenres", 100_000)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the ``BROADCAST_BYTES`` limit, or Spark's ``autoBroadcastJoinThreshold`` if only that is set."""
    if spark.conf.get(BROADCAST_BYTES.key, None) or not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", None
    ):
        return BROADCAST_BYTES.of(spark)
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
