"""Joins that broadcast based on measured size and salt hot keys when a table is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.runtime import materialize, stored_size
from reelforge.settings import ROWS_PER_KEY, broadcast_bytes

# Maximum number of keys to salt. Any remaining key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# The Bloom filter is a table of 16-word blocks, sized for about four keys per word and capped at 16 MB.
_BLOCK_WORDS = 16
_KEYS_PER_BLOCK = 64
_MAX_BLOCKS = 1 << 17
# Above this key count, even the largest filter has a false positive rate over 90%.
_FULL_FILTER_KEYS = 16 * _KEYS_PER_BLOCK * _MAX_BLOCKS


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast threshold.

    Spark's own estimate is unreliable after an explode because it ignores the fan-out.
    """
    return stored_size(df).bytes <= broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def adaptive_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a single-use lookup with a bounded number of rows per key, without materializing either.

    The rebalance hint gives the lookup its own shuffle. Adaptive query execution can then measure both sides,
    broadcast a small one, and split skewed partitions.
    """
    return facts.join(lookup.hint("rebalance"), key, how)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    costly: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Join distinct, possibly skewed fact rows to a lookup table. ``how`` must be an inner or left join type.

    A small lookup is broadcast. Otherwise each hot key is salted in proportion to its output row count,
    and its lookup rows are replicated for every salt. Detecting hot keys scans the facts a second time,
    so set ``costly`` to materialize them first. Both the extra scan and the materialization are skipped if
    ``counts`` names a lookup column holding each key's fact count, which requires one lookup row per key.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)

    key_hash = F.xxhash64(
        F.col(key).cast(facts.schema[key].dataType.simpleString())
    ).alias("_key_hash")
    if counts:
        output_counts = lookup.select(key_hash, F.col(counts).alias("_rows"))
    else:
        facts = materialize(facts) if costly else facts
        tagged_keys = facts.select(key_hash, F.lit(True).alias("_fact")).union(
            lookup.select(key_hash, F.lit(False))
        )
        join_cardinality = F.count_if("_fact") * F.greatest(
            F.count_if(~F.col("_fact")), F.lit(1.0)
        )
        output_counts = tagged_keys.groupBy("_key_hash").agg(
            join_cardinality.alias("_rows")
        )
    hot_keys = materialize(
        output_counts.select(
            "_key_hash",
            F.ceil(F.col("_rows") / ROWS_PER_KEY.of(facts.sparkSession)).alias(
                "_salts"
            ),
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    if not stored_size(hot_keys).rows:
        return facts.join(lookup.hint("merge"), key, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(F.broadcast(hot_keys), "_key_hash", "left")
            .fillna({"_salts": 1})
        )

    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_facts = with_salt_count(facts).select(
        *facts.columns, F.pmod(F.xxhash64(*hashable_cols), "_salts").alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Bloom-filter ``df`` to keys in the materialized ``lookup`` without shuffling it. May keep false positives."""
    return _probe_bloom_filter(df, lookup, key).filter("_maybe").drop("_maybe")


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup_join`` for wide rows with a low match rate. Rows that cannot match bypass the shuffle.

    Separating those rows costs an extra scan, so it is skipped if the lookup is too large for a Bloom filter.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup) or stored_size(lookup).rows > _FULL_FILTER_KEYS:
        return lookup_join(df, lookup, key, "left")
    probed = _probe_bloom_filter(df, lookup, key)
    joined = lookup_join(probed.filter("_maybe").drop("_maybe"), lookup, key, "left")
    return joined.unionByName(
        probed.filter("NOT _maybe").drop("_maybe"), allowMissingColumns=True
    )


def _probe_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add ``_maybe``, which is false only if the key is absent from the materialized ``lookup``.

    A saturated filter gives more false positives, but never false negatives.
    """
    key_hash = F.xxhash64(
        F.col(key).cast(df.schema[key].dataType.simpleString())
    ).alias("_digest")
    num_blocks = min(stored_size(lookup).rows // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    # The key's hash selects a block, a word within that block, and four bits within that word.
    block = f"(_digest >>> 28) % {num_blocks}"
    word = f"int((_digest >>> 24) % {_BLOCK_WORDS})"
    bitmask = (
        "("
        + " | ".join(
            f"(1L << int((_digest >>> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
        + ")"
    )
    word_aggs = ", ".join(
        f"bit_or(if(word = {index}, bits, 0L))" for index in range(_BLOCK_WORDS)
    )
    bit_positions = lookup.select(key_hash).selectExpr(
        f"{block} AS _block", f"{word} AS word", f"{bitmask} AS bits"
    )
    bloom_filter = bit_positions.groupBy("_block").agg(
        F.expr(f"array({word_aggs}) AS _words")
    )
    probed = df.select("*", key_hash).join(
        F.broadcast(bloom_filter), F.expr(f"_block = {block}"), "left"
    )
    return probed.select(
        *df.columns, F.expr(f"(_words[{word}] & {bitmask}) <=> {bitmask} AS _maybe")
    )
