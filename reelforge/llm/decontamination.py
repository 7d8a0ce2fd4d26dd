"""Detects benchmark contamination in documents using an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import repeat

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm.batches import make_batched_udf
from reelforge.llm.corpus import or_empty, pack_documents, unpack_documents
from reelforge.operators.core.joins import sparse_left_join
from reelforge.runtime import materialize, materialize_and_measure

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# UTF-8 translation table that lowercases A-Z, preserves other word bytes and maps all remaining bytes to a space.
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
# Alphabet size of the automaton. Transition lookup is a linear search, so a small alphabet is faster.
_WORD_SYMBOLS = 64

_PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_HITS_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, passages: {_PASSAGES_SCHEMA}>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``passages`` for each row.

    Matching ignores ASCII case, whitespace and punctuation. Every n-gram of ``window`` words in a benchmark
    item is a pattern, and shorter items are matched whole. Each word inside a match counts as a hit. A passage
    is a maximal run of hits, given as end-exclusive word and code point offsets into the original text.

    Null texts have no words. Duplicate items count once. An item with a null id produces hits but is omitted
    from ``item_ids``. ``options`` are passed to ``with_benchmark_hits``.
    """
    return with_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, **options
    ).select("doc.doc_id", "hits.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return only the rows in which ``find_contamination`` finds no hits, unchanged."""
    return (
        with_benchmark_hits(docs, benchmark, **options)
        .filter("hits.n_hit = 0")
        .select("doc.*")
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return all rows, with the passages reported by ``find_contamination`` removed from their text."""
    text = F.col("doc.text")
    passages = F.col("hits.passages")
    starts = F.concat(F.array(F.lit(0)), passages["end"]).cast("array<int>")
    ends = F.concat(passages["start"], F.array(F.length(text))).cast("array<int>")
    cleaned = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        ),
        "",
    )
    return unpack_documents(
        with_benchmark_hits(docs, benchmark, **options),
        F.when(F.size(passages) > 0, cleaned).otherwise(text),
    )


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_words: int = 500_000,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``hits`` against a benchmark of ``item_id`` and text ``fields``.

    Include both the question and answer columns in ``fields`` to match either. One automaton holds all patterns,
    so each text is scanned once without a shuffle. It uses about 600 bytes per benchmark word on each worker, so
    a benchmark larger than ``automaton_words`` is hash-partitioned into shards and scanned in one pass per shard,
    with the same result. Each shard is released once its hits are materialized, so only one is broadcast at a time.
    """
    texts = F.explode(F.array(*[or_empty(field) for field in fields]))
    items, (n_words,) = materialize_and_measure(
        benchmark.select(
            F.col("item_id").cast("string"), texts.alias("text")
        ).distinct(),
        F.sum(
            F.greatest(F.regexp_count("text", F.lit(_WORD_PATTERN.pattern)), F.lit(1))
        ),
    )
    n_shards = math.ceil((n_words or 1) / automaton_words)

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            {"items": [tuple(item) for item in shard.collect()]}
        )

    def find_hits(broadcast: Broadcast, *columns: str) -> Column:
        return make_batched_udf(
            lambda: _get_cached_scanner(broadcast.value, window), _HITS_SCHEMA
        )(*columns).alias("hits")

    if n_shards == 1:
        return pack_documents(docs, hits=find_hits(broadcast_shard(0), "text"))
    digest = F.sha2(or_empty("text"), 256).alias("digest")
    shard_hits = []
    for broadcast in map(broadcast_shard, range(1, n_shards)):
        shard_hits.append(
            materialize(
                docs.select(digest, find_hits(broadcast, "text")).filter(
                    "hits.n_hit > 0"
                )
            )
        )
        broadcast.destroy()
    previous_hits = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(F.collect_set("hits").alias("earlier"))
    )
    joined = sparse_left_join(
        pack_documents(docs, digest=digest), previous_hits, "digest"
    )
    return joined.select("doc", find_hits(broadcast_shard(0), "doc.text", "earlier"))


def _tokenise(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _get_cached_scanner(broadcast_value: dict, window: int) -> Callable:
    """Build the scanner on first use and cache it in the broadcast value, which a worker reuses across tasks."""
    if "scanner" not in broadcast_value:
        broadcast_value["scanner"] = _build_scanner(broadcast_value["items"], window)
    return broadcast_value["scanner"]


def _build_scanner(items: Iterable[tuple[str | None, str]], window: int) -> Callable:
    """Build a function that scans a text for benchmark n-grams.

    Each word is encoded as one symbol, so an n-gram needs at most ``window`` states regardless of word length.
    Benchmark words can collide on a symbol and out-of-vocabulary words map to symbol 0, so each candidate
    match is verified against the actual words.
    """
    symbols = {}
    item_ids_by_pattern = defaultdict(list)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for item_id, text in items:
        words = _tokenise(text)
        encoded = bytes(
            symbols.setdefault(word, len(symbols) % _WORD_SYMBOLS + 1) for word in words
        ).decode()
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            automaton.add_word(encoded[start : start + window])
            item_ids_by_pattern[b" ".join(words[start : start + window])].append(
                item_id
            )
    automaton.make_automaton()

    def scan(text: str | None, previous_hits: list[dict] | None = None) -> tuple:
        words = _tokenise(text or "")
        runs = []
        patterns = set()
        for last, length in (
            automaton.iter(bytes(map(symbols.get, words, repeat(0))).decode())
            if item_ids_by_pattern
            else ()
        ):
            first, end = last + 1 - length, last + 1
            if (pattern := b" ".join(words[first:end])) in item_ids_by_pattern:
                runs.append((first, end))
                patterns.add(pattern)
        if not runs and not previous_hits:
            return len(words), 0, [], []
        item_ids = {
            item_id for pattern in patterns for item_id in item_ids_by_pattern[pattern]
        }
        for hits in previous_hits or []:
            runs += [
                (passage["first_word"], passage["end_word"])
                for passage in hits["passages"]
            ]
            item_ids.update(hits["item_ids"])
        passages = _merge_runs_into_passages(text, runs)
        return (
            len(words),
            sum(end - first for first, end, _, _ in passages),
            sorted(item_ids - {None}),
            passages,
        )

    return scan


def _merge_runs_into_passages(
    text: str, runs: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their offsets in the original, unnormalised text."""
    merged = []
    for first, end in sorted(runs):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    return [
        (first, end, word_spans[first][0], word_spans[end - 1][1])
        for first, end in merged
    ]
