"""Credential detection using fixed regex patterns and formats learned from labelled examples.

A token is flagged as a secret if it is far more likely under a learned format than under a background bigram model
of the corpus. A format's tokens are runs, of any length, of letters, digits and the punctuation seen in its examples.
A vectorized upper bound on the log-likelihood ratio prunes nearly all tokens before the automata are evaluated.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.llm.batches import make_batched_udf
from reelforge.llm.corpus import or_empty, pack_documents, unpack_documents
from reelforge.llm.format_grammar import END, FormatAutomaton, infer_format
from reelforge.llm.spans import SPANS_SCHEMA, Span, replace_spans
from reelforge.operators.core.ranking import top_per_group
from reelforge.runtime import local_table, materialize_and_measure

CREDENTIALS_SCHEMA = "family string, value string"
PATTERN_KINDS = ("assign", "access", "hex")
FORMAT_KIND = "format"
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f][0-9a-f]{23,}"),
}

# Formats and background text are both encoded as ASCII, with a question mark for any other character. All whitespace
# and control characters map to a single token boundary symbol.
_N_SYMBOLS, _EDGE = 128, ord(" ")
_SYMBOL_TABLE = bytes(max(byte, _EDGE) for byte in range(256))
# Sentence punctuation that may surround a token, and patterns that extract path segments and assigned values.
_SENTENCE_MARKS = ".,:;!?"
_PATH_PIECE = re.compile("[^/]+")
_NAMED_VALUE = re.compile("(?<=[:=]).+")
_IMPOSSIBLE_BITS = 1e4

# Token formats documented by their issuers: the prefixes, and the alphabet and length of the random part.
_BASE62 = string.ascii_letters + string.digits
PUBLISHED_FORMATS = {
    "aws_key_id": (("AKIA", "ASIA"), string.ascii_uppercase + string.digits, 16),
    "github_token": (("gho_", "ghp_", "ghr_", "ghs_", "ghu_"), _BASE62, 36),
    "gitlab_token": (("glpat-",), _BASE62 + "_-", 20),
    "google_api_key": (("AIza",), _BASE62 + "_-", 35),
    "npm_token": (("npm_",), _BASE62, 36),
    "stripe_key": (("rk_live_", "sk_live_"), _BASE62, 24),
}


class SecretModel:
    """Secret detector with formats per family and length band, background bigram costs, and a threshold in bits."""

    def __init__(
        self,
        formats: dict[tuple[str, int], FormatAutomaton],
        text_bits: np.ndarray,
        min_bits: float,
    ):
        self.formats = formats
        self.text_bits = text_bits.tolist()
        self.min_bits = min_bits
        self._by_tokens = defaultdict(list)
        for automaton in formats.values():
            punctuation = sorted(
                {
                    symbol
                    for state in automaton.states
                    for symbol in state
                    if not symbol.isalnum()
                }
            )
            self._by_tokens[
                re.compile(f"[A-Za-z0-9{re.escape(''.join(punctuation))}]+")
            ].append(automaton)
        self._is_token_symbol = bytes(
            any(pattern.match(chr(code)) for pattern in self._by_tokens)
            for code in range(256)
        )
        start_costs, transition_costs, end_costs = _compute_min_costs(formats.values())
        self._gains = (
            text_bits[_EDGE] - start_costs,
            (text_bits - transition_costs).ravel(),
            text_bits[:, _EDGE] - end_costs,
        )

    def margin(self, token: str, formats: Iterable[FormatAutomaton]) -> float:
        """Return the log-likelihood ratio, in bits, of the best-matching format against the background model."""
        format_bits = (
            min(automaton.bits(token) for automaton in formats) if token else np.inf
        )
        if format_bits == np.inf:
            return -np.inf
        return (
            sum(
                self.text_bits[first][second]
                for first, second in pairwise(f" {token} ".encode())
            )
            - format_bits
        )

    def spans(self, text: str) -> list[Span]:
        """Return the spans of all secrets in the text, omitting format matches contained in another span."""
        matches = [span for span, _ in _iter_pattern_matches(text)]
        symbols = _encode_symbols(text)
        ascii_text, max_end = symbols.decode(), 0
        format_matches = [
            span
            for candidate_range in self._promising_stretches(symbols)
            for pattern, formats in self._by_tokens.items()
            for token in pattern.finditer(ascii_text, *candidate_range)
            for span in self._accepted(ascii_text, *token.span(), formats)
        ]
        for span in sorted(
            matches + format_matches, key=lambda span: (span.start, -span.end)
        ):
            if span.kind == FORMAT_KIND and span.end > max_end:
                matches.append(span)
            max_end = max(max_end, span.end)
        return sorted(matches, key=lambda span: span.start)

    def possible_ends(self, symbols: bytes) -> bytes:
        """Return a mask with 1 where a substring ending there could reach the threshold at minimum symbol costs."""
        codes, (start_gains, transition_gains, end_gains) = (
            np.frombuffer(symbols, np.uint8).astype(np.intp),
            self._gains,
        )
        prefix_sums = np.zeros(len(codes))
        np.cumsum(
            transition_gains[codes[:-1] * _N_SYMBOLS + codes[1:]], out=prefix_sums[1:]
        )
        return (
            prefix_sums
            + np.maximum.accumulate(start_gains[codes] - prefix_sums)
            + end_gains[codes]
            > self.min_bits - 1
        ).tobytes()

    def _promising_stretches(self, symbols: bytes) -> Iterator[tuple[int, int]]:
        """Yield the range of each run of token symbols, from any format, in which a secret could end."""
        end_mask = self.possible_ends(symbols)
        token_mask = symbols.translate(self._is_token_symbol) + b"\0"
        end = -1
        while (position := end_mask.find(1, end + 1)) >= 0:
            end = token_mask.find(0, position)
            yield token_mask.rfind(0, 0, position) + 1, end

    def _accepted(
        self, text: str, start: int, end: int, formats: list[FormatAutomaton]
    ) -> list[Span]:
        """Match the whole token against the formats, falling back to its path segments and assigned value."""

        def match_span(start: int, end: int) -> Span | None:
            token = text[start:end]
            for candidate in dict.fromkeys([token.strip(_SENTENCE_MARKS), token]):
                if self.margin(candidate, formats) >= self.min_bits:
                    start += token.index(candidate)
                    return Span(FORMAT_KIND, start, start + len(candidate))
            return None

        if full_match := match_span(start, end):
            return [full_match]
        parts = {
            part.span()
            for pattern in (_PATH_PIECE, _NAMED_VALUE)
            for part in pattern.finditer(text, start, end)
        }
        return [span for part in parts - {(start, end)} if (span := match_span(*part))]


def generate_synthetic_credentials(
    spark: SparkSession, per_family: int = 400, seed: int = 0
) -> DataFrame:
    """Generate random fake credentials in ``PUBLISHED_FORMATS``, for corpora without labelled examples."""
    rng = random.Random(seed)
    examples = [
        (family, rng.choice(prefixes) + "".join(rng.choices(alphabet, k=length)))
        for family, (prefixes, alphabet, length) in PUBLISHED_FORMATS.items()
        for _ in range(per_family)
    ]
    return local_table(spark, examples, CREDENTIALS_SCHEMA)


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Extract the values that match the fixed patterns, each labelled with its pattern kind."""

    def extract_matches(text: str) -> list[tuple[str, str]]:
        return [(span.kind, value) for span, value in _iter_pattern_matches(text)]

    return docs.select(
        F.inline(
            make_batched_udf(
                lambda: extract_matches, f"array<struct<{CREDENTIALS_SCHEMA}>>"
            )(or_empty("text"))
        )
    )


def learn_secret_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 500,
    min_bits: float = 24.0,
    max_characters: int = 2_000_000,
    max_formats: int = 200,
) -> SecretModel:
    """Learn formats for each ``family`` of labelled ``value``s, and a background model from all of ``docs``.

    ``credentials`` defaults to those extracted from ``docs`` plus synthetic examples of the published formats.
    Rows with nulls are skipped. Each family gets one format per length band (1 to 15, 16 to 255, and so on with no
    upper limit), so that neither many short values nor a few very long ones dominate. Each format is fitted on
    distinct, untruncated values, sampled by hash until ``max_examples`` or ``max_characters`` is reached.
    Raises ``JobError`` if the labels require more than ``max_formats`` formats.

    A token is a secret if it is at least ``2 ** min_bits`` times as likely under a format as under the background.
    The default corresponds to the evidence from a fixed four-character prefix among otherwise random tokens.
    """
    if credentials is None:
        credentials = extract_credentials(docs).union(
            generate_synthetic_credentials(docs.sparkSession)
        )
    valid_credentials = (
        credentials.select("family", "value").dropna().filter("value != ''").distinct()
    )
    banded = valid_credentials.withColumn("band", F.length(F.hex(F.length("value"))))
    sampled = top_per_group(
        banded, ["family", "band"], [F.xxhash64("value")], max_examples, "place"
    )
    cumulative_length = F.sum(F.length("value")).over(
        Window.partitionBy("family", "band").orderBy("place")
    )
    sampled = sampled.withColumn(
        "before", cumulative_length - F.length("value")
    ).filter(F.col("before") < max_characters)
    sampled, (n_formats,) = materialize_and_measure(
        sampled, F.count_if(F.col("place") == 1)
    )
    if n_formats > max_formats:
        raise JobError(
            f"The labels ask for {n_formats} formats. Merge families, or allow more than {max_formats}."
        )
    examples = defaultdict(list)
    for family, band, value in sorted(
        sampled.select("family", "band", "value").collect()
    ):
        examples[family, band].append(_encode_symbols(value).decode())
    formats = {key: infer_format(values) for key, values in examples.items()}
    return SecretModel(formats, _compute_bigram_costs(docs), min_bits)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start then kind, in one pass without a shuffle.

    The kinds are ``assign`` (a password, secret, token or API key set to six or more characters, name
    included), ``access`` (a cloud access key id), ``hex`` (24 or more hexadecimal digits) and ``format``
    (any other token that the model accepts). Kinds may overlap. A null or empty text has no spans.
    """
    return docs.select(
        "doc_id",
        make_batched_udf(lambda: model.spans, SPANS_SCHEMA)(or_empty("text")).alias(
            "spans"
        ),
    )


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each ``find_secrets`` match with ``PLACEHOLDER``. Null texts and texts without secrets are unchanged."""

    def redact(text: str) -> str | None:
        return replace_spans(text, [(span, PLACEHOLDER) for span in model.spans(text)])

    packed_docs = pack_documents(
        docs, redacted=make_batched_udf(lambda: redact, "string")(or_empty("text"))
    )
    return unpack_documents(packed_docs, F.coalesce("redacted", "doc.text"))


def _iter_pattern_matches(text: str) -> Iterator[tuple[Span, str]]:
    """Yield the span and credential value of each fixed-pattern match, grouped by kind."""
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
                yield Span("assign", *match.span()), match[1]
    for kind, pattern in _KEY_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span()), match[0]


def _encode_symbols(text: str) -> bytes:
    return text.encode("ascii", "replace").translate(_SYMBOL_TABLE)


def _compute_min_costs(
    formats: Iterable[FormatAutomaton],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's minimum start, transition and end costs, in bits, across all formats."""
    costs = np.full((_N_SYMBOLS + 1, _N_SYMBOLS + 1), _IMPOSSIBLE_BITS)
    for automaton in formats:
        costs_by_state = np.full(
            (len(automaton.states), _N_SYMBOLS + 1), _IMPOSSIBLE_BITS
        )
        for state_costs, state in zip(costs_by_state, automaton.states, strict=True):
            state_costs[[-1 if symbol == END else ord(symbol) for symbol in state]] = [
                cost for _, cost in state.values()
            ]
        transitions = {
            (ord(symbol), next_state)
            for state in automaton.states
            for symbol, (next_state, _) in state.items()
            if symbol
        }
        for prev_symbol, state in [(-1, 0), *transitions]:
            costs[prev_symbol] = np.minimum(costs[prev_symbol], costs_by_state[state])
    return costs[-1, :-1], costs[:-1, :-1], costs[:-1, -1]


def _compute_bigram_costs(docs: DataFrame) -> np.ndarray:
    """Return the cost in bits of each symbol given the previous one, from smoothed corpus-wide bigram counts."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_SYMBOLS**2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                symbols = np.frombuffer(_encode_symbols(text.as_py()), np.uint8).astype(
                    np.int16
                )
                counts += np.bincount(
                    symbols[:-1] * _N_SYMBOLS + symbols[1:], minlength=len(counts)
                )
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"pair": observed, "n": counts[observed]})

    texts = docs.select(
        F.concat(F.lit(" "), or_empty("text"), F.lit(" ")).alias("text")
    )
    smoothed_counts = np.ones((_N_SYMBOLS, _N_SYMBOLS))
    for bigram, count in (
        texts.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .sum("n")
        .collect()
    ):
        smoothed_counts.flat[bigram] += count
    return np.log2(smoothed_counts.sum(axis=1, keepdims=True) / smoothed_counts)
