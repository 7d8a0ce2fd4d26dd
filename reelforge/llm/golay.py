"""Fuzzy hashing of 23-bit words using the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords, its nearest
codeword (``is_home``). A word that differs by one bit is therefore within distance 4 of that same codeword.
Each word has either one or six codewords within distance 4, and their 12-bit indices are its fuzzy hashes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.runtime import local_table

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_DECODING_RADIUS = 3


def with_nearby_codewords(df: DataFrame, word_col: str) -> DataFrame:
    """Emit each row once per ``codeword`` within Hamming distance 4 of ``word_col``.

    ``codeword`` holds the codeword's index, and ``is_home`` flags the nearest one.
    """
    corrections = local_table(
        df.sparkSession,
        _enumerate_error_patterns(),
        "syndrome int, correction long, is_home boolean",
    )
    decoded = df.withColumn("syndrome", F.expr(_syndrome_sql(word_col))).join(
        F.broadcast(corrections), "syndrome"
    )
    codeword = F.shiftright(
        F.col(word_col).bitwiseXOR(F.col("correction")), _CHECK_BITS
    )
    return decoded.select(*df.columns, codeword.alias("codeword"), "is_home")


def _enumerate_error_patterns() -> list[tuple[int, int, bool]]:
    """Return all 10,903 error patterns of up to four bits. Each corrects any word with its syndrome to a codeword."""
    position_sets = (
        positions
        for weight in range(_DECODING_RADIUS + 2)
        for positions in combinations(range(WORD_BITS), weight)
    )
    patterns = [sum(1 << pos for pos in positions) for positions in position_sets]
    return [
        (_syndrome(pattern), pattern, pattern.bit_count() <= _DECODING_RADIUS)
        for pattern in patterns
    ]


def _syndrome(word: int) -> int:
    """Return the remainder of dividing ``word``, as a polynomial over GF(2), by the generator polynomial."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR << word.bit_length() - _GENERATOR.bit_length()
    return word


def _syndrome_sql(word_col: str) -> str:
    """Build a SQL expression for the syndrome of ``word_col``.

    The syndrome is linear, so each of its bits is the parity of the word under a fixed bitmask.
    """
    masks = [
        sum(1 << pos for pos in range(WORD_BITS) if _syndrome(1 << pos) >> bit & 1)
        for bit in range(_CHECK_BITS)
    ]
    return " | ".join(
        f"((bit_count({word_col} & {mask}) & 1) << {bit})"
        for bit, mask in enumerate(masks)
    )
