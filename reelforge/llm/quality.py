"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.functions.expressions import let
from reelforge.llm.corpus import WORD_PATTERN, or_empty


class QualityRule(NamedTuple):
    """The range, ends included, in which a measure must lie: ``n_words`` or one of ``RATIOS``."""

    measure: str
    low: float = 0.0
    high: float = float("inf")


# Each ratio, as the two counts that it divides. It is 0 where the second is.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Too short or too repetitive for any use.
BASE_RULES = (
    QualityRule("n_words", low=20),
    QualityRule("repeat_word_ratio", high=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.02),
    QualityRule("letterless_word_ratio", high=0.3),
    QualityRule("capital_word_ratio", high=0.3),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# The commonest function words of English, French, German and Spanish, one language a line.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du elle en est et il la le les par pas pour que qui sur un une
    auch auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al como con del el las lo los no para por se su una y
""".split()

REPEAT_WINDOW = 8


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """For each row: ``doc_id``, the counts that ``RATIOS`` names, ``failed_rules`` and ``kept``.

    Every row is judged alone, in one pass without a shuffle. A null or empty text counts 0 everywhere,
    and so fails every rule with a lower bound. A measure exactly on a bound passes.
    """
    return docs.select(
        "doc_id", build_quality_struct("text", rules, stop_words).alias("quality")
    ).select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, unchanged."""
    return docs.filter(build_quality_struct("text", rules, stop_words)["kept"])


def build_quality_struct(
    text: Column | str, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """The counts and the verdict as one struct. A filter on it stays one expression, and splits the text once."""
    unknown = {rule.measure for rule in rules} - {"n_words", *RATIOS}
    if unknown:
        raise JobError(f"Unknown quality measures: {', '.join(sorted(unknown))}.")

    def judged(counts: Column) -> Column:
        broken = [
            F.when(~_compute_metric(counts, name).between(low, high), name)
            for name, low, high in rules
        ]
        failed = F.array_compact(F.array(*broken)).cast("array<string>")
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = or_empty(text)
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counted = let(
        all_words,
        lambda words: let(
            worded_lines, lambda lines: _compute_counts(text, words, lines, stop_words)
        ),
    )
    return let(counted, judged)


def _compute_metric(counts: Column, name: str) -> Column:
    if name not in RATIOS:
        return counts[name]
    part, whole = RATIOS[name]
    return counts[part] / F.greatest(counts[whole], F.lit(1))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_letterless_words": F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_capital_words": F.regexp_count(text, F.lit(r"(?<!\S)\p{Lu}{2}")),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z"))
        ),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur more than once. Only texts with a repeat are sorted."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    all_windows = F.transform(
        starts,
        lambda at: F.concat_ws(
            " ", *[words[at + step] for step in range(REPEAT_WINDOW)]
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, place - 1)["window"], F.get(ordered, place + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        steps = F.transform(repeated, lambda at, place: at - F.get(repeated, place - 1))
        return F.aggregate(
            steps,
            F.lit(0),
            lambda total, step: total + F.least(step, F.lit(REPEAT_WINDOW)),
        )

    def counted(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("window"), at.alias("start")),
        )
        has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeat, let(let(F.sort_array(entries), repeated_starts), covered)
        ).otherwise(0)

    return F.when(F.size(words) > REPEAT_WINDOW, let(all_windows, counted)).otherwise(0)
