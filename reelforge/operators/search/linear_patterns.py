"""Matches Python regular expressions against arrays of titles in time linear in their length.

Python's and Java's regex engines backtrack, so a pattern as ordinary as ``^(\\w+\\s?)+$`` can run for hours. Arrow's
engine, RE2, does not backtrack, but has different character classes and case rules. Python's parse tree is therefore
translated to RE2 with every character test as an explicit set of code points, which both engines interpret identically.
"""

from __future__ import annotations

import re
import sys
import warnings
from re import _compiler, _constants, _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelforge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The first two also match at a line break, so matches in multiline titles are verified with Python's engine.
_ANCHORS = {
    "AT_BEGINNING": "(?m:^)",
    "AT_END": "(?m:$)",
    "AT_BEGINNING_STRING": r"\A",
    "AT_END_STRING": r"\z",
}
_BOUNDARIES = {"AT_BOUNDARY": r"\b", "AT_NON_BOUNDARY": r"\B"}
_ANYTHING = "(?s:.*)"
_NOTHING = r"[^\x00-\x{10ffff}]"
# No letter above this code point has a case variant.
_MAX_CASED_CODE_POINT = 0x1EFFF


def compile_pattern(pattern: str) -> re.Pattern | None:
    """Compile a case-insensitive pattern, or return ``None`` if it is invalid."""
    with warnings.catch_warnings(action="ignore"):
        try:
            return re.compile(pattern, re.IGNORECASE)
        except (re.error, OverflowError, RecursionError, ValueError):
            return None


def _add_boundary_markers(titles: pa.Array, flags: int) -> pa.Array:
    """Wrap each character in two markers: ``w`` for a word character, a newline for a newline, and otherwise a hyphen."""
    texts, translation_table = titles.to_pylist(), {}
    for character in set("".join(texts)):
        marker = (
            "w"
            if re.match(r"\w", character, flags)
            else character if character == "\n" else "-"
        )
        translation_table[ord(character)] = marker + character + marker
    return pa.array([text.translate(translation_table) for text in texts], pa.string())


class LinearMatcher:
    """Searches titles for valid patterns, ignoring case.

    RE2 supports only ASCII word boundaries. For a pattern that uses a word boundary, every character of a title is
    therefore wrapped in two ASCII markers that indicate whether it is a word character, and is matched with them.

    Constructs that RE2 lacks (backreferences, lookarounds and possessive quantifiers) are relaxed to match a superset.
    Python then verifies only the titles that pass this prefilter, which skips the non-matches it is slowest on.
    """

    def __init__(self):
        self._alphabet = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._sets: dict[tuple, str] = {}
        self._loosened, self._word_flag = False, None

    def finds(self, pattern: str, titles: pa.Array) -> np.ndarray:
        """Return a boolean mask of the titles that contain a match for the pattern."""
        self._loosened = False
        try:
            with warnings.catch_warnings(action="ignore"):
                tree = _parser.parse(pattern, re.IGNORECASE)
            self._word_flag = (
                tree.state.flags & re.ASCII if re.search(r"\\[bB]", pattern) else None
            )
            re2_pattern = self._sequence(tree, tree.state.flags)
            if self._word_flag is None:
                is_match = pc.match_substring_regex(titles, re2_pattern)
            else:
                is_match = pc.match_substring_regex(
                    _add_boundary_markers(titles, self._word_flag),
                    rf"\A(?s:...)*{re2_pattern}",
                )
        except (pa.ArrowInvalid, RecursionError):
            # Fall back to Python when the pattern is too large for RE2, e.g. with a repeat count above 1,000.
            is_match, self._loosened = titles.is_valid(), True
        needs_recheck = (
            is_match
            if self._loosened
            else pc.and_(is_match, pc.match_substring_regex(titles, r"\n|\A\z"))
        )
        is_match = np.array(is_match, bool)
        recheck_indices = np.flatnonzero(np.array(needs_recheck, bool))
        if len(recheck_indices):
            search = compile_pattern(pattern).search
            is_match[recheck_indices] = [
                bool(search(title))
                for title in titles.take(recheck_indices).to_pylist()
            ]
        return is_match

    def _sequence(self, nodes: _parser.SubPattern, flags: int) -> str:
        return "".join(self._node(node, flags) for node in nodes)

    def _node(self, node: tuple, flags: int) -> str:
        match node[0].name, node[1]:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                marker = "" if self._word_flag is None else "(?s:.)"
                return marker + self._character_set(node, flags) + marker
            case "BRANCH", (_, alternatives):
                return (
                    "(?:"
                    + "|".join(self._sequence(nodes, flags) for nodes in alternatives)
                    + ")"
                )
            case "SUBPATTERN", (_, add_flags, del_flags, nodes):
                return self._sequence(
                    nodes, _compiler._combine_flags(flags, add_flags, del_flags)
                )
            case ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT") as opcode, (
                min_count,
                max_count,
                nodes,
            ):
                self._loosened |= opcode == "POSSESSIVE_REPEAT"
                return f"(?:{self._sequence(nodes, flags)}){{{min_count},{'' if max_count == _constants.MAXREPEAT else max_count}}}"
            case "AT", anchor if anchor.name in _ANCHORS:
                return _ANCHORS[anchor.name]
            case "AT", anchor if (
                anchor.name in _BOUNDARIES and flags & re.ASCII == self._word_flag
            ):
                return _BOUNDARIES[anchor.name]
            case opcode, _:
                self._loosened = True
                return "" if opcode in ("AT", "ASSERT", "ASSERT_NOT") else _ANYTHING

    def _character_set(self, node: tuple, flags: int) -> str:
        """Build the RE2 character class for a node by testing which code points Python's engine accepts."""
        cache_key = repr(node), flags
        if cache_key not in self._sets:
            state = _parser.State()
            repeat_node = _constants.MAX_REPEAT, (
                1,
                _constants.MAXREPEAT,
                _parser.SubPattern(state, [node]),
            )
            max_code_point = (
                max(_MAX_CASED_CODE_POINT, node[1])
                if node[0] is _constants.LITERAL
                else sys.maxunicode
            )
            runs = _compiler.compile(
                _parser.SubPattern(state, [repeat_node]), flags
            ).finditer(self._alphabet, 0, max_code_point + 1)
            ranges = "".join(
                rf"\x{{{run.start():x}}}-\x{{{run.end() - 1:x}}}" for run in runs
            )
            self._sets[cache_key] = f"[{ranges}]" if ranges else _NOTHING
        return self._sets[cache_key]
