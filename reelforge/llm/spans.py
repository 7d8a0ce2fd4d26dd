"""Labelled text spans, with zero-based code point offsets and an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def replace_spans(text: str, edits: Iterable[tuple[Span, str]]) -> str | None:
    """Replace each span, or return ``None`` if there are no edits. Overlapping spans share the first replacement."""
    parts, cursor = [], 0
    for span, replacement in sorted(
        edits, key=lambda edit: (edit[0].start, -edit[0].end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None
