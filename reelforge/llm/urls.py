"""Column expressions for parsing and normalising URLs and extracting a page's declared aliases."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.expressions import let
from reelforge.llm.corpus import or_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid)="
# Captures link and meta tags. Also consumes comments and scripts so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Return the path, excluding the query string and fragment. Empty if the URL has no ``://``."""
    return F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 2)


def _normalise_host(url: Column | str) -> Column:
    return F.regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")


def _normalise_path_and_query(url: Column | str) -> Column:
    parameters = F.split(F.regexp_extract(or_empty(url), _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(parameters, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN))
        ),
        "&",
    )
    return F.concat_ws(
        "?",
        F.regexp_replace(extract_path(url), r"/(?:index\.html?)?\z", ""),
        F.nullif(query, F.lit("")),
    )


def normalise_url(url: Column | str) -> Column:
    """Normalise a URL so that conventionally equivalent variants compare equal. Null if it has no host.

    Strips the scheme, ``www.``, default port, trailing slash or index page, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    return F.when(
        extract_host(url) != "",
        F.concat(_normalise_host(url), _normalise_path_and_query(url)),
    )


def build_url_sort_key(url: Column | str) -> Column:
    """Build a SURT-style key with the host reversed, e.g. ``org,example,blog)/post``, so that URLs sort by site."""
    reversed_host = F.array_join(F.reverse(F.split(_normalise_host(url), r"\.")), ",")
    return F.when(
        extract_host(url) != "",
        F.concat(reversed_host, F.lit(")"), _normalise_path_and_query(url)),
    ).otherwise(or_empty(url))


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Return the absolute target URLs of a page's canonical links and meta refreshes."""

    def extract_target(tag: Column) -> Column:
        raw_url = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(raw_url, F.lit("&amp;"), F.lit("&"))

    targets = F.array_remove(
        F.transform(
            F.regexp_extract_all(or_empty(html), F.lit(_TAG_PATTERN), 1), extract_target
        ),
        "",
    )
    return F.transform(
        F.array_distinct(targets), lambda reference: _resolve_reference(url, reference)
    )


def _resolve_reference(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against ``base``, as a browser would."""
    origin = F.regexp_extract(base, r"^[^:]*://[^/?#]*", 0)
    base_dir = F.when(reference.startswith("/"), "").otherwise(
        F.regexp_extract(extract_path(base), r"(?s)^.*/", 0)
    )
    path = _remove_dot_segments(
        F.concat(base_dir, F.regexp_extract(reference, "^[^?#]*", 0))
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .otherwise(F.concat(origin, path, F.regexp_extract(reference, "[?#].*", 0)))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    def resolve_segments(raw_path: Column) -> Column:
        trailing_slash = F.when(raw_path.rlike(r"(?:^|/)\.{0,2}\z"), "/").otherwise("")
        return F.concat(
            F.aggregate(F.split(raw_path, "/"), F.lit(""), apply_segment),
            trailing_slash,
        )

    return let(path, resolve_segments)
