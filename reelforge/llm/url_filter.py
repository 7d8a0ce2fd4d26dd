"""URL allow and block rules, propagated to aliases through redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.llm.components import connected_components
from reelforge.llm.corpus import or_empty
from reelforge.llm.urls import (
    normalise_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
)
from reelforge.operators.core.joins import lookup_join
from reelforge.runtime import materialize, materialize_and_measure

RULES_SCHEMA = "action string, host string, path string"
ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the alias columns for each row of ``pages``.

    ``rules`` follows ``RULES_SCHEMA`` and can be any size. A rule matches URLs on its host or any subdomain
    by path prefix. The longest matching rule takes precedence, and allow wins ties.

    URLs connected by canonical links, meta refreshes or ``redirects`` (``url``, ``target``) form one
    ``alias_group``. Links are undirected and may pass through URLs that were never fetched. A URL with no
    matching rule inherits its group's rule, ``alias_rule``, with allow rules preferred over block rules.
    An explicit allow is therefore never overridden, and allowing a common redirect target of blocked pages
    stops the block from propagating to the rest of the group. All other URLs are allowed by default,
    including null URLs and those without ``://``, which have no aliases.
    """
    page_urls = materialize(
        pages.select(
            "page_id",
            or_empty("url").alias("url"),
            extract_declared_aliases(pages.url, pages.html).alias("targets"),
        )
    )
    links = page_urls.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target").dropna())
    components = connected_components(
        links.select(normalise_url("url"), normalise_url("target"))
    )

    urls = (
        page_urls.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    url_rules = _with_longest_rule(urls, rules).withColumn("node", normalise_url("url"))
    url_groups = materialize(
        lookup_join(url_rules, components, "node", "left", costly=True).select(
            "url", "own", F.coalesce("component", "node").alias("alias_group")
        )
    )
    group_rules = (
        url_groups.dropna().groupBy("alias_group").agg(F.min("own").alias("shared"))
    )
    applicable_rules = lookup_join(url_groups, group_rules, "alias_group", "left")
    return lookup_join(page_urls.drop("targets"), applicable_rules, "url").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        F.col("own.rule").alias("rule"),
        F.coalesce("own.action", "shared.action", F.lit(ALLOW)).alias("verdict"),
        "alias_group",
        F.when(F.col("own").isNull(), F.col("shared.rule")).alias("alias_rule"),
    )


def _with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with ``own``: the action and text of its longest matching rule, or null.

    Each URL is expanded to its parent domains, then to the path prefix lengths used by each domain's rules.
    Both lookups are equi-joins, so the cost per URL depends on distinct prefix lengths, not the rule count.
    """
    host = extract_host(F.concat(F.lit("://"), "host"))
    rules = rules.select(
        "action", host.alias("domain"), or_empty("path").alias("prefix")
    ).filter("domain <> ''")
    rules, (max_depth, invalid_count) = materialize_and_measure(
        rules.dropna(),
        F.max(F.size(F.split("domain", r"\."))),
        F.count_if(~F.col("action").isin(ALLOW, BLOCK)),
    )
    if invalid_count:
        raise JobError(f"The action of a URL rule must be '{ALLOW}' or '{BLOCK}'.")
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    actions = rules.groupBy(F.concat("domain", "prefix").alias("rule")).agg(
        F.min("action").alias("action")
    )

    url_parts = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    parent_domains = F.array(
        *[
            F.substring_index("host", ".", -depth)
            for depth in range(1, (max_depth or 1) + 1)
        ]
    )
    url_domains = url_parts.select(
        "url", "path", F.explode(F.array_distinct(parent_domains)).alias("domain")
    )
    prefixes = F.transform(
        "lengths", lambda length: F.concat("domain", F.left("path", length))
    )
    candidates = lookup_join(url_domains, lengths, "domain", "left").select(
        "url", F.explode_outer(prefixes).alias("rule")
    )
    precedence = F.when(
        F.col("action").isNotNull(), F.struct(-F.length("rule"), "action", "rule")
    )
    matches = lookup_join(candidates, actions, "rule", "left")
    return matches.groupBy("url").agg(
        F.min_by(F.struct("action", "rule"), precedence).alias("own")
    )
