"""Allow and block rules for URLs, carried along redirects and canonical links.

A rule names a host and the start of a path. It fits the host and its subdomains;
the longest fitting rule decides. URLs that redirect to one another, or name one
another as their canonical address, are aliases: a URL without a rule of its own
is blocked if one of its aliases is, unless another alias is explicitly allowed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components

#: Targets of canonical links and of immediate redirects in a page, in either order of the attributes.
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str | Column) -> Column:
    """The host of a URL with A-Z in lower case; empty for a null URL or one without ``://``."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """The path of a URL up to its query or fragment; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def declared_links(pages: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` from the pages of ``pages(url, html)`` to the absolute addresses they name as
    canonical or redirect to."""
    targets = F.concat(F.regexp_extract_all("html", F.lit(CANONICAL), 1), F.regexp_extract_all("html", F.lit(REFRESH), 1))
    return pages.select(F.col("url").alias("src"), F.explode(targets).alias("dst")).where(F.col("dst").contains("://"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of ``pages(url)`` with ``host``, ``path``, the ``rule`` that fits (or null) and a ``verdict``.

    ``links(src, dst)`` join aliases, over any number of steps; addresses that are no
    pages count too. Columns of the added names are replaced. A null URL and one
    without aliases is allowed unless a rule blocks it.
    """
    aliases = connected_components(links)
    own = fitting_rule(url_host("node"), url_path("node"), rules)["verdict"]
    groups = (aliases.groupBy("component")
              .agg(F.bool_or(own.eqNullSafe("block")).alias("blocked"), F.bool_or(own.eqNullSafe("allow")).alias("allowed"))
              .where("blocked and not allowed").select("component"))
    blocked = aliases.join(groups, "component", "left_semi").select(F.col("node").alias("blocked_url"))
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    fit = fitting_rule(url_host("url"), url_path("url"), rules)
    return (pages.alias("page").join(blocked.alias("alias"), F.col("page.url") == F.col("alias.blocked_url"), "left")
            .select(*kept, url_host("url").alias("host"), url_path("url").alias("path"), fit["rule"].alias("rule"),
                    F.coalesce(fit["verdict"], F.when(F.col("alias.blocked_url").isNotNull(), "block"), F.lit("allow"))
                    .alias("verdict")))
