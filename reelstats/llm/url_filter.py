"""Rule-based URL filtering that propagates blocks across redirects and canonical links.

URLs connected by redirects or canonical links, over any number of hops, are aliases of one
resource. When a rule blocks one of them, the others are blocked too, so mirrors and short links
cannot bypass it. A URL that a rule explicitly allows is never blocked as an alias.
"""

import re
import string
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Literal
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    translate,
    when,
)

from reelstats.llm.columns import limit_arrow_batch_size, null_to_empty, to_valid_utf8
from reelstats.llm.markup import parse_attributes, iter_tags
from reelstats.operators.components import connected_components
from reelstats.operators.skew import join_dimension
from reelstats.sources.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Matches a tracking query parameter and its trailing separator.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict is allow or block")

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per row.

    The longest rule matching ``url`` applies, and allow wins ties. If no rule matches, a page is
    blocked when any of its aliases is; ``blocked_alias`` is the lexicographically first such URL,
    which need not be in ``pages``. Aliases come from canonical links and meta refresh redirects in
    ``html``, and from ``redirects``, a table of ``url`` and ``target``. The scheme, fragment and
    tracking parameters are ignored when comparing URLs.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Duplicate rows get the same verdict. Other columns are ignored. Empty input gives empty output.
    """
    may_have_alias = col("html").rlike("(?i)canonical|refresh")
    targets = _alias_urls_column(
        to_valid_utf8("url"), to_valid_utf8(when(may_have_alias, col("html")))
    )
    pages = materialize(pages.select("page_id", "url", targets.alias("targets")))
    links = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))

    with_rules = _with_matching_rule(
        pages.withColumn("node", _normalize_url("url")), rules
    )
    with_aliases = join_dimension(
        with_rules, _find_blocked_aliases(links, rules), "node", "left"
    )
    blocked_alias = when(col("ruling").isNull(), col("blocked_alias"))
    alias_verdict = when(blocked_alias.isNull(), "allow").otherwise("block")
    return with_aliases.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", alias_verdict).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def extract_alias_urls(url: str, html: str) -> Iterator[str]:
    """Yield the absolute URLs of a page's canonical links and meta refresh redirects."""
    for _, is_closing, tag, raw_attributes in iter_tags(html):
        if is_closing or tag not in ("link", "meta"):
            continue
        attributes = parse_attributes(raw_attributes)
        target = ""
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            target = attributes.get("href", "")
        elif attributes.get("http-equiv", "").lower() == "refresh":
            target = (
                match[1]
                if (match := _META_REFRESH_PATTERN.match(attributes.get("content", "")))
                else ""
            )
        if target := target.strip():
            with suppress(ValueError):
                yield urljoin(url, target)


def _alias_urls_column(url: Column, html: Column) -> Column:
    limit_arrow_batch_size()

    @arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, pages: pa.Array) -> pa.Array:
        page_targets = (
            extract_alias_urls(url.as_py(), page.as_py())
            for url, page in zip(urls, pages)
        )
        return pa.array(
            [sorted(set(targets)) for targets in page_targets], pa.list_(pa.string())
        )

    return extract_targets(url, html)


def _parts(url_col: str) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(null_to_empty(url_col), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL to a join key that rules can still match; null if it has no host."""
    host, path, query = _parts(url_col)
    path = when(path == "", "/").otherwise(path)
    query = regexp_replace(
        regexp_replace(query, _TRACKING_PARAM_PATTERN, ""), r"[?&]\z", ""
    )
    return when(host != "", concat(lit("://"), host, path, query))


def _with_matching_rule(
    df: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path`` and ``ruling``, the longest matching rule and its verdict, or null."""
    parsed = df.withColumns(dict(zip(("host", "path"), _parts(url_col))))
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict, str(rule))
        )
    ]
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return parsed.withColumn("ruling", coalesce(*rule_matches, no_match))


def _find_blocked_aliases(links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``node`` whose component contains a blocked URL, with the smallest such URL."""
    edges = links.select(
        _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
    )
    components = materialize(
        connected_components(edges.filter(col("a") != col("b")).distinct())
    )
    blocked = _with_matching_rule(components, rules, "node").filter(
        col("ruling.verdict") == "block"
    )
    min_blocked_url = F.min(substr("node", lit(len("://") + 1))).alias("blocked_alias")
    blocked_components = blocked.groupBy("label").agg(min_blocked_url)
    return materialize(
        join_dimension(components, blocked_components, "label").select(
            "node", "blocked_alias"
        )
    )
