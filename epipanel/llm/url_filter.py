"""Allow or block pages using URL rules, and propagate blocks to their aliases.

URLs are aliases if they share a canonical form or are connected by a chain of redirects and
canonical links. This stops a blocked site from bypassing the filter through a mirror or link
shortener. Everything runs as DataFrame operations, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
)

from epipanel.llm.components import connected_components, relabel
from epipanel.llm.tables import read_table
from epipanel.llm.urls import (
    canonical_url,
    resolve_link,
    url_host,
    url_path,
    normalize_url_path,
)
from epipanel.llm.workspace import Workspace
from epipanel.operators.frames import local_frame, with_column_no_pushdown
from epipanel.operators.skew import lookup_join, salted_join

RULE_COLUMNS = "action string, host string, path string"
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Maps the regex for each alias-declaring HTML tag to the regex that extracts its URL.
_ALIAS_TAGS = {
    r"""(?i)<link\b[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*""": (
        r"""(?i)\shref\s*=["'\s]*+([^"'\s]+)"""
    ),
    r"""(?i)<meta\b[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*""": (
        r"""(?i)\burl\s*=["'\s]*+([^"'\s]+)"""
    ),
}
_COMMENTS_AND_SCRIPTS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"


def _extract_tag_urls(tag_pattern: str, url_pattern: str) -> Column:
    """Extract the URL from each matching tag in ``markup``, or an empty string if it has none."""
    tags = regexp_extract_all("markup", lit(tag_pattern), 0)
    return transform(tags, lambda tag: regexp_extract(tag, url_pattern, 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and ``target`` of each canonical link and meta refresh in ``html``."""
    tag_urls = concat(
        *(
            _extract_tag_urls(tag_pattern, url_pattern)
            for tag_pattern, url_pattern in _ALIAS_TAGS.items()
        )
    )
    cleaned_pages = pages.withColumn(
        "markup", regexp_replace("html", _COMMENTS_AND_SCRIPTS, "")
    )
    links = cleaned_pages.select("url", explode(tag_urls).alias("link")).filter(
        "link != ''"
    )
    unescaped_link = replace("link", lit("&amp;"), lit("&"))
    resolved_links = with_column_no_pushdown(
        links, "target", resolve_link(col("url"), unescaped_link)
    )
    return resolved_links.select(
        "url", normalize_url_path(col("target")).alias("target")
    )


def _match_best_rules(
    workspace: Workspace, urls: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the longest ``rule`` and its ``action`` per matched URL, using prefix equi-joins."""
    host = url_host(concat(lit("://"), "host"))
    rules = rules.filter(col("action").isin("allow", "block") & (host != "")).select(
        "action", host.alias("domain"), coalesce("path", lit("")).alias("path")
    )
    rule_actions = rules.groupBy(concat("domain", "path").alias("rule")).agg(
        _resolve_action()
    )
    path_lengths = collect_set(length("path")).alias("sizes")
    domains = workspace.store(rules.groupBy("domain").agg(path_lengths), "domains")
    max_depth = domains.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    host_suffixes = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    url_parts = urls.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    url_parts = url_parts.select(
        "url", "path", explode(array_distinct(host_suffixes)).alias("domain")
    )
    domain_matches = lookup_join(url_parts, domains, "domain").withColumn(
        "size", explode("sizes")
    )
    prefixes = domain_matches.select(
        "url", concat("domain", left("path", "size")).alias("rule")
    )
    rule_matches = lookup_join(prefixes, workspace.store(rule_actions, "rules"), "rule")
    best_match = F.min(struct(-length("rule"), "action", "rule")).alias("best")
    return (
        rule_matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.action")
    )


def _resolve_action() -> Column:
    """Aggregate actions, giving ``allow`` precedence because it sorts before ``block``."""
    return F.min("action").alias("action")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_group`` to rows with a ``url``.

    ``rules`` has the schema ``RULE_COLUMNS``. A rule matches URLs on its host or any subdomain by
    path prefix. The longest rule takes precedence, and ties resolve to ``allow``. An unmatched URL
    is blocked if a rule blocks one of its aliases and no rule allows any; otherwise it is allowed.
    ``redirects`` has the output schema of :func:`alias_links` and may contain URLs not in ``pages``.

    A null URL or one without ``://`` has an empty host and path, has no aliases and is allowed.
    Duplicate URLs get the same verdict. The added columns overwrite any of the same name.
    """
    workspace = Workspace(pages.sparkSession)
    url = col("url")
    if redirects is None:
        redirects = local_frame(pages.sparkSession, [], "url string, target string")
    redirects = workspace.store(redirects.select("url", "target"), "redirects")
    redirect_urls = redirects.select(explode(array("url", "target")))
    urls = workspace.store(
        pages.select("url").union(redirect_urls).dropna().distinct(), "urls"
    )
    urls_with_rules = urls.join(
        _match_best_rules(workspace, urls, rules), "url", "left"
    )
    urls_with_rules = workspace.store(
        urls_with_rules.withColumn("alias_group", canonical_url(url)), "ruled"
    )

    edges = redirects.select(
        *(canonical_url(col(name)).alias(name) for name in redirects.columns)
    )
    components = connected_components(workspace.store(edges, "edges"))
    urls_with_groups = workspace.store(
        relabel(urls_with_rules, "alias_group", components), "aliases"
    )
    blocked_groups = (
        urls_with_groups.groupBy("alias_group")
        .agg(_resolve_action())
        .filter("action = 'block'")
    )
    inherited_actions = workspace.store(
        blocked_groups.withColumnRenamed("action", "inherited"), "blocked"
    )
    verdicts = salted_join(
        urls_with_groups, inherited_actions, "alias_group", "left"
    ).select(
        "url", "rule", coalesce("action", "inherited").alias("verdict"), "alias_group"
    )
    verdicts = workspace.finish(verdicts, "verdicts")
    return salted_join(
        pages.drop(*verdicts.columns[1:]), verdicts, "url", "left"
    ).withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "verdict": coalesce("verdict", lit("allow")),
        }
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using the default rules and the aliases declared in page HTML."""
    pages = read_table(spark, source_dir, "pages")
    rules = local_frame(spark, DEFAULT_RULES, RULE_COLUMNS)
    classified_pages = classify_urls(
        pages.select("page_id", "url"), rules, alias_links(pages)
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group"
    )
