"""Column expressions to parse, normalise and resolve URLs. None raises on malformed input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not identify the resource.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid)(=|\z)"


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, ASCII-lowercased.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"/[^/]*\z", "")
        next_path = when(segment == ".", acc).otherwise(concat(acc, lit("/"), segment))
        return when(segment == "..", parent_path).otherwise(next_path)

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    resolved_path = aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
    return when(path.contains("/.") | (path == ""), resolved_path).otherwise(path)


def canonical_url(url: Column) -> Column:
    """Return the canonical form shared by equivalent URLs, or null if there is no host.

    Removes the scheme, ``www.``, default ports, dot segments, tracking parameters and fragment,
    and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^www\.|:(80|443)\z", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    host_and_path = concat(host, _remove_dot_segments(url_path(url)))
    return when(host != "", concat_ws("?", host_and_path, query))


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""

    def prepend_base(pattern: str) -> Column:
        return concat(regexp_extract(base_with_path, pattern, 0), link)

    base_with_path = regexp_replace(base_url, r"^([^/]*//[^/?#]*+)/?", "$1/")
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), prepend_base(r"^[^/]*"))
        .when(link.startswith("/"), prepend_base(r"^[^/]*//[^/]*"))
        .when(link.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(link.startswith("#"), prepend_base(r"^[^#]*"))
        .otherwise(prepend_base(r"^[^?#]*/"))
    )


def normalize_url_path(url: Column) -> Column:
    """Return the URL with its ``.`` and ``..`` path segments resolved."""
    prefix, suffix = (
        regexp_extract(url, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)", group)
        for group in (1, 2)
    )
    return when(
        prefix != "", concat(prefix, _remove_dot_segments(url_path(url)), suffix)
    )
