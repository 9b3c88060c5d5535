"""Resolve "not modified" revisit records in a web archive to their original payloads.

On an HTTP 304, a crawler stores only the headers. The payload comes from the latest prior full
response for the same page, provided the validators match. The lookup is an as-of join on narrow
rows. To avoid skew from frequently captured pages, it runs in two stages: one window within each
hour, and another across hours over each hour's last response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    floor,
    get,
    isnull,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from epipanel.llm.urls import canonical_url
from epipanel.llm.workspace import Workspace
from epipanel.operators.skew import salted_join

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored
# payload (RFC 9110, section 7.6.1, and RFC 9111, section 3.2).
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)

_HOUR_MICROS = 3_600_000_000


def _header_values(headers_col: str, name: str) -> Column:
    return F.filter(headers_col, lambda header: lower(header["name"]) == name)["value"]


def _validators_match(stored_col: str, revisit_col: str) -> Column:
    """Weakly compare ETags, falling back to Last-Modified. Null if neither is on both sides."""
    etags = [
        get(_header_values(headers_col, "etag"), 0)
        for headers_col in (stored_col, revisit_col)
    ]
    etags = [regexp_replace(etag, "^W/", "") for etag in etags]
    last_modified = [
        get(_header_values(headers_col, "last-modified"), 0)
        for headers_col in (stored_col, revisit_col)
    ]
    return coalesce(etags[0] == etags[1], last_modified[0] == last_modified[1])


def _updatable_header_names(revisit_col: str) -> Column:
    """Return the names of updatable headers, excluding any listed in ``Connection``."""
    connection_options = split(
        lower(array_join(_header_values(revisit_col, "connection"), ",")), r"\s*,\s*"
    )
    names = transform(revisit_col, lambda header: lower(header["name"]))
    return array_except(
        names, concat(lit(list(NON_UPDATABLE_HEADERS)), connection_options)
    )


def _merge_headers(stored_col: str, revisit_col: str, updatable_col: str) -> Column:
    def is_updated(header: Column) -> Column:
        return array_contains(updatable_col, lower(header["name"]))

    unchanged_headers = F.filter(stored_col, lambda header: ~is_updated(header))
    return concat(unchanged_headers, F.filter(revisit_col, is_updated))


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``moment`` key to ``original``, the latest prior response's row ID."""
    response = when(
        ~col("is_revisit"), struct("instant", "record_id", "digest", "number")
    )
    hour = floor(col("instant") / _HOUR_MICROS).alias("hour")
    captures_by_timestamp = (
        captures.filter("moment IS NOT NULL")
        .groupBy("page", hour, "instant", "moment")
        .agg(F.max(response).alias("response"), bool_or("is_revisit").alias("is_asked"))
    )

    def get_prior_response_id(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("response", ignorenulls=True).over(preceding_window)["number"]

    latest_per_hour = captures_by_timestamp.groupBy("page", "hour").agg(
        F.max("response").alias("response")
    )
    latest_before_hour = latest_per_hour.select(
        "page", "hour", get_prior_response_id("hour", "page").alias("carried")
    )
    return (
        captures_by_timestamp.withColumn(
            "recent", get_prior_response_id("instant", "page", "hour")
        )
        .filter("is_asked")
        .join(latest_before_hour, ["page", "hour"])
        .select("moment", coalesce("recent", "carried").alias("original"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in records from :mod:`epipanel.llm.warc`.

    The original is the latest strictly earlier, complete 200 response with the same canonical URL,
    with ties broken by the highest ``record_id``. ``outcome`` is ``validated`` if the validators
    match, ``unvalidated`` if the records have none in common, ``mismatch`` if they differ, and
    ``no_original`` otherwise, including for a null URL or timestamp. In the first two cases, the
    row has the original ``payload`` and the original ``headers`` as updated by the revisit.
    Duplicate revisits produce duplicate rows. Other records and columns are ignored.
    """
    workspace = Workspace(records.sparkSession)
    record_type = col("record_type")
    status = col("status")
    is_unmodified = col("profile").endswith("/server-not-modified") | (status == 304)
    is_revisit = (record_type.isin("revisit", "response") & is_unmodified).eqNullSafe(
        True
    )
    is_full_response = (
        (record_type == "response")
        & (status == 200)
        & isnull("truncated")
        & isnull("error")
    )
    captures = records.filter(is_revisit | is_full_response).select(
        *("record_id", "url", "captured_at", "payload"),
        coalesce("headers", array()).alias("headers"),
        is_revisit.alias("is_revisit"),
        canonical_url(col("url")).alias("page"),
        unix_micros("captured_at").alias("instant"),
        xxhash64("payload", "headers").alias("digest"),
        monotonically_increasing_id().alias("number"),
    )
    join_key = concat(col("instant").cast("string"), lit(" "), "page")
    captures = workspace.store(captures.withColumn("moment", join_key), "captures")

    revisits = captures.filter("is_revisit").selectExpr(
        "record_id", "url", "captured_at", "headers AS fresh", "moment", "number"
    )
    as_of_lookup = workspace.store(_find_latest_prior_response(captures), "as-of")
    joined_revisits = salted_join(revisits, as_of_lookup, "moment", "left")
    # Unmatched revisits join on their own row ID, which avoids null-key skew and matches nothing.
    joined_revisits = workspace.store(
        joined_revisits.withColumn("original", coalesce("original", "number")), "pairs"
    )
    originals = captures.filter("NOT is_revisit").selectExpr(
        "number AS original",
        "record_id AS original_id",
        "captured_at AS original_at",
        "headers AS stored",
        "payload",
    )
    validators_match = _validators_match("stored", "fresh")
    outcome = when(isnull("original_at"), "no_original").when(
        validators_match, "validated"
    )
    classified_revisits = salted_join(
        joined_revisits, originals, "original", "left"
    ).withColumns(
        {
            "outcome": outcome.when(~validators_match, "mismatch").otherwise(
                "unvalidated"
            ),
            "permitted": _updatable_header_names("fresh"),
        }
    )
    is_usable = col("outcome").isin("validated", "unvalidated")
    return classified_revisits.select(
        *("record_id", "url", "captured_at", "outcome", "original_id", "original_at"),
        when(is_usable, _merge_headers("stored", "fresh", "permitted")).alias(
            "headers"
        ),
        when(is_usable, col("payload")).alias("payload"),
    )
