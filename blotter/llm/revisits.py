"""Resolve "not modified" records of web archives.

A crawler that asks again for a page it holds gets a short answer without a
body. Each such revisit is matched to the latest earlier full response of the
same canonical URL; the validators of both are compared, and the stored
headers are brought up to date with those that such an answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe one connection or the stored body; an answer without a body doesn't change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


#: The parts of an address: host, port, path and query. Any character may stand in a path, since crawled links are often not escaped.
_ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """One form for the spellings of an address.

    Drops the scheme, user, "www.", default port, fragment and a last slash,
    lowers the host and sorts the parameters. What is no URL stays as it is.
    """
    address = F.trim(url)
    host, port, path, query = [F.regexp_extract(address, _ADDRESS, part) for part in (1, 2, 3, 4)]
    parameters = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(host == "", address).otherwise(F.concat(
        F.regexp_replace(F.lower(host), r"^www\.", ""), F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.regexp_replace(path, "/+$", ""), F.when(query == "", "").otherwise(F.concat(F.lit("?"), parameters)),
    ))


def _entries(headers: Column) -> Column:
    """Headers as an array with small names; of a repeated name the first counts."""
    lowered = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(lowered, lambda e: e["key"])
    return F.coalesce(F.filter(lowered, lambda e, i: F.array_position(names, e["key"]) == i + 1), F.array().cast("array<struct<key:string,value:string>>"))


def _value(entries: Column, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == name), F.lit(0))["value"]


def _same(revisit: Column, response: Column) -> Column:
    """Whether the validators agree: the entity tag, else the date of change, else the digest; null if no pair is there."""
    tag = [F.regexp_replace(_value(side["headers"], "etag"), "^W/", "") for side in (revisit, response)]
    changed = [_value(side["headers"], "last-modified") for side in (revisit, response)]
    return F.coalesce(tag[0] == tag[1], changed[0] == changed[1], revisit["digest"] == response["digest"])


def resolve_revisits(captures: DataFrame, span_seconds: int = 86_400) -> DataFrame:
    """One row for each revisit in captures.

    Captures have record_id, url, captured_at, kind ("response" or "revisit"),
    status, headers (a map) and digest; full responses are those of status 200.
    Returns record_id, url_key, captured_at, outcome, response_id and headers.
    The outcome is "resolved", "changed" (validators differ), "unchecked" (no
    validator in both) or "missing" (no earlier response); only resolved
    revisits carry a response_id and merged headers. Records without a URL or a
    time can't be matched and are missing. Of responses at the same time the
    largest record_id counts.

    A URL's history is searched in spans of time. Each span passes on only its
    latest response, so a URL with very many captures is spread over its spans.
    """
    # Rows without a URL or a time would all meet under one key; they stay out of the search.
    placed, revisited = F.col("url").isNotNull() & F.col("captured_at").isNotNull(), F.col("kind") == "revisit"
    rows, lost = [captures.filter(part).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", "status", "digest",
        _entries(F.col("headers")).alias("headers"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("_at"),
    ).withColumn("_span", F.floor(F.col("_at") / (span_seconds * 1_000_000))) for part in (placed, revisited & ~placed)]
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    response = F.when(full, F.struct("_at", "record_id", "digest", "headers"))
    rows, lost = rows.withColumn("_full", response), lost.withColumn("_response", response)

    spans = rows.filter(full).groupBy("url_key", "_span").agg(F.max("_full").alias("_last"))
    wanted = rows.filter(revisited).select("url_key", "_span").distinct()
    before = Window.partitionBy("url_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = wanted.join(spans, ["url_key", "_span"], "full").withColumn("_earlier", F.last("_last", ignorenulls=True).over(before)).drop("_last")

    within = Window.partitionBy("url_key", "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_near", F.max("_full").over(within)).filter(revisited).join(earlier, ["url_key", "_span"], "left")
    found = found.withColumn("_response", F.coalesce("_near", "_earlier")).drop("_near", "_earlier", "_full").unionByName(lost)
    found = found.withColumn("_same", _same(F.struct("digest", "headers"), F.col("_response")))
    outcome = F.when(F.col("_response").isNull(), "missing").when(F.col("_same").isNull(), "unchecked").when(F.col("_same"), "resolved").otherwise("changed")

    news = F.filter("headers", lambda e: ~e["key"].isin(*FIXED_HEADERS))
    kept = F.filter(F.col("_response.headers"), lambda e: ~F.array_contains(F.transform(news, lambda n: n["key"]), e["key"]))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome", F.when(resolved, F.col("_response.record_id")).alias("response_id"),
        F.when(resolved, F.map_from_entries(F.concat(kept, news))).alias("headers"),
    )
