"""Resolving "not modified" captures of a web crawl to the full responses that they repeat.

A crawler that revisits a page may store only that the server answered "not modified".  Each such
revisit is joined, as of its time, to the latest earlier full response of the same canonical URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areametrics.llm.tables import written

#: Headers that describe the stored body: a "not modified" answer must not change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "etag",
                "transfer-encoding")
#: Query parameters that only track where a visitor came from.
TRACKING = "^(utm_[a-z]+|fbclid|gclid)(=|$)"
BLOCK_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Drops scheme, user, ``www``, default port, fragment, closing slashes and tracking parameters,
    lower-cases the host and sorts the parameters.  NULL stays NULL.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, "^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), "^www[0-9]*\\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, "\\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def _sent(headers: Column) -> Column:
    """Headers sorted by lower-case name.  Values of names that differ only in case are joined by a comma, as HTTP has it."""
    sent = F.array_sort(F.transform(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        lambda h: F.struct(F.lower(h["key"]).alias("name"), h["key"].alias("key"), h["value"].alias("value"))))

    def values(name: Column) -> Column:
        return F.transform(F.filter(sent, lambda h: (h["name"] == name) & h["value"].isNotNull()), lambda h: h["value"])

    names = F.array_distinct(F.transform(sent, lambda h: h["name"]))
    return F.transform(names, lambda name: F.struct(
        name.alias("name"), F.when(F.size(values(name)) > 0, F.array_join(values(name), ", ")).alias("value")))


def _tag(value: Column) -> Column:
    """An entity tag without the mark of a weak one."""
    return F.regexp_replace(value, "^W/", "")


def resolve(captures: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per revisit of ``captures``, with the response it stands for.

    ``captures`` has ``capture_id``, ``url``, ``captured_at`` (timestamp), ``status`` (200: a full
    response, 304: a revisit; others are passed over) and ``headers`` (map of text to text).  Returns
    ``capture_id``, ``canonical_url``, ``captured_at``, ``response_id``, ``response_at``, ``outcome``
    and ``headers``.

    ``outcome`` is ``resolved``; ``changed`` if an entity tag, or without one a modification date,
    that both sides carry differs; or ``missing`` if there is no earlier response, URL or time.  Only
    resolved revisits have a response and headers: the response's, updated by the revisit's except for
    those that describe the body.  Responses of the same instant don't count as earlier; of several
    latest ones the largest ``capture_id`` wins.  Repeated rows are each resolved.  Header names that differ
    only in case are one header with all their values.

    A URL's captures are cut into blocks of time, and each block starts from the last response of the
    blocks before it, so a page that is captured all the time fills no single task.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "capture_id", canonical_url(F.col("url")).alias("page"), "captured_at", at.alias("at"), "status",
        _sent(F.col("headers")).alias("sent"), F.floor(at / (block_seconds * 1_000_000)).alias("block"))
    rows = written(rows, "captures")
    usable = F.col("page").isNotNull() & F.col("at").isNotNull()
    known = rows.where(usable).withColumn("response", F.when(
        F.col("status") == 200, F.struct("at", "capture_id", "captured_at", "sent")))
    carried = known.where("status = 200").groupBy("page", "block").agg(F.max("response").alias("response"))
    blocks = known.where("status = 304").select("page", "block").distinct().join(
        carried, ["page", "block"], "full")
    so_far = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("page", "block", F.max("response").over(so_far).alias("carried"))
    earlier = Window.partitionBy("page", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("latest", F.max("response").over(earlier)).where("status = 304").join(
        before, ["page", "block"], "left").withColumn("full", F.coalesce("latest", "carried"))
    nothing = rows.where(~usable & (F.col("status") == 304)).withColumn("full", F.lit(None).cast(
        found.schema["full"].dataType))
    both = found.select("capture_id", "page", "captured_at", "sent", "full").unionByName(
        nothing.select("capture_id", "page", "captured_at", "sent", "full"))

    old, new = F.col("full.sent"), F.col("sent")
    tags = _tag(_header(old, "etag")) == _tag(_header(new, "etag"))
    dates = _header(old, "last-modified") == _header(new, "last-modified")
    outcome = F.when(F.col("full").isNull(), "missing").when(F.coalesce(tags, dates, F.lit(True)), "resolved")
    updates = F.filter(new, lambda h: ~h["name"].isin(*BODY_HEADERS))
    names = F.transform(updates, lambda h: h["name"])
    merged = F.map_from_entries(F.array_distinct(F.concat(
        F.filter(old, lambda h: ~F.array_contains(names, h["name"])), updates)))
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome.otherwise("changed")).select(
        "capture_id", F.col("page").alias("canonical_url"), "captured_at",
        F.when(resolved, F.col("full.capture_id")).alias("response_id"),
        F.when(resolved, F.col("full.captured_at")).alias("response_at"),
        "outcome", F.when(resolved, merged).alias("headers"))
