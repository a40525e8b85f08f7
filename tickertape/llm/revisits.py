"""Not-modified web captures resolved to the full response that they repeat.

A crawler that gets "not modified" stores a revisit without a body.  Its content
is that of the latest earlier full response for the same canonical address, if
the validators of both agree.  The stored headers are updated with those that a
not-modified answer may carry.

The as-of lookup runs in two steps, so that an address with very many captures
is spread over tasks: inside each stretch of time, and over one summary row for
each stretch before it.  Bodies are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 3_600
# Headers that a 304 answer may send to update the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, leading www, default port, fragment and final slash; host in lower case, query sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?@]*@)?(?:[Ww]{3}\.)?([^/?]*)", 1))
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:(?:[A-Za-z][\w+.-]*:)?//[^/?]*)?([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.array_remove(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), "")), "&")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers with names in lower case; of names that then agree, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """One row per revisit: ``capture_id``, ``url``, ``response_id``, ``outcome`` and merged ``headers``.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``revisit`` (boolean) and
    ``headers`` (text to text).  The earlier response must be strictly earlier;
    of several at one time the one with the largest id counts.  ``outcome`` is
    ``resolved``, ``changed`` (an entity tag, or without one on both sides a
    modification date, differs) or ``missing`` (no earlier response, or no address
    or time).  Only a resolved revisit has a ``response_id``; others keep their own
    headers.  Rows whose ``revisit`` is null are full responses.
    """
    keyed = captures.select(
        "capture_id", "url", F.coalesce("revisit", F.lit(False)).alias("revisit"), _lower_keys(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("address"), F.unix_micros("captured_at").alias("at"),
    ).withColumn("stretch", F.floor(F.col("at") / (stretch_seconds * 1_000_000)))
    unknown = F.col("address").isNull() | F.col("at").isNull()
    response = F.when(~F.col("revisit"), F.struct("capture_id", "headers"))
    order = F.when(~F.col("revisit"), F.struct("at", "capture_id"))
    latest = F.max_by(response, order)

    stretches = keyed.where(~unknown).groupBy("address", "stretch").agg(latest.alias("own"))
    before = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("address", "stretch", F.last("own", ignorenulls=True).over(before).alias("before"))
    earlier = Window.partitionBy("address", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        keyed.where(~unknown).withColumn("within", latest.over(earlier)).where("revisit")
        .join(stretches, ["address", "stretch"], "left")
        .withColumn("found", F.coalesce("within", "before")).select("capture_id", "url", "headers", "found")
    )
    lost = keyed.where(unknown & F.col("revisit")).select("capture_id", "url", "headers")
    found = found.unionByName(lost, allowMissingColumns=True)

    mine, stored = (lambda name: F.element_at("headers", name)), (lambda name: F.element_at("found.headers", name))
    tags, dates = mine("etag").isNotNull() & stored("etag").isNotNull(), mine("last-modified") != stored("last-modified")
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    changed = F.when(tags, weak(mine("etag")) != weak(stored("etag"))).otherwise(F.coalesce(dates, F.lit(False)))
    outcome = F.when(F.col("found").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    update = F.map_filter("headers", lambda k, v: k.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("found.headers", lambda k, v: ~F.map_contains_key(update, k))
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "capture_id", "url", F.when(done, F.col("found.capture_id")).alias("response_id"), "outcome",
        F.when(done, F.map_concat(kept, update)).otherwise(F.col("headers")).alias("headers"),
    )
