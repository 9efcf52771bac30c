"""URL filters: allow and block rules for hosts, their subdomains and path prefixes.

A URL is expanded into every host suffix joined with every path prefix that some rule could
have. The expressions meet the rules in an equi-join on a short piece of their digests; the
full digest confirms a match, and the longest rule wins. The cost follows the number of
labels in a host and of distinct path lengths among the rules, not the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first '://' up to '/', '?', '#' or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column) -> Column:
    """The host and each of its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _key(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Columns ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` (empty or a prefix that starts with '/') and ``verdict``;
    rows with a null host or verdict are ignored. Of several rules that fit, the longest text
    wins, then the later in code point order. URLs without a rule, and null URLs, get
    ``otherwise``. Repeated pages stay as many rows as they were.
    """
    listed = (rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
              .select(F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
                      F.length(F.coalesce("path", F.lit(""))).alias("_cut"), F.col("verdict"))
              .groupBy("rule").agg(F.max("verdict").alias("verdict"), F.max("_cut").alias("_cut")))
    # one number per distinct path length: no more than the longest path has characters
    cuts = [r[0] for r in listed.select("_cut").distinct().collect()]
    known = listed.select("rule", "verdict", F.sha2("rule", 256).alias("_digest")).withColumn(
        "_key", _key(F.col("_digest")))

    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    prefixes = F.transform(
        F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<int>"), lambda c: c <= F.length("path")),
        lambda c: F.substring(F.col("path"), F.lit(1), c))
    tried = F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(F.flatten(F.transform(
        _suffixes(F.col("host")), lambda h: F.transform(prefixes, lambda p: F.concat(h, p)))))
    expanded = (parsed.select("*", F.posexplode_outer(tried).alias("_nr", "_text"))
                .withColumn("_hash", F.sha2("_text", 256)).drop("_text")
                .withColumn("_short", _key(F.col("_hash"))))
    hit = expanded.join(known, (F.col("_short") == F.col("_key")) & (F.col("_hash") == F.col("_digest")), "left")
    best = hit.groupBy("page_id", "host", "path").agg(
        F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "rule", "verdict"))).alias("_best"),
        F.count_if(F.coalesce(F.col("_nr"), F.lit(0)) == 0).alias("_rows"))
    return best.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
