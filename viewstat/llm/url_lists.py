"""URL filters whose lists change over time.

A list is kept as dated entries: on this day a pattern was listed, on that day it
was taken off. Entries become validity intervals, and every capture of a URL is
judged by the entries that were active when it was fetched.

A pattern is a host, which stands for its subdomains too, or a host and the
first segments of a path (``example.org/forum``). Case counts in paths, not in hosts. Equal captures are judged
once, so a host with very many captures costs little.

Defined results: a capture without a URL or time is not listed; entries without
a pattern or time are ignored; if a pattern is listed and taken off at the same
time, it is listed; repeated entries and captures change nothing; an empty list
lists nothing; columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_to) from (pattern, at, listed); an open end is null."""
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1))
    events = entries.where("pattern IS NOT NULL AND at IS NOT NULL").groupBy(pattern.alias("pattern"), "at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = F.lead("at").over(Window.partitionBy("pattern").orderBy("at"))
    return events.withColumn("valid_to", later).where("listed").select("pattern", F.col("at").alias("valid_from"), "valid_to")


def patterns(url: Column) -> Column:
    """Every pattern that would match ``url``."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(rest, "/", 1), r"\.?(:\d*)?$", ""))
    labels = F.split(host, r"\.")
    path = F.array_remove(F.split(F.regexp_replace(rest, "^[^/]*", ""), "/"), "")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(path, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i + 1), "/")))
    return F.array_distinct(F.concat(hosts, paths))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed`` and ``listed_as``, the longest active pattern that matches."""
    one = captures.where(F.col(url).isNotNull() & F.col(fetched).isNotNull()).select(F.col(url).alias("__url"), F.col(fetched).alias("__at")).distinct()
    tried = one.select("__url", "__at", F.explode(patterns(F.col("__url"))).alias("pattern"))
    active = (F.col("__at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    hits = (
        tried.join(validity(entries), "pattern")
        .where(active)
        .groupBy("__url", "__at")
        .agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern"))["pattern"].alias("listed_as"))
    )
    left = captures.drop("listed", "listed_as")
    return (
        left.join(hits, (left[url] == hits["__url"]) & (left[fetched] == hits["__at"]), "left")
        .drop("__url", "__at")
        .withColumn("listed", F.col("listed_as").isNotNull())
    )
