"""Filtering page captures by URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listed_periods(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into periods in which a list held a pattern.

    ``entries`` has list, pattern, listed_at (timestamp) and ``added``, false
    where the pattern was taken off.  Returns list, pattern, since and until
    (null: still listed).  Of entries of the same moment an addition wins.
    Entries of one pattern are joined by moment first, so a pattern that fills
    the lists holds no more rows than there are moments.  Entries with a null
    in any column are left out.
    """
    moments = (entries.select("list", F.lower(F.trim("pattern")).alias("pattern"), "listed_at", "added").dropna()
               .groupBy("list", "pattern", "listed_at").agg(F.max("added").alias("added")))
    turns = Window.partitionBy("list", "pattern").orderBy("listed_at")
    return (moments.withColumn("_was", F.lag("added", 1, False).over(turns)).where(F.col("added") != F.col("_was"))
            .withColumn("until", F.lead("listed_at").over(turns)).where("added")
            .select("list", "pattern", F.col("listed_at").alias("since"), "until"))


def url_patterns(url: str) -> Column:
    """All patterns that cover a URL: its host, each parent domain, and the host with each leading part of the path."""
    bare = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:]*)", 1))
    labels = F.split(host, r"\.")
    path = F.filter(F.split(F.lower(F.regexp_extract(bare, r"/(.*)$", 1)), "/"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folders = F.when(F.size(path) > 0, F.transform(F.sequence(F.lit(1), F.size(path)), lambda k: F.concat(
        host, F.lit("/"), F.array_join(F.slice(path, F.lit(1), k), "/")))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, folders))


def match_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Say for every capture which lists covered its URL at the time it was fetched.

    ``captures`` has page_id, url and fetched_at.  Adds ``lists``, sorted, and
    ``blocked``.  A period holds from its first moment up to, not including,
    its last.  Captures without a URL or time match nothing; repeated ones get
    a row each.  Patterns are matched by an equality join, so a host of very
    many pages is split between tasks.
    """
    periods = listed_periods(entries)
    wanted = captures.select("page_id", "url", "fetched_at").dropna().distinct()
    hits = (wanted.select("*", F.explode(url_patterns("url")).alias("pattern")).join(periods, "pattern")
            .where((F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
            .groupBy("page_id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return (captures.join(hits, ["page_id", "url", "fetched_at"], "left")
            .withColumns({"lists": lists, "blocked": F.size(lists) > 0}))
