"""URL filters with dated lists: each capture is judged by the entries in force when it was fetched.

List changes become validity intervals, and an as-of join brings captures and intervals together
by every host suffix and path prefix of the capture's address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of list entries: list, entry, since, until (null: still in force).

    ``changes`` has list, entry, changed_at and action (``add`` or ``remove``). An entry is a host,
    which covers its subdomains, or a host with the start of a path, cut at a slash. Adding an
    entry again, or removing one that is not there, changes nothing; if both happen at the same
    instant, the removal counts. Rows with a null in any of the four columns are left out."""
    changes = (
        changes.select("list", F.lower(F.rtrim(F.trim("entry"), F.lit("/"))).alias("entry"), "changed_at", (F.col("action") == "add").alias("on"))
        .dropna().groupBy("list", "entry", "changed_at").agg(F.min("on").alias("on"))
    )
    order = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = changes.withColumn("was", F.lag("on", 1, False).over(order)).where("on <> was")
    return turns.withColumn("until", F.lead("changed_at").over(order)).where("on").select("list", "entry", F.col("changed_at").alias("since"), "until")


def address_keys(url: Column) -> Column:
    """All entries that would cover ``url``: its host's suffixes, and its host with each start of
    its path. Addresses without a host have none."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", ""), r"[?#].*$", "")
    labels = F.split(F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"\.?(:\d*)?$", ""), r"\.")
    steps = F.filter(F.split(F.lower(bare), "/"), lambda step: step != "")
    host = F.array_join(labels, ".")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 2, i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(suffixes, F.when(F.size(steps) > 1, paths).otherwise(F.array().cast("array<string>")))))


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """One row for each row of ``captures`` (``key``, url, fetched_at): ``key``, url, fetched_at,
    ``blocked``, and ``lists`` and ``matched``, the names of the lists and the entries (of
    :func:`intervals`) that covered it at that time. A capture without an address or a time is
    covered by none. Rows with the same key, url and time are one capture."""
    captures = captures.select(F.col(key).alias("key"), "url", "fetched_at")
    keyed = captures.select("*", F.explode(address_keys(F.col("url"))).alias("entry"))
    # An entry has few intervals, so the equality on it keeps the join small; a host with very
    # many captures is split by adaptive execution.
    hits = keyed.join(entries, "entry").where("fetched_at >= since AND (until IS NULL OR fetched_at < until)")
    judged = hits.select("key", "url", "fetched_at", "list", "entry").unionByName(captures, allowMissingColumns=True)
    return judged.groupBy("key", "url", "fetched_at").agg(
        F.array_sort(F.collect_set("list")).alias("lists"), F.array_sort(F.collect_set("entry")).alias("matched")
    ).select(F.col("key").alias(key), "url", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists", "matched")
