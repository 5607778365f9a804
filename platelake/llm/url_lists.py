"""Captured pages against dated URL lists: which entries were active when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The host of a URL, after any user name and before any port; the rest of the URL may hold any characters.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"
#: Parts that the captures of one host are dealt into.
SALTS = 16


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes (``list_name``, ``domain``, ``listed``, ``changed_at``) into intervals.

    Returns ``list_name``, ``domain``, ``valid_from`` and ``valid_to`` (null
    while the entry is still listed) for the times an entry was listed. Of
    changes at one moment, the one that lists the domain counts. Changes
    without a domain, time or state are left out.
    """
    changes = entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), "listed", "changed_at").where(
        "domain is not null and changed_at is not null and listed is not null"
    ).groupBy("list_name", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed").over(order)).where("before is null or before <> listed")
    return turns.select(
        "list_name", "domain", "listed", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"),
    ).where("listed").drop("listed")


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))


def active_listings(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (``page_id``, ``url``, ``fetched_at``) by the lists as they were when it was fetched.

    Returns ``page_id``, ``url``, ``fetched_at``, ``host``, ``lists`` (sorted
    names of the lists that held the host or a domain above it at that
    moment) and ``blocked`` (whether there are any), one row per input row.
    An entry counts from its first moment and no longer at its end. A null URL,
    one without a host and a capture without a time match nothing. Other columns
    are ignored.

    Entries are matched to distinct hosts first. Captures then meet the
    intervals of their host in one join, dealt into parts, so that a host
    with a large share of all captures spreads over many tasks.
    """
    host = F.lower(F.regexp_replace(F.nullif(F.regexp_extract("url", HOST, 1), F.lit("")), r"\.$", ""))
    pages = captures.select("page_id", "url", "fetched_at", host.alias("host"))
    hosts = pages.where("host is not null").select("host").distinct().select("host", F.explode(_domains(F.col("host"))).alias("domain"))
    intervals = hosts.join(validity_intervals(entries), "domain").groupBy("host").agg(
        F.collect_set(F.struct("list_name", "valid_from", "valid_to")).alias("intervals")
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "fetched_at"), F.lit(SALTS)).cast("int")
    dealt = intervals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    active = F.filter("intervals", lambda i: (F.col("fetched_at") >= i["valid_from"])
                      & (i["valid_to"].isNull() | (F.col("fetched_at") < i["valid_to"])))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda i: i["list_name"])))
    return pages.withColumn("salt", salt).join(dealt, ["host", "salt"], "left").select(
        "page_id", "url", "fetched_at", "host", F.coalesce(names, F.array().cast("array<string>")).alias("lists")
    ).withColumn("blocked", F.size("lists") > 0)
