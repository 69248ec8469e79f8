"""URL filtering against dated blocklists.

Blocklists change: a domain is added on one day and taken off on another. A
capture is judged by the entries that were active when it was fetched, not by
today's list. Dated entries become validity intervals per list and domain, the
intervals of a host's own name and of its parent domains are gathered once per
host, and every capture is then evaluated at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.common import lookup, stored


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated ``entries`` (list_name, domain, effective_at, listed) into intervals.

    An entry holds from its time until the next entry of the same list and
    domain; the last one stays open (null valid_to). Of entries at the same time,
    the one that lists the domain wins. Entries without domain, time or state
    are ignored. Returns list_name, domain, valid_from, valid_to of the listed times.
    """
    domain = F.trim(F.lower("domain"), F.lit(" ."))
    changes = (
        entries.filter("domain IS NOT NULL AND effective_at IS NOT NULL AND listed IS NOT NULL")
        .groupBy("list_name", domain.alias("domain"), F.col("effective_at").alias("valid_from"))
        .agg(F.max("listed").alias("listed"))
    )
    later = Window.partitionBy("list_name", "domain").orderBy("valid_from")
    return changes.withColumn("valid_to", F.lead("valid_from").over(later)).filter("listed").drop("listed")


def match_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every row of ``captures`` (url, fetched_at, ...) at its fetch time.

    Returns one row per input row: ``capture`` (the input row), ``host``, and
    ``lists``, the sorted names of the lists that held the host or one of its
    parent domains when the page was fetched. An interval includes its start and
    excludes its end. Captures without host or fetch time match no list.
    """
    keyed = captures.select(
        F.struct(*(captures[c] for c in captures.columns)).alias("capture"), host_of(captures["url"]).alias("host")
    )
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.select(host_of(F.col("url")).alias("host")).filter("host IS NOT NULL").distinct()
    rules = (
        hosts.select("host", F.explode(domains).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias("rules"))
    )
    at = F.col("capture.fetched_at")
    active = F.filter("rules", lambda r: (r["valid_from"] <= at) & (r["valid_to"].isNull() | (at < r["valid_to"])))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda r: r["list_name"])))
    return keyed.join(lookup(stored(rules, "host-rules")), "host", "left").select(
        "capture", "host", F.coalesce(names, F.array().cast("array<string>")).alias("lists")
    )
