"""Dated URL lists, applied as they stood when each page was fetched.

A list is a log of events: on some day a pattern was put on the list or taken off
it.  The log becomes validity intervals, and an as-of join finds, for every
capture, the entries that were active on its fetch day.

A pattern is a host, which covers its subdomains too, or a host with a leading
path such as ``example.org/ads``.  Captures are reduced to distinct (url, day)
pairs first.  Intervals are dealt by pattern and period, so that a pattern with a
long history meets only captures of the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

PERIOD_DAYS = 90
_PARTS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)(?::[0-9]*)?(/[^?#]*)?"


def validity_intervals(events: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_to) from (pattern, listed, changed_on).

    ``valid_to`` is the first day on which the entry no longer holds, null while
    it is open.  If one day both lists a pattern and takes it off, it is listed.
    Rows with a null in any of the columns are left out.
    """
    days = (events.select(F.lower(F.rtrim("pattern", F.lit("/"))).alias("pattern"), "listed", "changed_on")
            .dropna().where("pattern != ''").groupBy("pattern", "changed_on").agg(F.max("listed").alias("listed")))
    by_time = Window.partitionBy("pattern").orderBy("changed_on")
    return (days.withColumn("before", F.lag("listed", 1, False).over(by_time)).where("listed != before")
            .withColumn("valid_to", F.lead("changed_on").over(by_time)).where("listed")
            .select("pattern", F.col("changed_on").alias("valid_from"), "valid_to"))


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def url_patterns(url: Column, depth: Column) -> Column:
    """All patterns that cover ``url``: each domain above its host, alone and with
    up to ``depth`` leading path segments."""
    labels = F.split(F.lower(F.regexp_extract(url, _PARTS, 1)), r"\.")
    path = F.slice(F.array_remove(F.split(F.lower(F.regexp_extract(url, _PARTS, 2)), "/"), ""), F.lit(1), depth)
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    tails = F.concat(F.array(F.lit("")), F.transform(
        path, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(path, F.lit(1), i + 1), "/"))))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda host: F.transform(tails, lambda tail: F.concat(host, tail)))))


def filter_captures(captures: DataFrame, events: DataFrame, url: str = "url", fetched_on: str = "fetched_on") -> DataFrame:
    """Add ``blocked``, ``blocked_by`` and ``blocked_since`` to every capture.

    Where several entries hold, the longest pattern is named, of equally long
    ones the first in alphabetical order.  A capture without address or day, or
    with an address that has no host, is not blocked.  All other columns stay as they
    are; columns that have the names of the three new ones are replaced.
    """
    intervals = validity_intervals(events)
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/"))) - 1).first()[0] or 0
    seen = (captures.select(F.col(url).alias("_url"), F.col(fetched_on).alias("_day")).dropna().distinct())
    last = seen.agg(F.max("_day")).first()[0]
    entries = (intervals.where(F.col("valid_from") <= F.lit(last))
               .withColumn("period", F.explode(F.sequence(_period(F.col("valid_from")),
                                                          _period(F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last)))))))
    keys = seen.select("*", _period(F.col("_day")).alias("period"), F.explode(url_patterns(F.col("_url"), F.lit(depth))).alias("pattern"))
    held = (keys.join(entries, ["pattern", "period"])
            .where("_day >= valid_from and (valid_to is null or _day < valid_to)")
            .groupBy("_url", "_day")
            .agg(F.min(F.struct((-F.length("pattern")).alias("order"), "pattern", "valid_from")).alias("entry"))
            .select(F.struct(F.col("_url").alias("url"), F.col("_day").alias("day")).alias("capture"), "entry"))
    # One struct on each side, so that no column of the captures can clash.
    rows = captures.select(F.struct("*").alias("row"))
    same = (F.col(f"row.`{url}`") == F.col("capture.url")) & (F.col(f"row.`{fetched_on}`") == F.col("capture.day"))
    others = [F.col(f"row.`{c}`") for c in captures.columns if c not in ("blocked", "blocked_by", "blocked_since")]
    return rows.join(held, same, "left").select(
        *others, F.col("entry").isNotNull().alias("blocked"), F.col("entry.pattern").alias("blocked_by"), F.col("entry.valid_from").alias("blocked_since"))
