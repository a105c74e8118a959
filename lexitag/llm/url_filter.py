"""Filter captures of web pages by dated URL lists, as the lists stood when each page was fetched.

List entries come and go. A log of additions and removals is turned into validity intervals, and an as-of
join looks up, for every capture, the entries that were active at its fetch time. A page that was fetched
before its host was listed stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(log: DataFrame) -> DataFrame:
    """``list_name, pattern, allows, since, until`` from a log of list changes.

    The log has ``list_name, pattern, allows, listed, changed_at``: at ``changed_at`` the pattern was put on
    the list (``listed``) or taken off. ``until`` is exclusive and missing while the entry is active. Of
    several changes at one time, being listed wins, then allowing. Rows without pattern, time or
    ``listed`` say nothing and are ignored; so are repeated rows.
    """
    clean = log.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull() & F.col("listed").isNotNull())
    states = (clean.groupBy("list_name", F.lower("pattern").alias("pattern"), "changed_at")
              .agg(F.max(F.struct("listed", F.coalesce("allows", F.lit(False)).alias("allows"))).alias("state")))
    in_time = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return (states.withColumn("until", F.lead("changed_at").over(in_time)).where("state.listed")
            .select("list_name", "pattern", "state.allows", F.col("changed_at").alias("since"), "until"))


def url_keys(url: Column) -> Column:
    """Everything a list may name to cover this URL, in lower case.

    These are its host and each parent domain with two labels or more, and its host with each leading part of
    the path: ``a.b.org/x/y`` gives ``a.b.org``, ``b.org``, ``a.b.org/x`` and ``a.b.org/x/y``. Scheme,
    user, port, query and fragment do not count.
    """
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@|:[0-9]*$", ""), r"\.$", "")
    labels = F.split(host, r"\.")
    steps = F.filter(F.slice(F.split(bare, "/"), 2, F.greatest(F.size(F.split(bare, "/")), F.lit(1))), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1))),
                                                  lambda n: F.concat_ws("/", host, F.slice(steps, 1, n))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, log: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked, matched_list, matched_pattern`` to every capture.

    The longest active pattern that covers the URL decides (see ``url_keys``); at equal length an
    allowing entry wins, then the first list by name. Without one, or without a URL or fetch time, a capture is not blocked.
    Repeated captures get the same answer. Existing columns with the new names are replaced.
    """
    captures = captures.drop(*[c for c in captures.columns if c.lower() in ("blocked", "matched_list", "matched_pattern")])
    asked = (captures.select(captures[url].alias("u"), captures[fetched_at].alias("at"))
             .where("u is not null and at is not null").distinct())
    intervals = validity_intervals(log)
    active = (F.col("key") == F.col("pattern")) & (F.col("at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("at") < F.col("until")))
    best = F.min_by(F.struct("allows", "list_name", "pattern"),
                    F.struct(-F.length("pattern"), ~F.col("allows"), "list_name"))
    answers = (asked.select("u", "at", F.explode(url_keys(F.col("u"))).alias("key")).join(intervals, active)
               .groupBy("u", "at").agg(best.alias("__found")))
    joined = captures.join(answers, (captures[url] == answers["u"]) & (captures[fetched_at] == answers["at"]), "left")
    return joined.select(*[captures[c] for c in captures.columns],
                         F.coalesce(~F.col("__found.allows"), F.lit(False)).alias("blocked"),
                         F.col("__found.list_name").alias("matched_list"),
                         F.col("__found.pattern").alias("matched_pattern"))
