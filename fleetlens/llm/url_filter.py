"""URL filters with a history: every capture is judged by the list entries that were
active when it was fetched.

Dated changes of a list become validity intervals, cut at month borders. Captures
meet them in an as-of join on domain and month, so one month of one domain is the
largest unit of work, and Spark can split even that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (domain, category, since, until) from dated ``changes`` (domain,
    category, listed, changed_at): an entry holds from a change with ``listed`` true up
    to the entry's next change, without an end (null) if there is none. Of changes at
    the same time a removal wins. Rows with a null in any column are left out."""
    once = changes.dropna(subset=["domain", "category", "listed", "changed_at"]).groupBy(F.lower("domain").alias("domain"), "category", "changed_at").agg(F.min("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("domain", "category").orderBy("changed_at"))
    return once.withColumn("until", following).filter("listed").select("domain", "category", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, and any others) plus ``host``, ``categories`` (of
    all active entries, sorted) and ``blocked`` (whether there are any).

    An entry holds for its domain and all domains below it. Captures without a host
    or a time match nothing and are kept; so are repeated rows. Input columns named
    like the new ones are replaced.
    """
    host = F.lower(F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    columns = [F.col(f"`{c}`") for c in captures.columns if c not in ("host", "categories", "blocked")]
    captures = captures.select(*columns, F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit("")).alias("host"))
    asked = captures.select("host", "fetched_at").dropna().distinct()
    above = F.expr(r"transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    month = lambda time: (12 * F.year(time) + F.month(time)).cast("int")
    asked = asked.withColumn("month", month("fetched_at")).select("*", F.explode(above).alias("domain"))

    newest = asked.select(F.lit(1).alias("one"), "fetched_at").groupBy("one").agg(F.max("fetched_at").alias("newest"))
    intervals = validity_intervals(changes).withColumn("one", F.lit(1)).join(F.broadcast(newest), "one").filter("since <= newest")
    months = F.sequence(month("since"), month(F.least("newest", F.coalesce("until", "newest"))))
    intervals = intervals.select("domain", "category", "since", "until", F.explode(months).alias("month"))

    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = asked.join(intervals, ["domain", "month"]).filter(active).groupBy("host", "fetched_at").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    judged = captures.join(found, ["host", "fetched_at"], "left").withColumn("categories", F.coalesce("categories", F.array().cast("array<string>")))
    return judged.select(*columns, "host", "categories", (F.size("categories") > 0).alias("blocked"))
