"""Allowing and blocking web addresses by rules on a host and a path, as a range join.

A rule's host is written with its last label first, then a slash and its path
(``net.example//en/``), and an address likewise, once for its host and once for
each domain above it.  All addresses that a rule fits then start with
the rule's bytes: they are an interval in the sorted order, and the intervals of two rules lie one
in the other or apart.  Rules and addresses are sorted together and swept in that
order, with a stack of the rules whose interval is open.

The sweep is two window functions: a running count of opened less closed
intervals is the height of the stack, and the rule on top of a stack of height h
is the one opened last at height h.  The order is cut into ranges of equal size,
also between equal addresses, and each range first opens the rules that are open
where it begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failcast.llm.tables import materialise, read_columns

OPEN, ASK, CLOSE = 0, 1, 2  # what a row of the sweep does; equal keys come in this order

# (host, path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _lower(text: str) -> str:
    return f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host and path of column url; both are empty if it is null or has no ``://``."""
    after = r"coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', {}), '')"
    return pages.withColumns({"host": F.expr(_lower(after.format(1))), "path": F.expr(after.format(2))})


def longest_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each row of ``places`` (row, host, path), where there is one.

    ``rules`` has host, path and verdict.  Returns row, rule (host and path) and verdict.
    Rules of equal length: the one with the longer host.
    """
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
             .withColumn("host", F.expr(_lower("host")))
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("labels", F.expr("reverse(split(host, '[.]'))")))
    # No rule looks at more labels or characters than these.
    most = rules.agg(F.max(F.size("labels")).alias("labels"), F.max(F.length("path")).alias("path")).first()
    key = "CAST(concat(array_join({}, '.'), '/', {}) AS binary)"
    ask = (places.where("host != ''")
           .selectExpr("row", f"left(path, {most.path or 0}) AS path",
                       f"slice(reverse(split(host, '[.]')), 1, {most.labels or 1}) AS labels")
           .selectExpr("row", "path", "labels", "explode(sequence(1, size(labels))) AS n")
           .selectExpr(key.format("slice(labels, 1, n)", "path") + " AS key", f"{ASK} AS step", "row",
                       "CAST(null AS struct<length: int, host: int, rule: string, verdict: string>) AS rule"))
    rule = "struct(length(host) + length(path) AS length, length(host) AS host, concat(host, path) AS rule, verdict)"
    starts = rules.selectExpr(key.format("labels", "path") + " AS key", f"{OPEN} AS step", "CAST(null AS long) AS row",
                              f"{rule} AS rule")
    # No text holds the byte FF, so this comes after all that starts with the key.
    ends = starts.selectExpr("concat(key, X'FF') AS key", f"{CLOSE} AS step", "row", "rule")
    # The row number spreads addresses with one key over several ranges.
    order = materialise(starts.union(ends).union(ask).repartitionByRange("key", "step", F.xxhash64("row"))
                        .withColumn("range", F.spark_partition_id()), "url-order")
    opened = order.where(f"step = {OPEN}")
    closed = order.where(f"step = {CLOSE}").selectExpr("substring(key, 1, length(key) - 1) AS key", "range AS last")
    still_open = (opened.join(closed, "key").where("range < last")
                  .withColumn("range", F.expr("explode(sequence(range + 1, last))")).select(order.columns))
    sweep = Window.partitionBy("range").orderBy("key", "step").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("range", "height").orderBy("key", "step").rowsBetween(Window.unboundedPreceding, 0)
    found = (order.union(still_open)
             .withColumn("height", F.sum(F.expr(f"CASE step WHEN {OPEN} THEN 1 WHEN {CLOSE} THEN -1 ELSE 0 END")).over(sweep))
             .withColumn("top", F.last("rule", ignorenulls=True).over(level))
             .where(f"step = {ASK} AND height > 0"))
    return found.groupBy("row").agg(F.max("top").alias("top")).selectExpr("row", "top.rule", "top.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all hosts below it, if the path starts with the rule's; the
    longest rule decides.  Returns page_id, host, path, rule and verdict; without a fitting
    rule, rule is null and the verdict ``otherwise``.  Null addresses and those without
    ``://`` have no host and fit no rule.  Rules with a null are ignored; of two verdicts for
    the same host and path, the later in the alphabet counts (block before allow).  Repeated
    pages are judged alike, each row by itself; other columns are ignored.
    """
    places = materialise(with_host_and_path(pages.select("page_id", "url")).drop("url")
                         .withColumn("row", F.monotonically_increasing_id()), "url-places")
    return (places.join(longest_rules(places, rules), "row", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    rules = spark.sql("SELECT * FROM VALUES {} AS rules(host, path, verdict)".format(
        ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in RULES)))
    return judge_urls(read_columns(spark, sf_dir, "pages", "page_id", "url"), rules)
