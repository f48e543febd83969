"""Allow and block rules for URLs, matched by a sorted sweep over reversed host names.

A host's labels are reversed (``www.example.com`` becomes ``com.example.www.``),
so a host and all its subdomains form one interval of sorted keys. Intervals of
rules nest, and a sweep in key order always knows the stack of rules that are
active at a key. Everything here is DataFrame code without Python functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.session import checkpoint_root


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed by the smallest character: a host precedes its subdomains."""
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\u0001"), F.lit("\u0001"))) \
        .otherwise("")


def _boundaries(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: the rules that are active from ``key`` on, most specific first."""
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", host_key(F.col("host")))
    hosts = rules.select("key").distinct()
    # A host's own rules and those of the hosts above it: one equality join on the key's prefixes.
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), "\u0001")
    above = hosts.withColumn("n", F.explode(F.sequence(F.lit(1), F.size(labels)))) \
        .select(F.col("key").alias("at"), F.concat(F.array_join(F.slice(labels, 1, F.col("n")), "\u0001"), F.lit("\u0001")).alias("key"))
    active = above.join(rules, "key") \
        .groupBy("at").agg(F.sort_array(F.collect_list(F.struct(
            F.length("host").alias("host_length"), F.length("path").alias("path_length"), "path", "host", "verdict")), False).alias("stack"))
    opened = active.select(F.col("at").alias("key"), "stack")
    # Past the last subdomain, the rules of the host itself end and those above it go on.
    own = F.length(F.array_join(F.reverse(F.split("at", "\u0001")), ".")) - 1
    closed = active.select(F.concat(F.expr("substring(at, 1, length(at) - 1)"), F.lit("\u0002")).alias("key"),
                           F.filter("stack", lambda r: r["host_length"] < own).alias("stack"))
    return opened.union(closed)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every URL by the most specific rule that fits it.

    ``rules`` has ``host``, ``path`` (``/`` for whole hosts) and ``verdict``
    (``allow`` or ``block``). A rule fits its host and all subdomains if the
    URL's path starts with the rule's. The longest host wins, then the longest
    path; of equal rules, ``block`` wins. Returns ``(id_col, host, path, rule,
    verdict)`` with one row per input row; without a fitting rule, ``rule`` is
    null and the verdict is ``default``.

    A null URL or one without ``://`` has empty host and path and gets the
    default. Repeated rows are judged each; extra columns are ignored.

    The rows are range-partitioned by key and id, so one busy host spreads over
    many tasks. A task takes over the stack that was active at the end of the
    one before. A boundary keeps all rules of the hosts above it, so rule lists
    should hold few paths per host.
    """
    checkpoint_root(urls.sparkSession)
    rows = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")) \
        .withColumn("key", host_key(F.col("host")))
    swept = rows.unionByName(_boundaries(rules).withColumn("boundary", F.lit(0)), allowMissingColumns=True) \
        .withColumn("boundary", F.coalesce("boundary", F.lit(1)))
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, since a repeated range partitioning could cut elsewhere.
    swept = swept.repartitionByRange(parts, "key", "boundary", "id").withColumn("part", F.spark_partition_id()).checkpoint()
    ends = swept.where("boundary = 0").groupBy("part").agg(F.max_by("stack", "key").alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = swept.select("part").distinct().join(ends, "part", "left") \
        .select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "boundary").rowsBetween(Window.unboundedPreceding, 0)
    judged = swept.withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("boundary = 1") \
        .join(F.broadcast(carried), "part") \
        .withColumn("active", F.coalesce("active", "carried")) \
        .withColumn("hit", F.expr("get(filter(active, r -> startswith(path, r.path)), 0)"))
    return judged.select(F.col("id").alias(id_col), "host", "path",
                         F.concat("hit.host", "hit.path").alias("rule"),
                         F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
