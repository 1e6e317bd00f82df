"""Allow and block rules for URLs, applied by a sorted sweep over key intervals.

A rule names a host with all its subdomains and the start of a path. Reversing
the host ("net.example" before "/en/") makes a rule the interval of all keys that begin
with it. URLs and the ends of those intervals are sorted together; a sweep keeps
the stack of rules that are open at each URL, and the innermost one fits best.
Each distinct host and path is judged once, for every suffix of the host.

A null URL, or one without "://", has an empty host and path. A rule that is
given twice counts once ("allow" wins); rules with a null host, path or verdict
are ignored. Every input row returns once, with its id as it is.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sorts behind every key that a rule is the beginning of; no UTF-8 text has this byte.
AFTER_ALL = bytes([0xFF])
OPENS, URL, CLOSES = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    begins = F.instr(url, "://")
    rest = F.coalesce(F.when(begins > 0, F.substring(url, begins + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, best rule and verdict of every page.

    ``rules`` has host, path and verdict. The longest rule that fits decides, and
    ``default`` where none does.
    """
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict")).dropna()
    rules = rules.withColumn("labels", F.split("host", r"\.")).withColumn("site", reversed_host(F.col("labels")))
    depth = rules.agg(F.max(F.size("labels"))).first()[0] or 0
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url").withColumns({"host": host, "path": path}).drop("url")

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(depth, 1)))),
        lambda n: reversed_host(F.slice("labels", F.size("labels") - n + 1, n)),
    )
    distinct = parsed.select("host", "path").distinct().withColumn("labels", labels)
    candidates = distinct.select("host", "path", F.explode(suffixes).alias("site"))

    # A site with many URLs is swept in several shares, each with all rules of the site.
    sizes = candidates.join(rules.select("site").distinct(), "site", "left_semi").groupBy("site").count()
    shares_in_all = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = F.greatest(F.sum("count").over(Window.partitionBy()), F.lit(1))
    sites = sizes.select("site", F.ceil(F.lit(shares_in_all) * F.col("count") / total).cast("int").alias("shares"))
    urls = candidates.join(sites, "site").select(
        "site",
        F.pmod(F.xxhash64("host", "path"), "shares").cast("int").alias("share"),
        F.col("path").cast("binary").alias("key"),
        F.lit(URL).alias("kind"),
        F.struct("host", "path").alias("page"),
        F.lit(None).cast("struct<length:int,host:string,path:string,verdict:string>").alias("rule"),
    )
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.col("host"), F.col("path"), F.col("verdict")
    )
    bounds = F.array(
        F.struct(F.col("path").cast("binary").alias("key"), F.lit(OPENS).alias("kind")),
        F.struct(F.concat(F.col("path").cast("binary"), F.lit(AFTER_ALL)).alias("key"), F.lit(CLOSES).alias("kind")),
    )
    edges = (
        rules.join(sites, "site")
        .select("site", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), rule.alias("rule"), bounds.alias("bounds"))
        .select("site", "share", "rule", F.inline("bounds"))
    )
    sweep = Window.partitionBy("site", "share").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("site", "share", "level").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("kind") == OPENS, 1).when(F.col("kind") == CLOSES, -1).otherwise(0)
    innermost = F.last(F.when(F.col("kind") == OPENS, F.col("rule")), ignorenulls=True).over(level)
    found = (
        urls.unionByName(edges, allowMissingColumns=True)
        .withColumn("level", F.sum(step).over(sweep))
        .withColumn("rule", innermost)
        .where((F.col("kind") == URL) & (F.col("level") > 0))
        .groupBy("page")
        .agg(F.max("rule").alias("rule"))
        .select("page.host", "page.path", "rule")
    )
    return parsed.join(found, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )
