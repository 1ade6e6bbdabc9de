"""URL filters: fixed rules, and path templates learned from labelled URLs.

The paths of a host form a tree of segments. A branch of its own is kept only where its share of
bad labels differs clearly from that of its siblings; all similar branches, such as numbers and
titles, merge into a wildcard. A url's template is its path in that reduced tree. A template is
rejected if most of its labelled urls are bad, after smoothing towards the host and, for hosts with
few labels, towards all urls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import table

DEPTH = 8                # levels of the tree; what lies deeper is one wildcard
SMOOTHING = 10.0         # labels that the level above counts as
CLEARLY = 3.0            # standard errors between a branch and its siblings
FEWEST = 5               # labels that a branch of its own needs


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path begins with ``path``."""
    host: str
    path: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


RULES = (Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("example.org", "/en/1", False),
         Rule("com", "/fr/", True), Rule("com", "/de/", False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    has = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(has, host).otherwise(""), F.when(has, path).otherwise("")


def apply_rules(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and whether it allows; both null if none fits."""
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        name = F.when(rule.fits(host, path), F.lit(rule.host + rule.path)).otherwise(name)
        allow = F.when(rule.fits(host, path), F.lit(rule.allow)).otherwise(allow)
    return name, allow


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path, bad) with their ``template``; ``bad`` is null where there is no label.

    Paths may not repeat within a host. Numbers within a segment do not tell its children apart.
    """
    shape = F.transform("segments", lambda s: F.regexp_replace(s, "[0-9]++", "0"))
    split = urls.withColumn("segments", F.slice(F.split(F.regexp_replace("path", "^/", ""), "/"), 1, DEPTH))
    nodes = split.withColumn("shapes", shape).select(
        "host", "path", "bad", "shapes", F.posexplode("segments").alias("level", "segment"))
    parent = F.xxhash64("host", "level", F.slice("shapes", F.lit(1), F.col("level")))
    nodes = nodes.withColumn("parent", parent)
    labels = [F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("b")]
    branches = nodes.where("bad IS NOT NULL").groupBy("parent", "segment").agg(*labels)
    whole = branches.groupBy("parent").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    others = F.col("all_n") - F.col("n")
    pooled = F.col("all_b") / F.col("all_n")
    gap = F.abs(F.col("b") / F.col("n") - F.try_divide(F.col("all_b") - F.col("b"), others))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + F.try_divide(F.lit(1.0), others)))
    apart = (F.col("n") >= FEWEST) & (others > 0) & (gap > CLEARLY * error)
    own = branches.join(whole, "parent").where(apart).select("parent", "segment", F.lit(True).alias("own"))
    named = nodes.join(own, ["parent", "segment"], "left")
    part = F.struct("level", F.when(F.col("own"), F.col("segment")).otherwise("*").alias("name"))
    paths = named.groupBy("host", "path").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.first("bad").alias("bad"))
    deeper = F.when(F.size("parts") == DEPTH, "/**").otherwise("")
    return paths.select("host", "path", "bad", F.concat(F.lit("/"), F.array_join("parts.name", "/"), deeper).alias("template"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES, labels: DataFrame | None = None,
               reject: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict``.

    ``labels`` (host, path, bad) says which urls are bad; without it, the rules' own verdicts are the
    labels. The verdict is that of the longest fitting rule, else ``block`` if the template's smoothed
    share of bad labels reaches ``reject``, else ``allow``. Null and malformed urls share an empty host
    and path. Columns of ``pages`` with the new names are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.drop("rule", "template", "bad_share", "verdict").withColumns({"host": host, "path": path})
    urls = pages.select("host", "path").distinct()
    if labels is None:
        urls = urls.withColumn("bad", ~apply_rules(F.col("host"), F.col("path"), rules)[1])
    else:
        one = labels.groupBy("host", "path").agg(F.max("bad").alias("bad"))
        urls = urls.join(one, ["host", "path"], "left")
    found = path_templates(urls)
    per_template = found.groupBy("host", "template").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("b"))
    per_host = per_template.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("b").alias("host_b"))
    overall = per_host.agg(F.try_divide(F.sum("host_b"), F.sum("host_n")).alias("overall"))
    expected = F.col("host_b") + SMOOTHING * F.coalesce("overall", F.lit(0.0))
    hosts = per_host.join(F.broadcast(overall)).select(          # one row
        "host", (expected / (F.col("host_n") + SMOOTHING)).alias("host_share"))
    share = (F.col("b") + SMOOTHING * F.col("host_share")) / (F.col("n") + SMOOTHING)
    shares = per_template.join(hosts, "host").select("host", "template", share.alias("bad_share"))
    judged = found.drop("bad").join(shares, ["host", "template"])
    rule, allow = apply_rules(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.coalesce(allow, F.col("bad_share") < reject), "allow").otherwise("block")
    return pages.join(judged, ["host", "path"]).withColumn("rule", rule).withColumn("verdict", verdict)


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page: page_id, host, path, rule, verdict, template, bad_share."""
    judged = judge_urls(table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")
