"""Which web pages to keep, by rules and by the company their hosts keep.

Rules allow or block a host with its subdomains, below a path. Pages that no
rule covers are judged by their host: trust spreads from hosts that rules mostly
allow along links to the hosts they link to; distrust spreads from hosts that
rules mostly block against the direction of links, to hosts that link to them.
Both are personalised PageRanks over distinct host links. They are judged as
shares of the PageRank that the same links carry when every host is a seed, since
the scores themselves shrink with the number of links. A host with a larger
share of distrust than of trust, and more than a threshold, is blocked.

Everything is DataFrame operations; nothing but the rules' own table has to be
small.

Defined cases: a null url or one without ``://`` has an empty host and path and
is allowed; null html has no links; repeated pages are judged each; without
pages or rules the result is empty or all allowed. Columns of the pages named like
added ones are replaced; names beginning with ``_`` are for the module's own use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.storage import read_table, stored

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Spreading:
    """``follow`` is the share passed on along links in each of ``rounds`` steps.

    ``threshold`` is the least share of distrust for which a host is blocked.
    """

    follow: float = 0.85
    rounds: int = 8
    threshold: float = 0.05


def url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, UPPER, LOWER)


def host_and_parents(host: Column) -> Column:
    """``a.b.c`` as [``a.b.c``, ``b.c``, ``c``]."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between hosts of pages (host, html).

    A host and the known host one label above it belong to one site and link
    to each other.
    """
    found = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("to"))
    written = found.select(F.col("host").alias("source"), lower(F.col("to")).alias("target"))
    hosts = pages.select("host").distinct()
    above = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.?", "").alias("parent"))
    known = above.join(hosts.select(F.col("host").alias("parent")), "parent").where("parent <> ''")
    site = known.select(F.col("host").alias("source"), F.col("parent").alias("target"))
    return written.union(site).union(site.select("target", "source")).where("source <> target").distinct()


def spread(links: DataFrame, seeds: DataFrame, how: Spreading) -> DataFrame:
    """Trust and distrust of hosts, as rows (kind, host, score, share), from seeds (kind, host).

    ``share`` is the score's part of what the host would have if all hosts were
    seeds, without what a host that is no seed would then give itself.
    """
    steps = links.select(F.lit(ALLOW).alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"))
    back = links.select(F.lit(BLOCK).alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"))
    steps = steps.union(back)
    ways = steps.groupBy("kind", "host").agg(F.count("*").alias("ways"))
    steps = stored(steps.join(ways, ["kind", "host"]), "host-steps")
    own = F.lit(1 - how.follow)
    linked = links.select(F.explode(F.array("source", "target")).alias("host"))
    hosts = linked.union(seeds.select("host")).distinct().join(seeds.withColumnRenamed("kind", "seed"), "host", "left")
    start = hosts.select(F.explode(F.array(F.lit(ALLOW), F.lit(BLOCK))).alias("kind"), "host", "seed")
    start = stored(
        start.select(
            "kind",
            "host",
            F.when(F.col("seed") == F.col("kind"), own).otherwise(0.0).alias("score"),
            own.alias("most"),
            F.when(F.col("seed").isNull(), own).otherwise(0.0).alias("unknown"),
        ),
        "host-starts",
    )
    first = start.select("kind", "host", "score", "most")
    scores = first
    for _ in range(how.rounds):
        passed = steps.join(scores, ["kind", "host"]).select(
            "kind",
            F.col("to").alias("host"),
            *[(how.follow * F.col(c) / F.col("ways")).alias(c) for c in ("score", "most")],
        )
        sums = [F.sum(c).alias(c) for c in ("score", "most")]
        scores = stored(first.union(passed).groupBy("kind", "host").agg(*sums), "host-scores")
    known = F.greatest(F.col("most") - F.col("unknown"), "score")
    share = F.when(F.col("score") > 0, F.col("score") / known).otherwise(0.0)
    unknown = start.select("kind", "host", "unknown")
    return scores.join(unknown, ["kind", "host"]).select("kind", "host", "score", share.alias("share"))


def judge_pages(pages: DataFrame, rules: DataFrame, how: Spreading = Spreading()) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to pages (url, html).

    ``rules`` has host, path (from its ``/`` on) and verdict; the longest rule
    that fits a page decides.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    columns = [c for c in pages.columns if c.lower() not in added]
    placed = pages.select(*columns, lower(url_part(F.col("url"), 1)).alias("host"), url_part(F.col("url"), 2).alias("path"))

    hosts = placed.select("host").distinct()
    fitting = rules.select(
        F.col("host").alias("above"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"),
    )
    by_host = (
        hosts.select("host", F.explode(host_and_parents(F.col("host"))).alias("above"))
        .join(fitting, "above")
        .groupBy("host")
        .agg(F.collect_list("r").alias("_rules"))
    )
    matches = F.filter("_rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = placed.join(by_host, "host", "left").withColumn("_rule", F.array_max(matches))

    share = lambda verdict: F.avg(F.when(F.col("_rule.verdict") == verdict, 1.0).otherwise(0.0))
    judged = ruled.where("host <> ''").groupBy("host").agg(share(ALLOW).alias(ALLOW), share(BLOCK).alias(BLOCK))
    kind = F.when(F.col(ALLOW) > 0.5, ALLOW).when(F.col(BLOCK) > 0.5, BLOCK)
    seeds = stored(judged.select(kind.alias("kind"), "host").where("kind is not null"), "host-seeds")
    scores = spread(host_links(placed.where("host <> ''")), seeds, how)
    total = lambda kind, column: F.sum(F.when(F.col("kind") == kind, F.col(column)).otherwise(0.0))
    bad = (F.col("bad") > F.col("good")) & (F.col("bad") >= how.threshold)
    hosts = (
        scores.groupBy("host")
        .agg(
            total(ALLOW, "score").alias("trust"),
            total(BLOCK, "score").alias("distrust"),
            total(ALLOW, "share").alias("good"),
            total(BLOCK, "share").alias("bad"),
        )
        .select("host", "trust", "distrust", bad.alias("_bad"))
    )

    return (
        ruled.join(hosts, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            *columns,
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", F.when(F.col("_bad"), BLOCK).otherwise(ALLOW)).alias("verdict"),
            "trust",
            "distrust",
        )
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by a short rule list and its host's standing."""
    rules = spark.createDataFrame(
        [
            ("com", "/", ALLOW),
            ("example.com", "/en/", BLOCK),
            ("www.example.com", "/en/", ALLOW),
            ("net", "/es/", BLOCK),
            ("net", "/fr/", BLOCK),
        ],
        "host string, path string, verdict string",
    )
    judged = judge_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
