"""Judge pages by their address and by the company their host keeps.

Rules on hosts and paths decide where they fit. For all other pages trust
spreads from hosts with allowed pages along links, and distrust from hosts with
blocked pages against them: who links to bad hosts is suspect itself. Both are
personalised PageRanks, computed together over one edge table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

#: (verdict, host and path prefix). A rule fits its host and all subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
#: Share of a score that moves on along links, and number of moves.
DAMPING, ROUNDS = 0.7, 12
#: A host is blocked where distrust makes up more than this share of its score.
BLOCK_ABOVE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?` or `#`, ASCII letters in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule"))) for v, r in ordered])


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted links (src, dst, weight) between the hosts of `pages` (host, html).

    Besides the absolute links in a page, a host and each domain above it are
    tied both ways, since they have one owner. Links within a host don't count."""
    found = F.regexp_extract_all("html", F.lit(r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    links = (pages.select(F.col("host").alias("src"), F.explode(found).alias("dst"))
             .withColumn("dst", F.translate("dst", _UPPER, _LOWER)))
    links = links.filter("src != dst").groupBy("src", "dst").agg(F.log1p(F.count(F.lit(1))).alias("weight"))
    labels = F.split("src", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, F.size(labels) - i + 1, i), "."))
    hosts = pages.select(F.col("host").alias("src")).distinct()
    ties = hosts.filter(F.size(labels) > 2).select("src", F.explode(above).alias("dst"), F.lit(1.0).alias("weight"))
    return links.unionByName(ties).unionByName(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")) \
        .groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of `seeds` (kind, host, score) along `edges`
    (kind, src, dst, weight), each kind by itself: kind, host, score.

    Scores are checkpointed every few rounds, so a lost executor costs little."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    out = edges.groupBy("kind", "src").agg(F.sum("weight").alias("_all"))
    edges = edges.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("_all")).alias("_share")).checkpoint()
    total = seeds.groupBy("kind").agg(F.sum("score").alias("_all"))
    seeds = seeds.join(total, "kind").select("kind", "host", (F.col("score") / F.col("_all")).alias("score")).checkpoint()
    scores = seeds
    for i in range(1, rounds + 1):
        moved = (edges.join(scores.withColumnRenamed("host", "src"), ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("_share") * damping).alias("score")))
        scores = (moved.unionByName(seeds.withColumn("score", F.col("score") * (1 - damping)))
                  .groupBy("kind", "host").agg(F.sum("score").alias("score")))
        if i % 4 == 0:
            scores = scores.checkpoint()
    return scores


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, block_above: float = BLOCK_ABOVE) -> DataFrame:
    """A verdict, allow or block, for every row of `pages` (page_id, url, html).

    Returns page_id, host, path, rule (null where none fits), verdict and
    distrust (the host's share of distrust, null where neither score reaches
    it; such hosts are allowed). A null url, or one without `://`, has empty
    host and path. Repeated rows are judged one by one; no pages, no rows."""
    named = (pages.withColumn("_host", host_of(F.col("url"))).withColumn("_path", path_of(F.col("url")))
             .select("page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), "html")
             .withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules)))
    ruled = named.drop("html")
    verdict = F.col("by_rule.verdict")
    counts = ruled.filter("host != ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(verdict == "allow", 1)).alias("trust"),
        F.count(F.when(verdict == "block", 1)).alias("distrust"))
    seeds = counts.unpivot("host", ["trust", "distrust"], "kind", "_pages").join(counts.select("host", "_n"), "host") \
        .filter("_pages > 0").select("kind", "host", (F.col("_pages") / F.col("_n")).alias("score"))
    links = host_edges(named.filter("host != ''"))
    edges = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    scores = spread(edges, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)).alias("_bad"), F.sum("score").alias("_all"))
    hosts = scores.select(F.col("host").alias("_host"), F.try_divide("_bad", "_all").alias("distrust"))
    return (ruled.join(hosts, F.col("host") == F.col("_host"), "left")
            .select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce(verdict, F.when(F.col("distrust") > block_above, "block").otherwise("allow")).alias("verdict"),
                    "distrust"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every crawled page."""
    return judge(read_table(spark, root, "pages"))
