"""URL verdicts from rules and from trust that spreads over the host graph.

Explicit rules decide first: the longest rule whose host is the URL's host or a parent domain
and whose path starts the URL's path. Every other URL takes its host's verdict. Trust starts at
hosts with allowed pages and follows links; distrust starts at hosts with blocked pages and
follows links backwards, since a site that links to bad sites is suspect. Both are personalised
PageRank over host edges: hyperlinks between pages, and a tie between a host and its parent
domain, which the same owner runs. Scores fall with every link, but a host is judged by the ratio of
its two scores, so they are worked out until they stand still for the farthest hosts as well.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import documents, written

# (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
TOLERANCE = 1e-6  # share of its score by which no host may still change
ROUNDS = 8  # between two writes of the scores
LEAST = 1e-300  # below this, doubles lose their precision
BLOCK_ABOVE = 0.75


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as struct(verdict, rule); null where none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(*(
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(prefix),
               F.struct(F.lit(verdict).alias("verdict"), F.lit(name + prefix).alias("rule")))
        for verdict, name, prefix in ordered))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight) between hosts; each host's weights sum to one.

    Links are counted per pair of hosts before anything is joined, so a host with a third of
    all pages adds one row per neighbour. The tie with the parent domain runs both ways.
    """
    links = (pages.select("host", F.explode(F.regexp_extract_all(
        F.col("html"), F.lit(r"(?i)href\s*=\s*[\"']?([a-z]+://[^\"'\s>]+)"), F.lit(1)))
        .alias("target")).select(F.col("host").alias("src"), host_of(F.col("target")).alias("dst")))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    ties = pages.select("host", parent.alias("parent")).distinct().where("parent != ''")
    pairs = (links.unionByName(ties.select(F.col("host").alias("src"), F.col("parent").alias("dst")))
             .unionByName(ties.select(F.col("parent").alias("src"), F.col("host").alias("dst")))
             .where("src != '' and dst != '' and src != dst")
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("n")))
    total = pairs.groupBy("src").agg(F.sum("n").alias("total"))
    return pairs.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("weight"))


def spread(flows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank (kind, host, score) from ``seeds`` (kind, host, seed).

    ``flows`` (kind, host, target, weight) say where each kind of score goes. Scores only grow from
    round to round; the last round is the one after which none grows by more than TOLERANCE.
    """
    start = seeds.where("seed > 0").select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
    rank = start = written(start, "seeds")
    while True:
        new = rank
        for _ in range(ROUNDS):
            moved = flows.join(new, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"),
                (F.col("score") * F.col("weight") * DAMPING).alias("score"))
            new = (moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
                   .where(F.col("score") > LEAST))
        new = written(new, "host-scores")
        before = rank.select("kind", "host", F.col("score").alias("before"))
        grown = F.col("score") - F.coalesce("before", F.lit(0.0)) > TOLERANCE * F.col("score")
        if new.join(before, ["kind", "host"], "left").where(grown).isEmpty():
            return new
        rank = new


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's distrust for every page.

    A null URL, or one without ``://``, has an empty host and path; like every page of a host
    that neither trust nor distrust reaches, it is allowed.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"), "html")
    judged = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    edges = written(host_edges(parsed), "host-edges")
    hosts = written(judged.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("match.verdict") == "allow", 1.0).otherwise(0.0)).alias("allowed"),
        F.avg(F.when(F.col("match.verdict") == "block", 1.0).otherwise(0.0)).alias("blocked")),
        "hosts")
    backwards = edges.groupBy("dst").agg(F.sum("weight").alias("total")).join(edges, "dst")
    flows = written(
        edges.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("target"), "weight")
        .unionByName(backwards.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"),
                                      F.col("src").alias("target"), (F.col("weight") / F.col("total")).alias("weight"))),
        "flows")
    seeds = (hosts.select(F.lit("trust").alias("kind"), "host", F.col("allowed").alias("seed"))
             .unionByName(hosts.select(F.lit("distrust").alias("kind"), "host", F.col("blocked").alias("seed"))))
    distrust = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0))
    scores = spread(flows, seeds).groupBy("host").agg((distrust / F.sum("score")).alias("distrust"))
    return (judged.drop("html").join(scores, "host", "left")
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.when(F.col("distrust") > BLOCK_ABOVE, "block")
                               .otherwise("allow")).alias("verdict"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-or-block verdict for the URL of every page in the folder."""
    return filter_urls(documents(spark, data_dir, "pages"))
