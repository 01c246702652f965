"""URL filtering by rules, and by the links between hosts where no rule fits.

Hosts that rules mostly allow are trusted, hosts that they mostly block are
not. Trust flows along links, to the hosts that trusted ones link to.
Distrust flows against them, to the hosts that link to blocked ones. Both are
personalised PageRank over the edges between hosts, and a host that has more
of the second than of the first is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

# (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Share of a rank that moves on along links, and the change of a host's rank at which it counts as settled.
DAMPING, SETTLED, MOST_STEPS = 0.85, 1e-4, 50

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'>\s]+)"""


def lower_ascii(text: str | Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target, links) between different hosts, counted over all pages."""
    return (
        pages.select(url_host(F.col(url_col)).alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(_LINK), 1)).alias("target"))
        .withColumn("target", lower_ascii("target"))
        .where("source != '' and source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from ``seeds`` of (host, trusted).

    A host passes its rank on in proportion to its links; distrust takes
    links the other way round. Every seed starts with a rank of 1, and a part
    of that returns to it at each step, however many seeds there are: hosts
    that aren't linked with each other don't change each other's ranks. Hosts
    that neither kind of rank reaches are left out.
    """
    both = links.select(F.lit(True).alias("trusted"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit(False), "target", "source", "links")
    )
    out = both.groupBy("trusted", "host").agg(F.sum("links").alias("out"))
    edges = materialize(both.join(out, ["trusted", "host"]).select("trusted", "host", "to", (F.col("links") / F.col("out")).alias("part")))
    start = materialize(seeds.select("trusted", "host", F.lit(1.0).alias("rank")))
    ranks = start
    if not edges.isEmpty():
        for _ in range(MOST_STEPS):
            moved = ranks.join(edges, ["trusted", "host"]).select(
                "trusted", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("part")).alias("rank"), F.lit(0.0).alias("old")
            )
            back = start.select("trusted", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"), F.lit(0.0).alias("old"))
            old = ranks.select("trusted", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("old"))
            new = materialize(
                moved.union(back).union(old).groupBy("trusted", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old"))
            )
            change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
            ranks = new.drop("old")
            if change < SETTLED:
                break
    return ranks.groupBy("host").agg(
        F.sum(F.when(F.col("trusted"), F.col("rank")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(~F.col("trusted"), F.col("rank")).otherwise(0.0)).alias("distrust"),
    )


def _share(verdict: str) -> Column:
    return F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    seed_share: float = 0.5,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains of it, if the path starts with
    the rule's; of several that fit, the longest decides. Where none fits,
    ``rule`` is null and the host decides: it is blocked if it has more
    distrust than trust, by the links of all pages. A host is a seed of either
    kind if rules allow, or block, more than ``seed_share`` of its pages.

    Null URLs and those without ``://`` have an empty host and path; no rule
    fits them and they are allowed. Null html has no links. Repeated rows are
    judged alike. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    listed = spark.createDataFrame(
        [(host, len(host + path), path, host + path, verdict) for verdict, host, path in rules],
        "domain string, length int, start string, rule string, verdict string",
    )
    hosts = rows.select("host").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    of_host = (
        hosts.withColumn("domain", F.explode(domains))
        .join(listed, "domain")
        .groupBy("host")
        .agg(F.collect_list(F.struct("length", "start", "rule", "verdict")).alias("rules"))
    )
    fitting = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    ruled = materialize(
        rows.join(of_host, "host", "left").withColumn("fit", fitting).select(
            "id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict")
        )
    )
    seeds = (
        ruled.where("host != ''")
        .groupBy("host")
        .agg(_share("allow").alias("allowed"), _share("block").alias("blocked"))
        .where(F.greatest("allowed", "blocked") > seed_share)
        .select("host", (F.col("allowed") > F.col("blocked")).alias("trusted"))
    )
    ranked = propagate(host_links(pages, url_col, html_col), seeds)
    distrusted = ranked.where("distrust > trust").select("host", F.lit("block").alias("of_host"))
    return ruled.join(distrusted, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "of_host", F.lit("allow")).alias("verdict")
    )


def judge_urls_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all rows of the ``pages`` table."""
    return judge_urls(load_table(spark, folder, "pages"))
