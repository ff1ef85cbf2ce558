"""URL rules, and trust spread over links for the hosts that no rule covers.

Rules allow or block a host with its subdomains below a path. Hosts with pages that a rule
allows are seeds of trust, hosts with blocked pages seeds of distrust. Trust flows along
links by personalised PageRank; distrust flows against them, from a page's target to those
who link there. A host that ends up with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged

DAMPING = 0.85
#: Trust and distrust have settled when a round adds less than this, of at most 2, over all hosts.
TOLERANCE = 1e-9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null.

    A rule is a host, a slash and the beginning of a path, such as ``example.org/en/``, with
    the verdict ``allow`` or ``block``; of equally long ones the first counts.
    """
    out = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """``(source, target, weight)``: hosts linked from pages (``host``, ``html``).

    A subdomain also links to the nearest host above it that has pages, since it cannot
    exist without that host's owner.
    """
    targets = F.array_distinct(F.regexp_extract_all(
        F.col(html), F.lit(r"""(?i)<a\s[^>]*href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).withColumn(
        "target", F.translate("target", _UPPER, _LOWER))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("source"), F.posexplode(F.expr(
        "transform(sequence(2, greatest(size(split(host, '[.]')), 2)), "
        "i -> array_join(slice(split(host, '[.]'), i, 1000), '.'))")).alias("at", "target"))
    parents = (above.join(hosts.withColumnRenamed("host", "target"), "target")
               .groupBy("source").agg(F.min_by("target", "at").alias("target")))
    return (links.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
            .union(parents.select("source", "target", F.lit(1.0)))
            .where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def spread_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, allowed, blocked)``, each summing to at
    most 1 over all hosts; hosts that nothing reaches are left out.

    Ends when the scores have settled and neither trust nor distrust reaches another host.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    into = links.groupBy("target").agg(F.sum("weight").alias("into"))
    links = staged(links.join(out, "source").join(into, "target").select(
        "source", "target", (F.col("weight") / F.col("out")).alias("forth"), (F.col("weight") / F.col("into")).alias("back")),
        "host-links")
    total = seeds.agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    seeds = staged(seeds.join(F.broadcast(total)).select(
        "host", F.coalesce(F.try_divide("allowed", "a"), F.lit(0.0)).alias("trust"),
        F.coalesce(F.try_divide("blocked", "b"), F.lit(0.0)).alias("distrust")), "host-seeds")
    start = seeds.select("host", ((1 - DAMPING) * F.col("trust")).alias("trust"), ((1 - DAMPING) * F.col("distrust")).alias("distrust"))
    scores = start
    if links.isEmpty():
        return scores
    zero = F.lit(0.0)
    before = None
    while True:
        forth = links.join(scores, links.source == scores.host).select(
            F.col("target").alias("host"), (DAMPING * F.col("trust") * F.col("forth")).alias("trust"), zero.alias("distrust"))
        back = links.join(scores, links.target == scores.host).select(
            F.col("source").alias("host"), zero.alias("trust"), (DAMPING * F.col("distrust") * F.col("back")).alias("distrust"))
        scores = start.union(forth).union(back).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores = staged(scores, "host-trust")
        # Scores only grow from round to round, and so do the sets of hosts reached.
        state = scores.agg(F.coalesce(F.sum(F.col("trust") + F.col("distrust")), zero), F.count_if(F.col("trust") > 0),
                           F.count_if(F.col("distrust") > 0)).first()
        if before and state[1:] == before[1:] and state[0] - before[0] < TOLERANCE:
            return scores
        before = state


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without ``html``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are few enough to be part of the query. Without a rule the host's trust
    decides; a host that no seed reaches, or an empty one, is allowed. Columns with the
    new names are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    others = [c for c in pages.columns if c not in (*new, html)]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(html).cast("string").alias("html"),
                        host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    is_ = lambda v: F.sum((F.col("match.verdict") == v).cast("double"))
    seeds = (rows.where("match is not null").groupBy("host").agg(is_("allow").alias("allowed"), is_("block").alias("blocked")))
    scores = spread_trust(seeds, host_links(rows.select("host", "html")))
    blocked = scores.where("distrust > trust").select("host", F.lit("block").alias("by_trust"))
    return rows.drop("html").join(blocked, "host", "left").select(
        "row.*", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "by_trust", F.lit("allow")).alias("verdict"))
