"""URL verdicts from rules and from trust that spreads over the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.plans.session import ensure_checkpoint_dir

DAMPING = 0.85
#: Share of its own score by which a host may still grow when the rounds end.
TOLERANCE = 1e-6
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) on a host, its subdomains and a path's beginning, as in ``example.org/es/``."""

    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        own, _, rest = self.address.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{rest}")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty for null or without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def host_edges(pages: DataFrame) -> DataFrame:
    """``source, target, weight``: links between different hosts, counted, from ``host, html``."""
    targets = F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda t: F.translate(t, _UPPER, _LOWER))
    return (pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("weight")))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank ``host, score`` over ``edges``, restarting at ``seeds`` (``host``), which share a weight of 1.

    Each round passes on what the last one added, and the rounds end when no
    host's score grows by more than TOLERANCE of itself.  That holds for small
    scores as for large ones, so neither the number of seeds nor the distance
    from them changes the order of two scores.  A round is a join and a sum
    over host pairs and is cut off by a checkpoint.
    """
    count = seeds.count()
    start = F.lit((1 - DAMPING) / max(count, 1))
    out = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = edges.join(out, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    scores = seeds.select("host", start.alias("score"), start.alias("added")).checkpoint()
    while not scores.where(F.col("added") > TOLERANCE * F.col("score")).isEmpty():
        moved = scores.where("added > 0").join(shares, scores.host == shares.source).select(
            F.col("target").alias("host"), F.lit(0.0).alias("score"), (DAMPING * F.col("added") * F.col("share")).alias("added"))
        scores = scores.select("host", "score", F.lit(0.0).alias("added")).union(moved).groupBy("host").agg(
            (F.sum("score") + F.sum("added")).alias("score"), F.sum("added").alias("added")).checkpoint()
    return scores.drop("added")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust`` to ``pages`` (``url, html``), without ``html``.

    The longest rule that fits decides.  Other pages get the verdict of their
    host: hosts whose pages the rules mostly allow are seeds of trust, which
    follows links; hosts mostly blocked are seeds of distrust, which runs
    against the links, to those that link there.  A host is blocked if its
    distrust exceeds its trust, so a host that neither reaches is allowed,
    as are null or broken urls.  ``rules`` become one expression; some
    hundreds are fine.  Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    ordered = sorted(rules, key=lambda r: (-len(r.address), r.verdict == "allow", r.address))
    fitting = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")),
                                  F.struct(F.lit(r.address).alias("address"), F.lit(r.verdict).alias("verdict")))
                           for r in ordered], F.lit(None).cast("struct<address:string,verdict:string>"))
    judged = (pages.withColumns({"host": host, "path": path}).withColumn("_rule", fitting)
              .withColumns({"rule": F.col("_rule.address"), "_verdict": F.col("_rule.verdict")}).drop("_rule"))
    votes = judged.groupBy("host").agg(F.count_if(F.col("_verdict") == "allow").alias("allowed"),
                                       F.count_if(F.col("_verdict") == "block").alias("blocked"))
    edges = host_edges(judged).checkpoint()
    trust = spread(edges, votes.where("allowed > blocked"))
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = spread(back, votes.where("blocked > allowed"))
    hosts = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
    scored = judged.drop("html").join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("_verdict", own)).drop("_verdict")
