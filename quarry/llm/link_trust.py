"""URL verdicts from rules and, where none fits, from the host link graph.

Rules judge the urls they fit. A host inherits trust from the hosts that link
to it, starting from those whose urls the rules allow: personalised PageRank
along the links. It inherits distrust from the hosts it links to, starting from
those whose urls the rules block: the chance that a walk along the links ends at
one of them, which does not depend on how many other hosts link there. A host is
blocked if its distrust reaches a threshold. Trust raises that, but not so far that
a host could link to little else than blocked ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import store
from quarry.operators.joins import bounded_broadcast

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host of a url, ASCII letters in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a url without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``: verdict) that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the
    rule's. The rules become one expression, so this is for short lists.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def by_rule(rule: Column, rules: dict[str, str]) -> Column:
    """The verdict of a fitting rule; null without one."""
    return reduce(lambda found, name: found.when(rule == name, F.lit(rules[name])), rules, F.when(F.lit(False), F.lit("")))


def share(verdict: Column, wanted: str) -> Column:
    """The share of rows with the ``wanted`` verdict."""
    return F.avg(F.when(verdict == wanted, 1.0).otherwise(0.0))


def host_links(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Links between different hosts.

    Returns ``source``, ``target``, the number of ``links`` and the shares of
    them whose urls the rules allow and block, ``trust`` and ``distrust``.
    """
    found = pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    url = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = found.select("source", host_of(url).alias("target"), path_of(url).alias("path"))
    links = links.where("source <> target and source <> '' and target <> ''")
    verdict = by_rule(fitting_rule(F.col("target"), F.col("path"), rules), rules)
    links = links.select("source", "target", verdict.alias("verdict"))
    return links.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("links"), share(F.col("verdict"), "allow").alias("trust"), share(F.col("verdict"), "block").alias("distrust")
    )


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Trust and distrust of every host.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``, from 0 to 1. Trust is a
    host's own seed and what the hosts that link to it pass on: each deals its
    damped trust to its links. Distrust is a host's own seed and, for the rest
    up to 1, the damped mean distrust over its links. Stops when no value
    changes by more than ``tolerance``, relative to its size if that is above 1;
    what is passed on shrinks with every round, so it always comes to that.
    """
    forward = links.selectExpr("source as giver", "target as taker", "links", "'trust' as kind")
    backward = links.selectExpr("target as giver", "source as taker", "links", "'distrust' as kind")
    flows = forward.union(backward)
    source = F.when(F.col("kind") == "trust", F.col("giver")).otherwise(F.col("taker"))
    made = links.groupBy("source").agg(F.sum("links").alias("all_links"))
    flows = flows.withColumn("source", source).join(made, "source")
    flows = store(flows.select("giver", "taker", "kind", (F.col("links") / F.col("all_links")).alias("share")), "host-flows")
    own = seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, seed)"))
    linked = flows.select(F.col("taker").alias("host"), "kind", F.lit(0.0).alias("seed"))
    own = store(own.union(linked).groupBy("host", "kind").agg(F.sum("seed").alias("seed")), "host-seeds")
    state = own.withColumn("score", F.col("seed"))
    moving = bool(flows.take(1))
    while moving:
        inflow = flows.join(state, (F.col("giver") == F.col("host")) & (flows.kind == state.kind)).groupBy(
            F.col("taker").alias("host"), flows.kind.alias("kind")
        ).agg(F.sum(F.col("share") * F.col("score")).alias("inflow"))
        before = state.select("host", "kind", F.col("score").alias("before"))
        after = own.join(inflow, ["host", "kind"], "left").join(before, ["host", "kind"])
        room = F.when(F.col("kind") == "trust", 1.0).otherwise(1.0 - F.col("seed"))
        after = after.withColumn("score", F.col("seed") + room * damping * F.coalesce("inflow", F.lit(0.0)))
        after = store(after.select("host", "kind", "seed", "score", (F.abs(F.col("score") - F.col("before")) / F.greatest("score", F.lit(1.0))).alias("change")), "host-scores")
        state = after.drop("change")
        moving = after.agg(F.max("change")).first()[0] > tolerance
    return state.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5, trusted_threshold: float = 0.75, damping: float = 0.85) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``: that of the
    longest fitting rule, or else ``block`` for hosts whose distrust reaches their
    threshold, and ``allow`` for all others, urls without host included. It rises
    from ``threshold`` without trust to ``trusted_threshold`` with a trust of 1 and
    more. A host starts with the shares of its pages that rules allow and
    block, and one without pages with those of the links to it. One that is all
    blocked has a distrust of 1, and hosts that link to nothing else have
    ``damping``, however many they are.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("by_rule", by_rule(F.col("rule"), rules))
    links = store(host_links(pages, rules), "host-links")
    crawled = judged.where("host <> ''").groupBy("host").agg(
        share(F.col("by_rule"), "allow").alias("trust"), share(F.col("by_rule"), "block").alias("distrust")
    )
    mean = [(F.sum(F.col(c) * F.col("links")) / F.sum("links")).alias(c) for c in ("trust", "distrust")]
    linked = links.groupBy(F.col("target").alias("host")).agg(*mean)
    seeds = crawled.union(linked.join(crawled.select("host"), "host", "left_anti"))
    scores = spread(seeds, links, damping)
    own = threshold + (trusted_threshold - threshold) * F.least("trust", F.lit(1.0))
    bad = store(scores.where(F.col("distrust") >= own).select(F.col("host").alias("bad_host")), "blocked-hosts")
    out = judged.join(bounded_broadcast(bad), F.col("host") == F.col("bad_host"), "left")
    by_links = F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")
    return out.select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_links).alias("verdict"))
