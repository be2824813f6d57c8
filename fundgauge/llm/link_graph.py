"""Judge URLs by rules, and where no rule fits, by the company that their host keeps.

Trust flows along the links between hosts from those that the rules allow (Gyongyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust flows against the links from those that they
block (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).

A host vouches for another by linking to it, and also by reprinting its articles. Mirrors and
scrapers rarely link to what they copy, so hyperlinks alone would miss them.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from fundgauge.llm.documents import wrap_rows, unwrap_rows
from fundgauge.operators.skew import salted_join
from fundgauge.session import written

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.85

# Propagation ends once no score moves by more than this in a run of so many steps.
TOLERANCE = 1e-3
_STEPS_PER_ROUND = 6

# The arcs of a hub are joined in slices of about this many.
ARCS_PER_SLICE = 10_000

# By how much distrust must exceed trust. One of two hosts that link to a blocked one gets 0.425.
BLOCK_MARGIN = 0.4

# A shorter article, such as an error message, may be the same on hosts that share nothing else.
MIN_REPRINT_BYTES = 200

_SCORE_KINDS = ["trust", "distrust"]
_NODE_KEY = ("kind", "host")
_ARTICLE_PATTERN = r"(?is)<article[\s>](?:[^<]++|<(?!/article\s*>))*+"
_TAG_PATTERN = r"<[^<>]*+>"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    margin: float = BLOCK_MARGIN,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    links: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    ``pages`` has ``url`` and ``html``; columns named like the results are displaced. ``rules`` maps
    patterns such as ``example.com/news/`` to ``allow`` or ``block``. A rule fits its host and all
    subdomains if the path starts with the rule's. The longest wins, and ``block`` wins a tie.

    A host is seeded with the shares of its pages that the rules allow and block, and these spread
    over ``links`` (``source``, ``target``), by default the pages' :func:`hyperlinks`. Its other
    pages are blocked if its distrust exceeds its trust by ``margin``, and by that share of their
    sum, so that a hub with much of both is not blocked for a slight excess.

    A null URL or one without ``://`` has an empty host and path, takes no part in the graph and is
    allowed. Repeated rows are all judged, and an empty table gives an empty result.
    """
    if not {*rules.values()} <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    host, path = _parse_host_and_path()
    ruled = wrap_rows(
        pages, host=host, path=path, fit=_match_longest_rule(rules, host, path)
    )
    seeds = (
        ruled.filter("host != ''")
        .groupBy("host")
        .agg(
            (count_if(col("fit.verdict") == ALLOW) / count("*")).alias("trust"),
            (count_if(col("fit.verdict") == BLOCK) / count("*")).alias("distrust"),
        )
    )
    links = extract_hyperlinks(pages) if links is None else links

    # Stored, the scores are broadcast if they are small. Otherwise both sides are plain scans, and
    # adaptive execution splits a hot host.
    scores = written(propagate_trust(links, seeds, damping, tolerance))
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    is_suspect = distrust - trust >= margin * greatest(distrust + trust, lit(1.0))
    by_links = when(is_suspect, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        ruled.join(scores, "host", "left"),
        host=col("host"),
        path=col("path"),
        rule=col("fit.rule"),
        verdict=coalesce("fit.verdict", by_links),
        trust=trust,
        distrust=distrust,
    )


def extract_hyperlinks(pages: DataFrame) -> DataFrame:
    """A link from each page's host to every host that its anchors name. Null HTML has none."""
    host, _ = _parse_host_and_path()
    linked = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(host.alias("source"), explode(linked).alias("target"))
    return links.filter("source != ''").withColumn(
        "target", _ascii_lower(col("target"))
    )


def find_reprint_links(
    pages: DataFrame, seen: str = "page_id", min_bytes: int = MIN_REPRINT_BYTES
) -> DataFrame:
    """A link from each host that carries an article to the host on which it was ``seen`` first.

    Articles are the ``<article>`` elements of whole pages, and are equal if their text is, whatever
    the tags. A null in ``seen`` comes last, and a tie goes to the host first in the alphabet. Null
    HTML and pages without a host give no links. Copies are combined by host before the shuffle, and
    an article on n hosts gives n - 1 links.
    """
    host, _ = _parse_host_and_path()
    sighting = struct(isnull(seen), col(seen).alias("seen"), host.alias("target"))
    articles = pages.select(
        sighting.alias("sighting"),
        explode(regexp_extract_all("html", lit(_ARTICLE_PATTERN), 0)).alias("article"),
    )
    text = array(regexp_replace("article", _TAG_PATTERN, ""))
    digest = transform(
        text, lambda t: when(octet_length(t) >= min_bytes, unhex(md5(t)))
    )
    carried = written(
        articles.select("sighting", explode(digest).alias("digest"))
        .filter("digest IS NOT NULL AND sighting.target != ''")
        .groupBy("digest", col("sighting.target").alias("source"))
        .agg(F.min("sighting").alias("sighting"))
    )
    origins = (
        carried.groupBy("digest")
        .agg(F.min("sighting")["target"].alias("target"), count("*").alias("hosts"))
        .filter("hosts > 1")
    )
    linked = salted_join(carried.drop("sighting"), origins, ["digest"], ["source"])
    return linked.filter("source != target").select("source", "target")


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Personalised PageRank of ``trust`` along ``links`` and of ``distrust`` against them.

    ``links`` has ``source`` and ``target``; loops, repeats and nulls are ignored. ``seeds`` and the
    result have ``host``, ``trust`` and ``distrust``. A score is the host's seed plus ``damping``
    times its neighbours' scores, each divided by that neighbour's degree. It is not scaled to a
    sum of 1, so a threshold means the same on a graph of any size. Unreached hosts get no row.

    The arcs are weighted and their hubs salted once. A step is then one join and one aggregate, and
    the scores are stored every few steps, which is all that a lost executor can set them back.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    edges = written(
        links.select("source", "target").filter("source != target").distinct()
    )
    arcs = edges.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)"
    )
    degrees = arcs.groupBy(*_NODE_KEY).agg(count("*").alias("degree"))
    senders = written(
        degrees.withColumn("slices", ceil(col("degree") / ARCS_PER_SLICE))
    )
    arcs = written(
        salted_join(arcs, senders, _NODE_KEY, ["receiver"]).select(
            *_NODE_KEY,
            pmod(xxhash64("receiver"), col("slices")).alias("slice"),
            "receiver",
            (damping / col("degree")).alias("share"),
        )
    )
    seeded = seeds.unpivot("host", _SCORE_KINDS, "kind", "score").filter("score > 0")
    start = written(_sum_scores(seeded, senders.drop("degree")))
    reached = _iterate_until_converged(start, arcs, damping, tolerance).filter(
        "score > 0"
    )
    return reached.groupBy("host").pivot("kind", _SCORE_KINDS).sum("score").fillna(0.0)


def _iterate_until_converged(
    start: DataFrame, arcs: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Take runs of steps until the scores rest, and leap ahead after every second run.

    The gains soon shrink by a steady ratio, so the rest of that series can be added at once (Kamvar
    et al., "Extrapolation Methods for Accelerating PageRank Computations", 2003). Steps lead to the
    same scores from anywhere, and leaps pause whenever they have done worse than steps alone would.
    """
    scores, moved = start, []
    size = F.abs("score")
    totals = [
        F.sum(when(col("kind") == kind, size).otherwise(0)) for kind in _SCORE_KINDS
    ]
    for run in itertools.count():
        earlier = scores
        for _ in range(_STEPS_PER_ROUND):
            scores = _sum_scores(start, _compute_contributions(scores, arcs))
        scores = written(scores)
        gains = _sum_scores(scores, earlier.withColumn("score", -col("score")))
        largest, *by_kind = gains.agg(F.max(size), *totals).first()
        if (largest or 0) <= tolerance:
            return scores
        moved.append(by_kind)
        if run % 2 and sum(by_kind) <= sum(moved[0]) * damping ** (
            _STEPS_PER_ROUND * (run - 1)
        ):
            to_come = (
                when(col("kind") == kind, now / (before - now) if now < before else 0.0)
                for kind, before, now in zip(_SCORE_KINDS, *moved[-2:])
            )
            leap = gains.withColumn("score", col("score") * coalesce(*to_come))
            scores = written(_sum_scores(scores, leap))


def _compute_contributions(scores: DataFrame, arcs: DataFrame) -> DataFrame:
    sent = scores.filter("score > 0").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    arrived = sent.join(arcs, [*_NODE_KEY, "slice"])
    return arrived.selectExpr("kind", "receiver AS host", "score * share AS score")


def _sum_scores(scores: DataFrame, more: DataFrame) -> DataFrame:
    by_node = scores.unionByName(more, allowMissingColumns=True).groupBy(*_NODE_KEY)
    return by_node.agg(F.sum("score").alias("score"), F.max("slices").alias("slices"))


def _parse_host_and_path() -> tuple[Column, Column]:
    url = coalesce("url", lit(""))
    return _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)), regexp_extract(
        url, _URL_PATTERN, 2
    )


def _match_longest_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    fits = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, prefix = rule.partition("/")
        in_domain = concat(lit("."), host).endswith(_ascii_lower(lit(f".{domain}")))
        fit = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        fits.append(when(in_domain & path.startswith(slash + prefix), fit))
    return coalesce(*fits, lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
