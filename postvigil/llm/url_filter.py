"""URL filtering by explicit rules, falling back to the host's reputation in the link graph.

The rules also provide the seeds. Trust propagates from allowed hosts along outgoing links using personalised PageRank.
Distrust propagates from blocked hosts along reversed links, to the hosts that link to them. Crawlers usually skip
blocked hosts, so hosts that appear only as link targets are seeded too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import column_named, let, zero_if_null
from postvigil.operators.groups import lookup_join, salted_lookup_join, sum_per_key
from postvigil.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "verdict string, host string, path string"

DAMPING, TOLERANCE = 0.85, 1e-3

# A host is blocked if its distrust exceeds its trust and meets this threshold. A fully blocked host is seeded with 1.
MIN_DISTRUST = 0.1

_VERDICT_BY_SCORE = {"trust": ALLOW, "distrust": BLOCK}
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    damping: float = DAMPING,
    min_distrust: float = MIN_DISTRUST,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages`` (``url``, ``html``).

    ``rules`` has the schema ``RULE_COLUMNS``. A rule matches its host and all subdomains by path prefix. The longest
    match takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and the host's scores
    determine the verdict, which defaults to allow. A host's seed scores are the fractions of its pages that the rules
    allow and block; a host without pages is evaluated on the path ``/``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no links. A rule
    without a host or verdict is ignored, and one without a path matches any path. Duplicate pages are preserved.
    """
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    # Many pages may have the same URL, or a null one, so hash the other columns too when salting a skewed host.
    row_key = F.hash(
        F.struct(*map(column_named, pages.drop("html").columns)).cast("string")
    ).alias("row_key")
    parsed_pages = pages.select(
        host.alias("host"), path.alias("path"), row_key, F.struct("*").alias("page")
    )
    with Scratch(pages.sparkSession) as scratch:
        links = scratch.store(
            extract_host_links(parsed_pages.select("host", "page.html"))
        )
        host_refs = parsed_pages.select("host", F.lit(True).alias("crawled")).union(
            links.select("target", F.lit(False))
        )
        hosts = scratch.store(
            host_refs.groupBy("host").agg(F.bool_or("crawled").alias("crawled"))
        )
        host_rules = scratch.keep(scratch.store(_get_rules_per_host(hosts, rules)))
        uncrawled_roots = hosts.filter(~F.col("crawled")).select(
            "host", F.lit("/"), F.lit(0)
        )
        urls = parsed_pages.drop("page").union(uncrawled_roots)
        scores = scratch.keep(
            propagate_trust(
                links,
                _compute_seed_scores(_with_matching_rule(urls, host_rules)),
                damping,
                tolerance,
            )
        )

    pages_with_rule = _with_matching_rule(parsed_pages, host_rules)
    scored_pages = lookup_join(pages_with_rule, scores, ["host"], ["row_key"]).fillna(
        dict.fromkeys(_VERDICT_BY_SCORE, 0.0)
    )
    is_distrusted = (F.col("distrust") > F.col("trust")) & (
        F.col("distrust") >= min_distrust
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    added_cols = ["host", "path", "rule", "verdict", *_VERDICT_BY_SCORE]
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return scored_pages.select(
        *passthrough_cols, "host", "path", "fitting.rule", verdict, *_VERDICT_BY_SCORE
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``host``, ``target``) edges from the anchor tags in ``html``, excluding self-links."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)))
    )
    links = pages.select("host", targets.alias("target")).withColumn(
        "target", _lower_ascii(F.col("target"))
    )
    return links.filter(
        (F.col("host") != "") & (F.col("host") != F.col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds``, which has the same columns.

    Each score is a personalised PageRank that restarts at the seeds, including from dangling nodes, scaled to sum to
    the seed total. Each iteration propagates only the residual from the previous one, and iteration stops once the
    residual is at most ``tolerance`` times the seed total. ``links`` is read more than once.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    node_keys = ["side", "host"]
    total_aggs = {
        f"{side}_{column}": zero_if_null(
            F.sum(F.when(F.col("side") == side, F.col(column)))
        )
        for side in _VERDICT_BY_SCORE
        for column in ("visits", "arrived")
    }
    with Scratch(links.sparkSession) as scratch:
        edges = links.select(F.lit("trust").alias("side"), "host", "target").union(
            links.select(F.lit("distrust"), "target", "host")
        )
        edges_with_degree = scratch.store(
            salted_lookup_join(
                edges, edges.groupBy(*node_keys).count(), node_keys, ["target"]
            )
        )
        initial_state = seeds.unpivot(
            "host", list(_VERDICT_BY_SCORE), "side", "visits"
        ).filter(F.col("visits") > 0)
        initial_state = initial_state.select(
            *node_keys, "visits", F.col("visits").alias("arrived")
        )
        state, seed_totals = scratch.store_and_measure(initial_state, **total_aggs)
        totals = seed_totals
        while any(
            totals[f"{side}_arrived"] > tolerance * seed_totals[f"{side}_visits"]
            for side in _VERDICT_BY_SCORE
        ):
            contrib = damping * F.col("arrived") / F.col("count")
            active_edges = lookup_join(
                edges_with_degree,
                state.filter(F.col("arrived") > 0),
                node_keys,
                ["target"],
            ).filter(contrib.isNotNull())
            combined = state.withColumn("arrived", F.lit(0.0)).union(
                active_edges.select("side", "target", contrib, contrib)
            )
            next_state, totals = scratch.store_and_measure(
                sum_per_key(combined, node_keys), **total_aggs
            )
            scratch.release(state)
            state = next_state
        scale = {
            side: seed_totals[f"{side}_visits"] / (totals[f"{side}_visits"] or 1)
            for side in _VERDICT_BY_SCORE
        }
        scores = [
            (total_aggs[f"{side}_visits"] * scale[side]).alias(side)
            for side in _VERDICT_BY_SCORE
        ]
        return scratch.keep(scratch.store(state.groupBy("host").agg(*scores)))


def _with_matching_rule(urls: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Add ``fitting``: the host's highest-priority rule that matches ``path``, or null."""
    matching_rule = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    return lookup_join(urls, host_rules, ["host"], ["row_key"]).withColumn(
        "fitting", matching_rule
    )


def _compute_seed_scores(urls_with_rule: DataFrame) -> DataFrame:
    fractions = [
        F.avg(F.col("fitting.verdict").eqNullSafe(verdict).cast("int"))
        for verdict in _VERDICT_BY_SCORE.values()
    ]
    return (
        urls_with_rule.groupBy("host").agg(*fractions).toDF("host", *_VERDICT_BY_SCORE)
    )


def _get_rules_per_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, in descending priority order."""

    def domain_suffixes(labels: Column) -> Column:
        return F.transform(
            labels,
            lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
        )

    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).fillna({"path": ""})
    rules = rules.select(_lower_ascii(F.col("host")).alias("domain"), "path", "verdict")
    host_domains = hosts.select(
        "host", F.explode(let(F.split("host", r"\."), domain_suffixes)).alias("domain")
    )
    rule_name = F.concat("domain", "path")
    sortable_rule = F.struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    sorted_rules = F.sort_array(F.collect_set(sortable_rule), asc=False)
    return (
        lookup_join(host_domains, rules, ["domain"], ["host"])
        .dropna()
        .groupBy("host")
        .agg(sorted_rules.alias("rules"))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
