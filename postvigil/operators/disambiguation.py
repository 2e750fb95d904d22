"""Place name disambiguation: select candidate positions so that co-mentioned places are close together.

Two names share an edge weighted by the number of posts that mention both, and the edge scores if their positions are
near. The optimal joint assignment is hard to find, so max-product belief propagation proposes one. It can reassign
several names at once where no single change would improve the score. Local search then refines the proposal, or the
stored positions if they score higher, to a local optimum. A stored position is replaced only for a strict improvement.

The tables are as follows, with option 0 always being the stored position:

* candidates: ``location``, ``option``, ``latitude``, ``longitude``;
* links: ``location``, ``other``, ``posts``, in both directions;
* assignment: ``location``, ``option``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import index_of_max, let, zero_if_null
from postvigil.functions.sphere import distance_km
from postvigil.operators.groups import count_cooccurrences, lookup_join
from postvigil.sources.scratch import Scratch

NEAR_KM = 1000

# Belief propagation stops when its messages converge, or after this many iterations.
BELIEF_PROPAGATION_ITERATIONS = 12

# Score bonus for keeping the stored position. It is less than the weight of one post, so it only breaks ties.
_STORED_POSITION_BONUS = 1 / 1024


def get_candidate_positions(places: DataFrame, geocode_results: DataFrame) -> DataFrame:
    """Return each place's stored position, plus any others in ``geocode_results``, matching names case-insensitively.

    Both inputs have ``location``, coordinates and a ``full_address``, which each candidate retains.
    """
    coord_cols = ["latitude", "longitude"]
    geocoded = geocode_results.groupBy(
        F.lower("location").alias("name"), *coord_cols
    ).agg(F.min("full_address").alias("full_address"))
    matches = (
        places.select("location", F.lower("location").alias("name"))
        .join(geocoded, "name")
        .drop("name")
    )
    alternatives = matches.join(places, ["location", *coord_cols], "left_anti")
    numbered = alternatives.withColumn(
        "option",
        F.row_number().over(Window.partitionBy("location").orderBy(*coord_cols)),
    )
    return places.withColumn("option", F.lit(0)).unionByName(numbered)


def build_co_mention_edges(mentions: DataFrame) -> DataFrame:
    """Build edges in both directions between ``location`` values that share a ``row_id``."""
    names_per_post = (
        mentions.groupBy("row_id")
        .agg(F.collect_set("location").alias("names"))
        .filter(F.size("names") > 1)
    )
    directed_edges = (
        F.struct(F.col(src).alias("location"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    return count_cooccurrences(names_per_post, "names").select(
        F.inline(F.array(*directed_edges)), F.col("both").alias("posts")
    )


def support(
    positions: DataFrame, links: DataFrame, near_km: float = NEAR_KM
) -> DataFrame:
    """Add ``support``, the total weight of edges to nearby places, to ``positions`` (one row per ``location``)."""
    edges_with_coords = _join_edge_endpoints(
        links,
        positions.select("location", F.struct("latitude", "longitude").alias("at")),
        "at",
    )
    nearby_edges = edges_with_coords.filter(
        _is_near(F.col("at"), F.col("other_at"), near_km)
    )
    support_totals = nearby_edges.groupBy("location").agg(
        F.sum("posts").alias("support")
    )
    return positions.join(support_totals, "location", "left").fillna({"support": 0})


def disambiguate_positions(
    candidates: DataFrame,
    links: DataFrame,
    near_km: float = NEAR_KM,
    rounds: int = BELIEF_PROPAGATION_ITERATIONS,
) -> DataFrame:
    """Select one candidate per ``location``. Total support is at least that of the stored positions."""
    with Scratch(candidates.sparkSession) as scratch:
        mrf = _MarkovRandomField(candidates, links, near_km, scratch)
        baseline = mrf.names.select("location", F.lit(0).alias("option"))
        assignment = scratch.keep(
            mrf.improve(max(baseline, mrf.propose(rounds), key=mrf.worth))
        )
    joined = candidates.join(
        assignment.select("location", F.col("option").alias("chosen")),
        "location",
        "left",
    )
    return joined.filter(F.col("option") == zero_if_null("chosen")).drop("chosen")


class _MarkovRandomField:
    """A pairwise Markov random field over ambiguous names. Per-candidate values are arrays indexed by ``option``.

    ``names`` holds the unary potentials in ``base``: each candidate's score from unambiguous names. ``edges`` connects
    ambiguous names in both directions, with the pairwise potentials in ``gains[other_option][option]``.
    """

    def __init__(
        self, candidates: DataFrame, links: DataFrame, near_km: float, scratch: Scratch
    ):
        sorted_candidates = F.sort_array(
            F.collect_list(F.struct("option", "latitude", "longitude"))
        ).alias("spots")
        nodes = scratch.store(candidates.groupBy("location").agg(sorted_candidates))
        self._scratch = scratch

        def pairwise_potentials(other: Column) -> Column:
            return F.transform(
                "spots",
                lambda candidate: F.col("posts")
                * _is_near(candidate, other, near_km).cast("double"),
            )

        edge_potentials = _join_edge_endpoints(links, nodes, "spots").withColumn(
            "gains", F.transform("other_spots", pairwise_potentials)
        )
        edge_potentials = scratch.store(
            edge_potentials.filter(F.size("spots") > 1).select(
                "location", "other", "gains"
            )
        )
        stored_bonus = F.transform(
            "spots",
            lambda candidate: F.when(
                candidate["option"] == 0, _STORED_POSITION_BONUS
            ).otherwise(0.0),
        )
        fixed_potentials = edge_potentials.filter(F.size("gains") == 1).select(
            "location", F.col("gains")[0]
        )
        self.names = scratch.store(
            _sum_arrays_by_location(
                "base",
                nodes.filter(F.size("spots") > 1).select("location", stored_bonus),
                fixed_potentials,
            )
        )
        self.edges = edge_potentials.filter(
            (F.size("gains") > 1) & (F.array_max(F.flatten("gains")) > 0)
        )

    def propose(self, rounds: int) -> DataFrame:
        """Return the assignment found by max-product belief propagation, which is exact on acyclic graphs."""
        zero_message = F.transform(F.col("gains")[0], lambda _: F.lit(0.0))
        beliefs = self.names.toDF("location", "belief")
        messages = self.edges.withColumn("heard", zero_message)
        for _ in range(rounds):
            messages, metrics = self._scratch.store_and_measure(
                self._pass_messages(messages, beliefs), moved=F.max("moved")
            )
            beliefs = self._scratch.store(
                _sum_arrays_by_location(
                    "belief", self.names, messages.select("location", "heard")
                )
            )
            if not metrics["moved"]:
                break
        return beliefs.select("location", index_of_max(F.col("belief")).alias("option"))

    def worth(self, assignment: DataFrame) -> int:
        """Sum the edge weights between nearby places under ``assignment``, excluding pairs of unambiguous names."""
        unary_scores = self.names.join(assignment, "location").select(
            F.floor(F.col("base")[F.col("option")]).alias("posts")
        )
        undirected_edges = _join_edge_endpoints(
            self.edges.filter(F.col("location") < F.col("other")), assignment, "option"
        )
        pairwise_scores = undirected_edges.select(
            F.floor(F.col("gains")[F.col("other_option")][F.col("option")])
        )
        return unary_scores.union(pairwise_scores).agg(F.sum("posts")).first()[0] or 0

    def improve(self, assignment: DataFrame) -> DataFrame:
        """Refine ``assignment`` by local search until no single change improves it.

        Of two adjacent names, only the one with the higher gain can be updated in an iteration.
        """
        while True:
            neighbour_options = lookup_join(
                self.edges, assignment.toDF("other", "option"), ["other"], ["location"]
            )
            scores = _sum_arrays_by_location(
                "values",
                self.names,
                neighbour_options.select("location", F.col("gains")[F.col("option")]),
            )
            gain = F.array_max("values") - F.col("values")[F.col("option")]
            proposals = scores.join(assignment, "location").select(
                "location",
                "option",
                index_of_max(F.col("values")).alias("best"),
                gain.alias("gain"),
            )
            proposals, metrics = self._scratch.store_and_measure(
                proposals, gain=F.max("gain")
            )
            if not metrics["gain"]:
                return proposals
            endpoint_gains = _join_edge_endpoints(
                self.edges.drop("gains"), proposals, "gain"
            )
            deferred = endpoint_gains.filter(
                F.struct("gain", "location") < F.struct("other_gain", "other")
            ).select("location")
            updates = proposals.filter("gain > 0").join(
                deferred.distinct(), "location", "left_anti"
            )
            merged = proposals.drop("best").join(
                updates.select("location", "best"), "location", "left"
            )
            assignment = self._scratch.store(
                merged.select("location", F.coalesce("best", "option").alias("option"))
            )

    @staticmethod
    def _pass_messages(edges: DataFrame, beliefs: DataFrame) -> DataFrame:
        """Run one round of message passing.

        A message holds the sender's best score for each recipient candidate, excluding the recipient's own message.
        """

        def max_marginalize(belief: Column) -> Column:
            return F.transform(
                "gains",
                lambda gains: F.array_max(
                    F.zip_with(belief, gains, lambda a, b: a + b)
                ),
            )

        def normalize(message: Column) -> Column:
            return F.transform(message, lambda value: value - F.array_min(message))

        new_message = let(
            let(F.zip_with("belief", "heard", lambda a, b: a - b), max_marginalize),
            normalize,
        )
        outgoing = lookup_join(edges, beliefs, ["location"], ["other"]).select(
            "other", "location", new_message
        )
        joined = edges.join(
            outgoing.toDF("location", "other", "told"), ["location", "other"]
        )
        has_changed = (F.col("told") != F.col("heard")).alias("moved")
        return joined.select(
            "location", "other", "gains", F.col("told").alias("heard"), has_changed
        )


def _is_near(a: Column, b: Column, near_km: float) -> Column:
    return (
        distance_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
        <= near_km
    )


def _join_edge_endpoints(links: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` onto each edge for its ``location`` endpoint, and as ``other_<column>`` for ``other``."""
    src_attrs = nodes.select("location", column)
    dst_attrs = src_attrs.toDF("other", f"other_{column}")
    return lookup_join(
        lookup_join(links, src_attrs, ["location"], ["other"]),
        dst_attrs,
        ["other"],
        ["location"],
    )


def _sum_arrays_by_location(
    output_col: str, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Union two DataFrames of (location, array) rows and sum the arrays element-wise per location."""
    exploded = (
        left.union(right)
        .toDF("location", "values")
        .select("location", F.posexplode("values"))
    )
    sums = exploded.groupBy("location", "pos").agg(F.sum("col").alias("total"))
    return sums.groupBy("location").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
            output_col
        )
    )
