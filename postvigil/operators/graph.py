"""Iterative graph algorithms implemented as repeated joins. Intermediate state is checkpointed to scratch storage."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null
from postvigil.operators.groups import sum_per_key
from postvigil.operators.sizing import broadcast_if_small
from postvigil.sources.scratch import Scratch

# Number of PageRank iterations to run in one query before checkpointing the state and checking for convergence.
STEPS_PER_BATCH = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` must contain each (``a``, ``b``) pair in both directions. Each iteration contracts every node into
    the node with the smallest hash among itself and its neighbours. The hashes change on every iteration, so even
    a long chain converges in a logarithmic number of iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges.select("a", "b"))
        members = edges.select(F.col("a").alias("node"), "a").distinct()
        for iteration in itertools.count():
            candidates = edges.select("a", F.explode(F.array("a", "b")).alias("target"))
            min_hash_target = F.min_by(
                "target", F.struct(F.xxhash64("target", F.lit(iteration)), "target")
            )
            targets = candidates.groupBy("a").agg(min_hash_target.alias("target"))
            members = members.join(targets, "a", "left").select(
                "node", F.coalesce("target", "a").alias("a")
            )
            contracted = edges.join(targets.toDF("a", "new_a"), "a").join(
                targets.toDF("b", "new_b"), "b"
            )
            remaining_edges = (
                contracted.select("new_a", "new_b")
                .toDF("a", "b")
                .filter("a != b")
                .distinct()
            )
            edges, metrics = scratch.store_and_measure(
                remaining_edges, links=F.count("*")
            )
            if not metrics["links"]:
                break
        labels = members.groupBy("a").agg(F.min("node").alias("component"))
        return scratch.keep(
            scratch.store(members.join(labels, "a").select("node", "component"))
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from (``source``, ``target``, ``weight``) edges.

    Every node must appear as a source; dangling nodes do so with weight 0. Teleportation is routed through a
    virtual hub (the null node), so each iteration is one join and one sum, with no global aggregation. ``edges`` is
    read more than once.
    """
    outgoing = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    num_nodes = max(outgoing.count(), 1)
    hub = F.lit(None)
    weighted_edges = edges.filter(F.col("weight") > 0).join(outgoing, "source")
    transitions = (
        weighted_edges.select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("chance"),
        )
        .union(
            outgoing.select(
                "source", hub, F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
            )
        )
        # The hub has a self-loop. Without it, scores would oscillate forever between the hub and dangling nodes.
        .union(outgoing.select(hub, "source", F.lit(0.75 / num_nodes)))
        .union(outgoing.limit(1).select(hub, hub, F.lit(0.25)))
    )
    with Scratch(edges.sparkSession) as scratch:
        transitions = broadcast_if_small(scratch.store(transitions))
        state = scratch.store(
            outgoing.select(
                F.col("source").alias("node"), F.lit(1 / num_nodes).alias("score")
            )
        )
        while True:
            scores = state.select("node", "score")
            for _ in range(STEPS_PER_BATCH):
                joined = sum_per_key(scores, ["node"]).join(
                    transitions, F.col("node").eqNullSafe(F.col("source"))
                )
                scores = joined.select(
                    F.col("target").alias("node"),
                    (F.col("score") * F.col("chance")).alias("score"),
                )
            deltas = scores.withColumn("change", F.col("score")).union(
                state.select("node", F.lit(0.0), -F.col("score"))
            )
            next_state, metrics = scratch.store_and_measure(
                sum_per_key(deltas, ["node"]),
                moved=zero_if_null(F.sum(F.abs("change"))),
                outside_hub=F.sum(F.when(F.col("node").isNotNull(), F.col("score"))),
            )
            scratch.release(state)
            state = next_state
            if metrics["moved"] < tolerance:
                normalized_score = F.col("score") / (metrics["outside_hub"] or 1)
                return (
                    scratch.keep(state)
                    .dropna()
                    .select("node", normalized_score.alias("score"))
                )
