"""Connected components and PageRank as iterative joins, truncating lineage between passes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup, union_all
from cartlake.workspace import release_materialized, materialize

STEPS_PER_PASS = 6
NODES_PER_RELAY = 1 << 16

# Real nodes have ids above the hub's, and relay nodes have ids below it.
_HUB_NODE_ID = -1

# The hub's self-loop retains most of its mass each step, which damps oscillation through it.
_HUB_EXIT_PROBABILITY = 0.25


def build_star_edges(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Link each node to its `anchor`, the minimum node with the same keys.

    This gives the same connectivity as linking all pairs that share a key, with one edge per node.
    """
    anchors = df.groupBy(*keys).agg(
        F.min(node_col).alias("anchor"), F.max(node_col).alias("_last")
    )
    shared_keys = anchors.where(F.col("anchor") != F.col("_last")).drop("_last")
    return lookup(df, shared_keys, keys).where(F.col(node_col) != F.col("anchor"))


def connected_components(nodes: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add column `name` to `nodes`, holding the minimum node id in each node's component.

    `nodes` is keyed by its first column, and `edges` has two columns. Alternating large-star and
    small-star steps contract every component to a star in a number of passes that grows with the
    logarithm of its size, not with its diameter (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014).
    """
    oriented_edges = edges.dropna().select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    current_edges = materialize(
        oriented_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release_materialized(previous_edges)
    node_col = nodes.columns[0]
    labelled = nodes.join(
        current_edges.select("high", "low").toDF(node_col, name), node_col, "left"
    )
    return labelled.withColumn(name, F.coalesce(name, node_col))


def _find_min_neighbours(edges: DataFrame, end: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(end, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum lower neighbour, if any."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("leaf")
    )
    return degrees.where("leaf AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add `in_weight`, `out_weight` and the PageRank `score` to `nodes`, keyed by the first column.

    `edges` has `source`, `target` and a positive `weight`. Iterates until the L1 change in the
    scores is below `tolerance`.

    Teleportation is routed through a virtual hub node instead of being added as a global sum. This
    preserves the relative scores of the real nodes and reduces a step to one join and one
    aggregation, so several steps run as one query. The hub fans out through relay nodes to avoid a
    hot join key with an edge to every node.
    """
    key = nodes.columns[0]
    edges = materialize(edges)
    for endpoint_col, weight_col in (("target", "in_weight"), ("source", "out_weight")):
        weights = edges.groupBy(endpoint_col).agg(F.sum("weight")).toDF(key, weight_col)
        nodes = nodes.join(weights, key, "left").fillna(0, weight_col)
    # Materialize the generated ids before use, so a task retry can't change them.
    nodes = materialize(nodes.withColumn("_node", F.monotonically_increasing_id()))
    node_count, non_dangling_count = nodes.agg(
        F.count("*"), F.count_if(F.col("out_weight") > 0)
    ).first()
    if node_count == 0:
        return nodes.drop("_node").withColumn("score", F.lit(0.0))

    transitions = materialize(_build_transitions(nodes, edges, node_count, damping))
    initial_mass = _initialize_mass(
        nodes,
        transitions,
        node_count,
        jumping=1 - damping * non_dangling_count / node_count,
    )
    mass, real_node_mass = _iterate_until_converged(
        transitions, initial_mass, tolerance
    )
    release_materialized(edges, transitions)
    scores = mass.select("_node", (F.col("mass") / real_node_mass).alias("score"))
    return nodes.join(scores, "_node").drop("_node")


def _initialize_mass(
    nodes: DataFrame, moves: DataFrame, size: int, jumping: float
) -> DataFrame:
    """Return the initial `mass`, which is uniform over the real nodes.

    The hub and relays get their steady-state mass for the teleport probability `jumping`.
    """
    real_node_mass = 1 / (1 + jumping + jumping / _HUB_EXIT_PROBABILITY)
    hub_transitions = moves.where(F.col("_node") == _HUB_NODE_ID)
    share = F.when(F.col("_next") == _HUB_NODE_ID, 1.0).otherwise(F.col("chance"))
    virtual_node_mass = hub_transitions.select(
        "_next", share * (real_node_mass * jumping / _HUB_EXIT_PROBABILITY)
    )
    return nodes.select("_node", F.lit(real_node_mass / size).alias("mass")).union(
        virtual_node_mass
    )


def _propagate_mass(moves: DataFrame, mass: DataFrame) -> DataFrame:
    """Return each node's `mass` after `STEPS_PER_PASS` power iteration steps."""
    # Spark would infer this filter for all steps but the last. Adding it lets all reuse one shuffle.
    moves = moves.where(F.col("_next").isNotNull())
    for _ in range(STEPS_PER_PASS):
        inflows = lookup(moves, mass, "_node").groupBy(F.col("_next").alias("_node"))
        mass = inflows.agg(F.sum(F.col("mass") * F.col("chance")).alias("mass"))
    return mass


def _iterate_until_converged(
    moves: DataFrame, first: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Iterate until the L1 residual is below `tolerance`; return `mass` and its sum on real nodes.

    Uses Anderson acceleration: each pass starts from the combination of the last two results that
    minimizes the residual (Anderson, "Iterative Procedures for Nonlinear Integral Equations", 1965).
    If a pass fails to halve the residual, all later passes fall back to plain power iteration,
    which always converges.
    """
    mass = F.col("mass")
    residual = F.col("shift")
    residual_delta = F.col("shift") - F.col("last_shift")
    state = materialize(first.withColumns({"shift": F.lit(0.0), "last_mass": mass}))
    l1_norms, mixing_weight = [], 0.0
    while not l1_norms or l1_norms[-1] >= tolerance:
        start = state.select(
            "_node", mass + mixing_weight * (F.col("last_mass") - mass), mass, residual
        )
        start = start.toDF("_node", "start", "last_mass", "last_shift")
        propagated = _propagate_mass(
            moves, start.select("_node", F.col("start").alias("mass"))
        )
        propagated = propagated.join(start, "_node", "left").fillna(
            0.0, start.columns[1:]
        )
        previous_state = state
        state = materialize(propagated.withColumn("shift", mass - F.col("start")))
        release_materialized(previous_state)
        l1_norm, real_node_mass, optimal_weight = state.agg(
            F.sum(F.abs(residual)),
            F.sum(F.when(F.col("_node") > _HUB_NODE_ID, mass)),
            F.try_divide(
                F.sum(residual * residual_delta), F.sum(residual_delta * residual_delta)
            ),
        ).first()
        l1_norms.append(l1_norm)
        should_accelerate = len(l1_norms) > 1 and all(
            new < old / 2 for old, new in pairwise(l1_norms)
        )
        mixing_weight = optimal_weight if should_accelerate and optimal_weight else 0.0
    return state, real_node_mass


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, size: int, damping: float
) -> DataFrame:
    """Return the transition probability (`chance`) from each `_node` to `_next`."""
    key, hub = nodes.columns[0], F.lit(_HUB_NODE_ID)
    sources = nodes.select(F.col(key).alias("source"), "_node", "out_weight")
    targets = nodes.select(F.col(key).alias("target"), F.col("_node").alias("_next"))
    indexed_edges = lookup(lookup(edges, sources, "source"), targets, "target")
    relay_id = hub - 1 - F.call_function("div", "_node", F.lit(NODES_PER_RELAY))
    node_relays = nodes.select("_node", relay_id.alias("_relay"))
    relay_sizes = node_relays.groupBy("_relay").count()
    transitions = [
        indexed_edges.select(
            "_node", "_next", damping * F.col("weight") / F.col("out_weight")
        ),
        nodes.select(
            "_node", hub, F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
        ),
        relay_sizes.select(
            hub, "_relay", _HUB_EXIT_PROBABILITY * F.col("count") / size
        ),
        node_relays.join(relay_sizes, "_relay").select(
            "_relay", "_node", 1 / F.col("count")
        ),
        nodes.sparkSession.range(1, numPartitions=1).select(
            hub, hub, F.lit(1 - _HUB_EXIT_PROBABILITY)
        ),
    ]
    return union_all(df.toDF("_node", "_next", "chance") for df in transitions)
