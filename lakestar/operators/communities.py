"""Modularity-based community detection using the Louvain method, with local moves and merges applied in parallel.

Moves that individually increase modularity can decrease it when applied together. Such a step is rolled back and
retried with fewer moves, falling back to the single best one, which always improves modularity. Modularity therefore
increases monotonically, and the search converges to a local optimum.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakestar.functions.numbers import sum_or_zero
from lakestar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

# Sample 1 in N eligible proposals on the first, second and third attempts. After that, apply only the best one.
MOVE_SAMPLING_ODDS = (1, 2, 8)

# Defer proposals below this fraction of the best gain, as they are the most likely to be invalidated by other moves.
MIN_GAIN_FRACTION = 0.1


class _Proposal(NamedTuple):
    """The highest modularity gain for one step type (move or merge), and the node or community it applies to."""

    gain: float
    mover: int | None


class _PartitionEvaluation(NamedTuple):
    """A graph partition with its modularity and each node's best proposals: a node ``move`` or community ``merge``."""

    offers: DataFrame
    modularity: float
    best: dict[str, _Proposal]
    gain_of_all_moves: float

    def next_step(self, min_gain: float) -> str | None:
        """Return the next step type, or ``None`` if no proposal gains more than ``min_gain``.

        Merges are irreversible, so a merge takes priority only if it gains more than all moves combined.
        """
        can_move, can_merge = (
            self.best[step].gain > min_gain for step in ("move", "merge")
        )
        if can_merge and (
            not can_move or self.best["merge"].gain > self.gain_of_all_moves
        ):
            return "merge"
        return "move" if can_move else None


def find_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Return each ``node`` with its ``strength``, ``community`` (smallest member id) and the overall ``modularity``.

    Edges (``src``, ``dst``, ``weight``) are treated as undirected, and self-loops are ignored. In the result, neither
    moving one node nor merging two communities increases modularity by more than ``min_gain``.
    """
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    symmetric_edges = (
        edges.filter("src != dst")
        .select(inline(directions), "weight")
        .toDF("node", "neighbour", "weight")
    )
    adjacency, metrics = materialize_with_metrics(
        symmetric_edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        ),
        weight=F.sum("weight"),
    )
    singletons = (
        adjacency.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("community", col("node"))
    )
    total_weight = float(metrics["weight"] or 1)
    current = _evaluate_partition(adjacency, materialize(singletons), total_weight)
    while step := current.next_step(min_gain):
        for sampling_odds in (*MOVE_SAMPLING_ODDS, None):
            candidate = _evaluate_partition(
                adjacency, _apply_proposals(current, step, sampling_odds), total_weight
            )
            if (
                sampling_odds is None
                or candidate.modularity > current.modularity + min_gain / 2
            ):
                break
            delete_materialized(candidate.offers)
        delete_materialized(current.offers)
        current = candidate
    community_labels = current.offers.groupBy("community").agg(
        F.min("node").alias("least_node")
    )
    return current.offers.join(community_labels, "community").select(
        "node",
        "strength",
        col("least_node").alias("community"),
        lit(current.modularity).alias("modularity"),
    )


def _apply_proposals(
    current: _PartitionEvaluation, step: str, sampling_odds: int | None
) -> DataFrame:
    id_col = col("node" if step == "move" else "community")
    best_proposal = current.best[step]
    is_selected = id_col == best_proposal.mover
    if sampling_odds:
        is_sampled = (
            pmod(
                xxhash64(id_col, lit(round(current.modularity, 9))), lit(sampling_odds)
            )
            == 0
        )
        is_selected |= is_sampled & (
            col(f"{step}.gain") > MIN_GAIN_FRACTION * best_proposal.gain
        )
    community = when(is_selected, col(f"{step}.target")).otherwise(col("community"))
    return current.offers.select("node", "strength", community.alias("community"))


def _evaluate_partition(
    adjacency: DataFrame, members: DataFrame, total_weight: float
) -> _PartitionEvaluation:
    members_with_size = members.join(
        members.groupBy("community").agg(
            (F.sum("strength") / total_weight).alias("size")
        ),
        "community",
    )
    targets = members_with_size.select("node", "community", "size").toDF(
        "neighbour", "target", "target_size"
    )
    node_community_weights = (
        adjacency.join(members_with_size, "node")
        .join(targets, "neighbour")
        .groupBy("node", "strength", "community", "size", "target", "target_size")
        .agg((F.sum("weight") / total_weight).alias("pull"))
    )
    weight_to_target = col("pull")
    size = col("size")
    target_size = col("target_size")
    strength_fraction = col("strength") / total_weight
    is_same_community = col("target") == col("community")
    # Only merge communities into larger ones, to prevent two communities from swapping labels.
    is_larger = (target_size > size) | (
        (target_size == size) & (col("target") < col("community"))
    )
    can_move = ~is_same_community & (is_larger | (size > strength_fraction))
    nodes = node_community_weights.groupBy("node", "strength", "community", "size").agg(
        sum_or_zero(when(is_same_community, weight_to_target)).alias("home_pull"),
        F.max(
            when(
                can_move,
                struct(
                    (weight_to_target - strength_fraction * target_size).alias("bond"),
                    "target",
                ),
            )
        ).alias("away"),
    )
    merges = (
        node_community_weights.groupBy("community", "size", "target", "target_size")
        .agg((2 * (F.sum(weight_to_target) - size * target_size)).alias("gain"))
        .groupBy("community")
        .agg(F.max(when(is_larger, struct("gain", "target"))).alias("merge"))
    )
    move_gain = 2 * (
        col("away.bond")
        - (col("home_pull") - strength_fraction * (size - strength_fraction))
    )
    proposals, metrics = materialize_with_metrics(
        nodes.withColumn("move", struct(move_gain.alias("gain"), "away.target")).join(
            merges, "community"
        ),
        modularity=sum_or_zero(col("home_pull") - strength_fraction * size),
        all_moves=sum_or_zero(greatest("move.gain", lit(0))),
        move_gain=F.max("move.gain"),
        move=max_by("node", struct("move.gain", "node")),
        merge_gain=F.max("merge.gain"),
        merge=max_by("community", struct("merge.gain", "community")),
    )
    best_proposals = {
        step: _Proposal(metrics[f"{step}_gain"] or 0.0, metrics[step])
        for step in ("move", "merge")
    }
    return _PartitionEvaluation(
        proposals, metrics["modularity"], best_proposals, metrics["all_moves"]
    )
