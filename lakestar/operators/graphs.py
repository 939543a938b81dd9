"""Graph algorithms implemented as iterative joins over an edge list with ``src`` and ``dst`` columns.

Each runs until convergence. State is checkpointed to shared storage between passes, and only scalar metrics are
collected to the driver.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from lakestar.operators.lookup import look_up
from lakestar.sources.scratch import (
    BucketSpec,
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

# Virtual node that routes PageRank's random jumps. It cannot collide with a 32-bit id.
TELEPORT_NODE = -(2**62)
PAGERANK_STEPS_PER_PASS = 12
HOPS_PER_PASS = 3


def resolve_roots(forest: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Replace the parent of each ``node``, given in the ``root`` column, with the root of its tree.

    Uses pointer jumping: each pass follows the previous pass's pointers, so the distance covered grows exponentially.
    Resolved nodes are skipped in later passes. A forest stored in ``buckets`` is never shuffled and keeps the bucket
    key, which must be the same for all nodes of a tree.
    """
    resolved = []
    unresolved = forest
    bucket_key = buckets.key if buckets else ()
    while True:
        for _ in range(HOPS_PER_PASS):
            unresolved = look_up(
                unresolved.drop("moved"),
                forest,
                "root",
                "node",
                {"root": "above"},
                bucket_key,
            )
            unresolved = unresolved.selectExpr(
                *bucket_key,
                "node",
                "coalesce(above, root) AS root",
                "above IS NOT NULL AS moved"
            )
        updated, metrics = materialize_with_metrics(
            unresolved, buckets, moved=count_if("moved")
        )
        forest = reduce(DataFrame.unionByName, [*resolved, updated]).drop("moved")
        if not metrics["moved"]:
            return forest
        resolved.append(updated.filter("NOT moved"))
        unresolved = updated.filter("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Roots themselves are omitted.

    Each pass attaches every node to its smallest neighbour, contracts the resulting trees and continues with the edges
    between trees. The number of passes is logarithmic in the length of the longest chain.
    """
    roots, checkpoints = None, []
    while True:
        oriented = edges.select(
            greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
        )
        edges, metrics = materialize_with_metrics(
            oriented.filter("src != dst").distinct(), edges=count("*")
        )
        _replace_checkpoint(checkpoints, edges)
        parents = edges.groupBy(col("src").alias("node")).agg(
            F.min("dst").alias("root")
        )
        if not metrics["edges"]:
            return parents if roots is None else roots
        roots = resolve_roots(parents if roots is None else roots.unionByName(parents))
        for endpoint in ("src", "dst"):
            edges = look_up(edges, roots, endpoint, "node", {"root": "root"})
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node``. Edges must be distinct, with 32-bit ids and a positive ``weight``.

    Random jumps go through a virtual teleport node, so each step is one join and one sum, with no global aggregate for
    dangling nodes. Dropping that node and renormalizing gives exactly PageRank. ``edges`` is scanned several times.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    transitions = materialize(_build_transition_probabilities(edges, nodes, damping))
    scores = transitions.filter(col("node") == TELEPORT_NODE).select(
        col("dst").alias("node"), col("chance").alias("score")
    )
    checkpoints = []
    while True:
        for _ in range(PAGERANK_STEPS_PER_PASS):
            previous = scores
            contributions = previous.join(transitions, "node").groupBy(
                col("dst").alias("node")
            )
            scores = contributions.agg(
                F.sum(col("score") * col("chance")).alias("score")
            )
        compared = scores.join(previous.withColumnRenamed("score", "previous"), "node")
        scores, metrics = materialize_with_metrics(
            compared,
            change=F.sum(F.abs(col("score") - col("previous"))),
            on_nodes=F.sum(when(col("node") != TELEPORT_NODE, col("score"))),
        )
        _replace_checkpoint(checkpoints, scores)
        scores = scores.drop("previous")
        if (metrics["change"] or 0) < tolerance:
            node_scores = scores.filter(col("node") != TELEPORT_NODE)
            return node_scores.select(
                col("node").cast("int"),
                (col("score") / metrics["on_nodes"]).alias("score"),
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the all-pairs shortest path ``cost``, excluding self-pairs. Edges must be distinct, with positive cost.

    Each pass extends the newly improved paths with all known paths, doubling the number of edges covered.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = edges.filter("src != dst").select(
        "src", "dst", "cost", lit(True).alias("improved")
    )
    checkpoints = []
    while True:
        # The join has a large fan-out, so its input size is a poor guide to the partition count it needs.
        prefixes = (
            paths.filter("improved")
            .repartition(num_partitions, "src")
            .toDF("src", "via", "head_cost", "improved")
        )
        suffixes = paths.select(col("src").alias("via"), "dst", "cost")
        extended = prefixes.join(suffixes, "via").select(
            "src", "dst", (col("head_cost") + col("cost")).alias("cost")
        )
        known = paths.select("src", "dst", "cost", col("cost").alias("known_cost"))
        shortest = (
            known.unionByName(extended.filter("src != dst"), allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known_cost"))).alias("improved"),
            )
        )
        paths, metrics = materialize_with_metrics(
            shortest, improved=count_if("improved")
        )
        _replace_checkpoint(checkpoints, paths)
        if not metrics["improved"]:
            return paths.drop("improved")


def _replace_checkpoint(checkpoints: list[DataFrame], latest: DataFrame) -> None:
    """Delete earlier checkpoints and keep only the latest."""
    while checkpoints:
        delete_materialized(checkpoints.pop())
    checkpoints.append(latest)


def _build_transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the probability (``chance``) of each transition from ``node`` to ``dst``."""
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    edge_transitions = edges.join(out_weights, col("src") == col("node")).select(
        "node", "dst", (damping * col("weight") / col("outflow")).alias("chance")
    )
    teleport_probability = when(isnull("outflow"), 1.0).otherwise(1 - damping)
    to_teleport = nodes.join(out_weights, "node", "left").select(
        "node", lit(TELEPORT_NODE), teleport_probability
    )
    # A self-loop with probability 0.5 on the teleport node prevents oscillation without changing the result.
    from_teleport = nodes.select(
        lit(TELEPORT_NODE), "node", lit(0.5 / max(nodes.count(), 1))
    )
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        lit(TELEPORT_NODE), lit(TELEPORT_NODE), lit(0.5)
    )
    return edge_transitions.union(to_teleport).union(from_teleport).union(self_loop)
