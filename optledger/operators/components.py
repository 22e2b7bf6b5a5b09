"""Connected components and size-bounded connected blocks of an undirected graph.

A graph is a DataFrame of edges (`node`, `neighbour`) in either direction; an isolated node has a self-loop.

Both operations use randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into
the lowest-hash node among itself and its neighbours. Each new hash shrinks even a chain by a
constant factor, so the number of iterations is logarithmic in the component size. Each hash is
used for two iterations, which is enough to contract a star of any size.
Every iteration is materialized to scratch storage, so plans stay short and losing an executor
costs at most one iteration.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from optledger.operators.keyed import having_keys, join_lookup
from optledger.storage.scratch import keep


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by one of the component's nodes."""
    return _resolve_final_leaders(
        list(_iter_contraction_merges(edges))
    ).withColumnRenamed("leader", "component")


def partition_into_blocks(edges: DataFrame, max_links: int) -> DataFrame:
    """Label each edge with the `block` of its `node`: a whole small component or part of a large one.

    Runs the contraction but skips merges that would put more than `max_links` edges in a block.
    """
    allowed_merges = []
    sizes = edges.groupBy("node").count()
    for leaders in _iter_contraction_merges(edges):
        candidates = leaders.join(sizes, "node")
        totals = candidates.groupBy("leader").agg(F.sum("count").alias("count"))
        within_limit = keep(totals.filter(col("count") <= max_links)).rows
        allowed_merges.append(
            having_keys(candidates.drop("count"), within_limit, ["leader"])
        )
        sizes = within_limit.withColumnRenamed("leader", "node")
    labelled = join_lookup(edges, _resolve_final_leaders(allowed_merges), ["node"])
    return labelled.select(*edges.columns, coalesce("leader", "node").alias("block"))


def _iter_contraction_merges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per iteration, mapping each remaining `node` to the `leader` it merges into."""
    for iteration in count():
        leaders = keep(_select_leaders(edges, salt=iteration // 2)).rows
        yield leaders
        edges, edge_count, _ = keep(_contract_edges(edges, leaders))
        if edge_count == 0:
            return


def _resolve_final_leaders(merges: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final leader, composing the merges from the last (smallest) backwards."""
    *earlier_merges, resolved = merges
    for leaders in reversed(earlier_merges):
        joined = join_lookup(
            leaders,
            resolved.selectExpr("node AS leader", "leader AS later"),
            ["leader"],
        )
        resolved = joined.select("node", coalesce("later", "leader").alias("leader"))
    return resolved


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    node_hash = partial(xxhash64, lit(salt))
    lowest = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_by("neighbour", node_hash("neighbour")).alias("lowest"))
    )
    leader = when(node_hash("lowest") < node_hash("node"), col("lowest")).otherwise(
        col("node")
    )
    return lowest.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the edges between leaders of adjacent nodes. Each join relabels one endpoint and reverses the edge."""
    edges = edges.filter("node <> neighbour")
    for _ in range(2):
        edges = join_lookup(edges, leaders, ["node"]).selectExpr(
            "neighbour AS node", "leader AS neighbour"
        )
    ordered = edges.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return ordered.filter("node <> neighbour").distinct()
