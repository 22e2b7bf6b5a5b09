"""Multi-source shortest paths in an undirected graph of edges (`node`, `neighbour`).

Breadth-first search runs one job per hop, which is cheapest for short paths. Long chains would
need too many jobs, so after a hop limit the rest of the graph is searched a whole block at a time.
"""

from collections import defaultdict
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, lit

from optledger.operators.components import symmetrize_edges, partition_into_blocks
from optledger.operators.frames import union_all
from optledger.operators.keyed import (
    first_per_key,
    having_keys,
    materialize_distinct_keys,
    lacking_keys,
    join_lookup,
)
from optledger.storage.scratch import keep

# Partitioning the graph into blocks costs about as much as this many BFS hops.
MAX_BFS_HOPS = 20
EDGES_PER_BLOCK = 1_000_000


def find_nearest_origins(
    edges: DataFrame,
    origins: DataFrame,
    hops_one_by_one: int = MAX_BFS_HOPS,
    links_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` and the distance in `hops`.

    `origins` must be distinct. Ties on distance resolve to the smallest origin.
    """
    edges = symmetrize_edges(edges.where("node <> neighbour"))
    frontier, size, _ = keep(
        origins.select("node", lit(0).alias("hops"), col("node").alias("origin"))
    )
    levels: list[DataFrame] = []
    while size > 0 and len(levels) < hops_one_by_one:
        levels.append(frontier)
        # Any already visited neighbour of the frontier must be in the current or previous BFS level.
        frontier, size, _ = keep(
            lacking_keys(
                _expand_frontier(frontier, edges), union_all(levels[-2:]), ["node"]
            )
        )
    if size > 0:
        visited = union_all([*levels, frontier]).selectExpr("node AS neighbour")
        remaining_edges = keep(lacking_keys(edges, visited, ["neighbour"])).rows
        frontier = _search_blocks(
            keep(partition_into_blocks(remaining_edges, links_per_block)).rows, frontier
        )
    return union_all([*levels, frontier])


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    by_neighbour = frontier.join(edges, "node").groupBy(col("neighbour").alias("node"))
    return by_neighbour.agg(
        (F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin")
    )


def _search_blocks(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return shortest distances for the frontier and all nodes reachable from it.

    A node stays `pending` until its own block has been searched from its best known distance.
    """
    distances = frontier.withColumn("pending", lit(True))
    while True:
        flagged = join_lookup(edges, distances.where("pending"), ["node"])
        active_edges = having_keys(
            flagged,
            materialize_distinct_keys(flagged.where("pending"), ["block"]),
            ["block"],
        )
        block_results = active_edges.groupBy("block").applyInPandas(
            _make_block_search(), distances.schema
        )
        candidates = distances.withColumn("pending", lit(False)).union(block_results)
        nearest = first_per_key(
            candidates, ["node"], [asc("hops"), asc("origin"), asc("pending")]
        )
        distances, _, metrics = keep(nearest, pending=count_if("pending"))
        if metrics["pending"] == 0:
            return distances.drop("pending")


def _make_block_search() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a per-block Dijkstra search, as a closure so that executors do not need this package installed."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        neighbours = defaultdict(list)
        for node, neighbour in zip(block["node"], block["neighbour"]):
            neighbours[node].append(neighbour)
        sources = block.dropna(subset="hops")
        queue = list(
            zip(sources["hops"].astype(int), sources["origin"], sources["node"])
        )
        heapify(queue)
        visited = {}
        while queue:
            hops, origin, node = heappop(queue)
            if node not in visited:
                visited[node] = (node, hops, origin, node not in neighbours)
                for neighbour in neighbours.get(node, ()):
                    heappush(queue, (hops + 1, origin, neighbour))
        return pd.DataFrame(
            visited.values(), columns=["node", "hops", "origin", "pending"]
        )

    return search
