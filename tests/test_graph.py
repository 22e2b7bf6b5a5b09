"""Tests for the graph operators against a reference breadth-first search."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from optledger.model import TEXT, shape
from optledger.operators.components import connected_components, partition_into_blocks
from optledger.operators.frames import create_small_df
from optledger.operators.paths import find_nearest_origins
from tests.samples import values

EDGE_SCHEMA = shape(node=TEXT, neighbour=TEXT)


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{i:04}" for i in range(length)))


def generate_random_edges(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def compute_distances(edges: list[tuple[str, str]], origin: str) -> dict[str, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for dst in neighbours[node] - distances.keys():
            distances[dst] = distances[node] + 1
            queue.append(dst)
    return distances


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    edges = (
        make_chain_edges("c", 500)
        + [("hub", f"spoke{n}") for n in range(300)]
        + generate_random_edges(1, 200, 120)
        + [("lone", "lone")]
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_small_df(spark, edges, EDGE_SCHEMA)
    ).collect():
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    for nodes in nodes_by_component.values():
        assert sorted(nodes) == sorted(compute_distances(edges, nodes[0]))


def test_partitions_long_chain_into_few_blocks_and_keeps_short_chain_intact(spark):
    edges = make_chain_edges("long", 400) + make_chain_edges("short", 10)
    blocks = values(
        partition_into_blocks(create_small_df(spark, edges, EDGE_SCHEMA), max_links=50),
        "node",
        "block",
    )
    block_sizes = Counter(block for _, block in blocks)
    assert (
        len(blocks) == len(edges)
        and len(block_sizes) < 40
        and max(block_sizes.values()) <= 100
    )
    assert len({block for node, block in blocks if node.startswith("short")}) == 1


@pytest.mark.parametrize(
    ("length", "limits"),
    [
        pytest.param(4, {}, id="hop by hop"),
        pytest.param(200, {"hops_one_by_one": 1}, id="a block per component"),
        pytest.param(
            30,
            {"hops_one_by_one": 0, "links_per_block": 20},
            id="paths that cross between blocks",
        ),
    ],
)
def test_nearest_origins_match_bfs_from_every_origin(spark, length, limits):
    edges = (
        make_chain_edges("a", length)
        + make_chain_edges("b", 7)
        + generate_random_edges(2, 40, 50)
    )
    origins = ["a0000", "b0000", "b0006", "n1", "n2", "n3", "n4", "unlinked"]
    expected = {}
    for origin in origins:
        for node, hops in compute_distances(edges, origin).items():
            expected[node] = min(expected.get(node, (hops, origin)), (hops, origin))

    origins_df = create_small_df(
        spark, [(origin,) for origin in origins], shape(node=TEXT)
    )
    result_df = find_nearest_origins(
        create_small_df(spark, edges, EDGE_SCHEMA), origins_df, **limits
    )
    assert values(result_df, "node", "hops", "origin") == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )
