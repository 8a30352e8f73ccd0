"""Test the graph algorithms against a reference breadth-first search."""

import random

import pytest

from termloom.operators import graph
from termloom.plans.vocabulary import resolve_replacements
from tests.builders import concept, edge, rows_of

EDGE_SCHEMA = "source BIGINT, target BIGINT"


def distances_from(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_adjacency_list(edges):
    adjacency = {}
    for source, target in edges:
        adjacency.setdefault(source, []).append(target)
    return adjacency


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames an algorithm materializes, as a proxy for its iteration count."""
    dfs, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    return dfs


def test_shortest_paths_on_long_cycle_star_and_random_graph(splitting_spark, written):
    rng = random.Random(5)
    edges = [(n, (n + 1) % 70) for n in range(70)] + [(n, 100) for n in range(100, 200)]
    edges += [
        (100, 200),
        *((rng.randrange(200, 240), rng.randrange(200, 240)) for _ in range(70)),
    ]
    adjacency = build_adjacency_list(edges)
    expected = [
        (start, node, distance)
        for start in sorted(adjacency)
        for node, distance in sorted(distances_from(start, adjacency).items())
        if distance
    ]
    assert (
        rows_of(
            graph.shortest_paths(splitting_spark.createDataFrame(edges, EDGE_SCHEMA))
        )
        == expected
    )
    assert len(written) <= 8


def test_connected_components_with_small_arrow_batches(spark, written):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(9)
    edges = [(n, n + 1) for n in range(400)] + [(-(2**62), n) for n in range(500, 700)]
    edges += [(rng.randrange(800, 1000), rng.randrange(800, 1000)) for _ in range(120)]
    rng.shuffle(edges)
    nodes = [-(2**62), *range(1000)]

    labelled_nodes = graph.connected_components(
        session.createDataFrame([(node,) for node in nodes], "node BIGINT"),
        session.createDataFrame(edges, EDGE_SCHEMA),
    )

    adjacency = build_adjacency_list(
        edges + [(target, source) for source, target in edges]
    )
    expected = {frozenset(distances_from(node, adjacency)) for node in nodes}
    components = build_adjacency_list(rows_of(labelled_nodes, "label", "node"))
    assert sorted(components.values()) == sorted(map(sorted, expected))
    assert len(written) <= 25


def test_resolve_replacements_handles_dead_ends_branches_and_cycles(spark, tables):
    edges = [(n, n + 1) for n in range(100, 133)] + [(133, 1)]
    edges += [(1, 2), (2, 3), (3, 2), (4, 4), (5, 6), (5, 133), (7, 0), (7, 133)]
    retired = [concept(n, retired="U") for n in [*range(1, 8), *range(100, 133)]]
    folder = tables(
        concept=[concept(133), *retired],
        concept_relationship=[
            *(edge(*pair, "Concept replaced by") for pair in edges),
            edge(6, 133, "Concept replaced by", retired="D"),
        ],
    )
    assert rows_of(resolve_replacements(spark, folder)) == [
        *((n, "cycle", None, None) for n in (1, 2, 3, 4)),
        *((n, "dead_end", None, None) for n in (5, 6)),
        (7, "resolved", 133, 1),
        *((n, "resolved", 133, 133 - n) for n in range(100, 133)),
    ]
