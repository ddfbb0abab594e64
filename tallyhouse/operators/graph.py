"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame

from tallyhouse.functions import named
from tallyhouse.operators.joins import lookup_join, materialize_for_join, with_join_hint
from tallyhouse.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` and `component_size` from undirected edges (`a`, `b`).

    A component is identified by its smallest node. The graph is contracted until no edges remain:
    each iteration maps every node to the lowest-hashing node among itself and its neighbours. Each
    new hash shrinks the graph by a constant factor on average, even for long chains (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Each hash seed is used for
    two iterations, which is enough to contract any star graph to a single node.
    """
    edges, history = checkpoint(edges), []
    mapping = checkpoint(_choose_contraction_targets(edges, seed=0))
    while node_count := mapping.count():
        history.append((mapping, node_count))
        edges = checkpoint(_contract_edges(edges, with_join_hint(mapping, node_count)))
        mapping = checkpoint(_choose_contraction_targets(edges, seed=len(history) // 2))

    labels = mapping
    for step_mapping, step_node_count in reversed(history):
        roots = with_join_hint(labels, node_count).selectExpr(
            "node AS moved_to", "moved_to AS ends_at"
        )
        labels = lookup_join(step_mapping, roots, "moved_to").selectExpr(
            "node", "coalesce(ends_at, moved_to) AS moved_to"
        )
        node_count = step_node_count
    labels = checkpoint(labels)
    components = labels.groupBy("moved_to").agg(
        *named(component="min(node)", component_size="count(*)")
    )
    return lookup_join(labels, materialize_for_join(components), "moved_to").drop(
        "moved_to"
    )


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS option"
        )
        .groupBy("node")
        .agg(*named(moved_to=f"min_by(option, xxhash64({seed}, option))"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            mapping.selectExpr(f"node AS {endpoint}", f"moved_to AS new_{endpoint}"),
            endpoint,
        )
    return (
        edges.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
