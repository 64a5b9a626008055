"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate
from caseload.storage.files import Location
from caseload.storage.scratch import materialize, materialize_with_count


def connected_components(
    edges: DataFrame, scratch_dir: Location | None = None
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative as `component`.

    Each iteration maps every node to the node with the smallest hash among itself and its
    neighbours, then merges nodes with the same target. Reseeding the hash shrinks the graph by a
    constant factor per iteration, so even a long chain takes only O(log n) iterations, each cheaper
    than the last. Fully contracted components have no edges left and drop out. No task has to
    hold an entire component.
    """
    symmetric_edges_expr = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    edges = edges.selectExpr(symmetric_edges_expr)
    mappings: list[DataFrame] = []
    for step in count():
        node_priority, neighbour_priority = (
            f"struct(xxhash64({endpoint}, {step}) AS priority, {endpoint} AS node)"
            for endpoint in "ab"
        )
        targets = aggregate(
            edges,
            ["a"],
            target=f"min(least({node_priority}, {neighbour_priority})).node",
        )
        mapping = materialize(targets.toDF("node", "target"), scratch_dir)
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("new_a AS a", "new_b AS b")
        )
        edges, n_edges = materialize_with_count(contracted.distinct(), scratch_dir)
        if not n_edges:
            break

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("target", "component"), "target", "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    return labels
