"""Exact single-linkage clustering that avoids an all-pairs comparison of points.

Two points in a group are linked if they are within the tolerance (`reach`) on every axis. A dense
area can hold millions of mutually linked points, so point-level edges are never listed. Instead:

1. Bin points into grid cells no wider than the tolerance. All points in a cell are linked, so each
   cell is aggregated to a single row with a count and a bounding box.
2. Compare nearby cells by bounding box, which resolves nearly all pairs.
3. Subdivide the boxes of the few remaining pairs until they are resolved.
4. Compute the clusters as the connected components of the linked cells.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from caseload.operators.components import connected_components
from caseload.operators.frames import aggregate
from caseload.operators.skew import (
    SALT_SET_AGGREGATE,
    join_salted,
    with_salt,
    with_group_aggregates,
)
from caseload.storage import scratch
from caseload.storage.files import Location

# Block width in cells along each axis. Blocks are the join key for finding neighbouring cells.
_CELLS_PER_BLOCK = 8
# A box with at most this many distinct points is split directly into single points.
_SMALL_BOX_THRESHOLD = 16

Tolerances = Mapping[str, float]


def cluster_points(
    points: DataFrame, group: Sequence[str], reach: Tolerances, order: Sequence[str]
) -> DataFrame:
    """Return each point's `id` with its cluster's `leader` (first by `order`, then id) and `size`.

    `points` must have a unique string `id`, the `group` columns, and a finite number for each axis
    in `reach`. Distances are plain differences computed in the axis column's data type.
    """
    scratch_dir = scratch.create_temp_folder(points.sparkSession, "clusters")
    cell_keys = _cell_key_columns(group, reach)
    binned_points = with_salt(_with_grid_cell(points, reach), "id")
    agg_exprs = {
        "first": f"min(struct({', '.join(order)}, id))",
        **_bounding_box_aggregates(reach),
        **SALT_SET_AGGREGATE,
    }
    cells = aggregate(binned_points, cell_keys, **agg_exprs).selectExpr(
        *group, *agg_exprs
    )
    cells = scratch.materialize(cells, scratch_dir)

    linked_cells = scratch.materialize(
        _find_linked_cells(binned_points, cells, group, reach, scratch_dir), scratch_dir
    )
    clustered_cells = with_group_aggregates(
        linked_cells, ["component"], "cell", leader="min(first).id", size="sum(n)"
    )
    isolated_multi_point_cells = _with_grid_cell(
        cells.filter("n > 1"), reach, "_min"
    ).join(linked_cells, cell_keys, "left_anti")
    labels = clustered_cells.selectExpr(
        *cell_keys, *SALT_SET_AGGREGATE, "leader", "size"
    ).union(
        isolated_multi_point_cells.selectExpr(
            *cell_keys, *SALT_SET_AGGREGATE, "first.id", "n"
        )
    )
    return join_salted(
        binned_points, scratch.materialize(labels, scratch_dir), cell_keys, "left"
    ).selectExpr("id", "coalesce(leader, id) AS leader", "coalesce(size, 1) AS size")


def _find_linked_cells(
    binned_points: DataFrame,
    cells: DataFrame,
    group: Sequence[str],
    reach: Tolerances,
    scratch_dir: Location,
) -> DataFrame:
    """Return the cells linked to another cell (usually few), each with its `component`."""
    nearby_pairs = _find_nearby_cell_pairs(cells, group, reach)
    pairs, n_unresolved = scratch.materialize_with_count(
        nearby_pairs, scratch_dir, counting="NOT linked"
    )
    paired_cells = (
        pairs.selectExpr("inline(array(x, y))")
        .distinct()
        .selectExpr("*", "first.id AS cell")
    )
    paired_cells = _with_grid_cell(
        scratch.materialize(paired_cells, scratch_dir), reach, "_min"
    )

    candidate_edges = pairs.selectExpr("x.first.id AS a", "y.first.id AS b", "linked")
    edges = candidate_edges.filter("linked").select("a", "b")
    if n_unresolved:
        unresolved_pairs = candidate_edges.filter("NOT linked")
        unresolved_cells = unresolved_pairs.selectExpr("explode(array(a, b)) AS cell")
        unresolved_cells = paired_cells.join(unresolved_cells, "cell", "left_semi")
        members = join_salted(
            binned_points, unresolved_cells, _cell_key_columns(group, reach)
        )
        edges = edges.union(
            _resolve_candidate_pairs(unresolved_pairs, members, reach, scratch_dir)
        )
    return paired_cells.join(
        connected_components(edges, scratch_dir).toDF("cell", "component"), "cell"
    )


def _cell_key_columns(group: Sequence[str], reach: Tolerances) -> list[str]:
    """Return the columns that form a cell's composite key."""
    return [*group, *(f"{axis}_cell" for axis in reach)]


def _with_grid_cell(df: DataFrame, reach: Tolerances, suffix: str = "") -> DataFrame:
    """Add a cell index per axis, for a point or for the box bound selected by `suffix`."""
    cell_exprs = (
        f"{_cell_index_expr(axis + suffix, tolerance)} AS {axis}_cell"
        for axis, tolerance in reach.items()
    )
    return df.selectExpr("*", *cell_exprs)


def _cell_index_expr(value: str, reach: float) -> str:
    """Build cell index SQL. The cell width is a power of two below `reach`, so division is exact."""
    return f"rint(({value}) / {2.0 ** math.floor(math.log2(0.99 * reach))!r}D)"


def _bounding_box_aggregates(reach: Tolerances) -> dict[str, str]:
    bounds = {
        f"{axis}_{bound}": f"{bound}({axis})"
        for axis in reach
        for bound in ("min", "max")
    }
    return {"n": "count(*)", **bounds}


def _compare_boxes(pairs: DataFrame, reach: Tolerances, *columns: str) -> DataFrame:
    """Keep the box pairs (`x`, `y`) within tolerance and flag those guaranteed to be `linked`.

    If the farthest points on an axis are within tolerance, every point pair matches on that axis.
    If at most one axis remains, the two nearest points on that axis form a link.
    """
    gap_conditions, partial_match_flags = [], []
    for axis, tolerance in reach.items():
        gap = f"greatest(y.{axis}_min - x.{axis}_max, x.{axis}_min - y.{axis}_max)"
        span = f"greatest(y.{axis}_max - x.{axis}_min, x.{axis}_max - y.{axis}_min)"
        gap_conditions.append(f"{gap} <= {tolerance!r}D")
        partial_match_flags.append(f"int({span} > {tolerance!r}D)")
    linked_expr = f"{' + '.join(partial_match_flags)} <= 1 AS linked"
    return pairs.filter(" AND ".join(gap_conditions)).selectExpr(*columns, linked_expr)


def _find_nearby_cell_pairs(
    cells: DataFrame, group: Sequence[str], reach: Tolerances
) -> DataFrame:
    """Return the unique cell pairs whose boxes are within tolerance, as structs `x` and `y`.

    This is a self-join on block. One side keeps each cell in its own block; the other replicates
    it to the few blocks within tolerance, searching only forward on the first axis. The grid
    bounds the number of cells per block regardless of point density.
    """
    first_axis = next(iter(reach))
    indexed_cells, replicated_cells = cells, cells
    for axis, tolerance in reach.items():
        margin = f"{1.01 * tolerance!r}D"
        min_block, own_block, max_block = (
            f"floor({_cell_index_expr(value, tolerance)} / {_CELLS_PER_BLOCK})"
            for value in (
                f"{axis}_min - {margin}",
                f"{axis}_min",
                f"{axis}_max + {margin}",
            )
        )
        block_range = (
            f"sequence({own_block if axis == first_axis else min_block}, {max_block})"
        )
        indexed_cells = indexed_cells.selectExpr("*", f"{own_block} AS {axis}_block")
        replicated_cells = replicated_cells.selectExpr(
            "*", f"explode({block_range}) AS {axis}_block"
        )

    join_keys = [*group, *(f"{axis}_block" for axis in reach)]
    min_col = f"{first_axis}_min"
    x_precedes_y = f"x.{min_col} < y.{min_col} OR (x.{min_col} = y.{min_col} AND x.first.id < y.first.id)"
    candidate_pairs = (
        replicated_cells.alias("x")
        .join(indexed_cells.alias("y"), join_keys)
        .filter(x_precedes_y)
    )
    struct_exprs = (
        f"struct({', '.join(f'{side}.{column}' for column in cells.columns)}) AS {side}"
        for side in "xy"
    )
    return _compare_boxes(candidate_pairs, reach, *struct_exprs)


def _resolve_candidate_pairs(
    unresolved_pairs: DataFrame,
    members: DataFrame,
    reach: Tolerances,
    scratch_dir: Location,
) -> DataFrame:
    """Return the `unresolved_pairs` of cells that are linked, using their points in `members`.

    A box is identified by its path of splits. It is bisected on every axis, which bounds the number
    of child pairs per box pair. A pair of single points always resolves, so the loop terminates.
    """
    members = members.selectExpr("array(cell) AS box", "id", *reach)
    pairs = unresolved_pairs.selectExpr(
        "a", "b", "array(a) AS box_a", "array(b) AS box_b"
    )
    split_bits = ", ".join(
        f"int({axis} - {axis}_min > {axis}_max - {axis})" for axis in reach
    )
    child_path = (
        f"array_append(box, if(n <= {_SMALL_BOX_THRESHOLD}, id, concat({split_bits})))"
    )

    edges = pairs.select("a", "b").limit(0)
    while True:
        unresolved_boxes = pairs.selectExpr("explode(array(box_a, box_b)) AS box")
        points = aggregate(members, ["box", *reach], id="min(id)")
        points = with_salt(scratch.materialize(points, scratch_dir), "id")
        boxes = aggregate(
            points, ["box"], **_bounding_box_aggregates(reach), **SALT_SET_AGGREGATE
        )
        points_with_bounds = join_salted(
            points, boxes.join(unresolved_boxes, "box", "left_semi"), ["box"]
        )
        members = points_with_bounds.selectExpr(
            "box AS parent", f"{child_path} AS box", "id", *reach
        )
        children = aggregate(
            members, ["parent", "box"], **_bounding_box_aggregates(reach)
        )
        child_pairs, n_unresolved = scratch.materialize_with_count(
            _compare_children(pairs, scratch.materialize(children, scratch_dir), reach),
            scratch_dir,
            "NOT linked",
        )

        new_edges = child_pairs.filter("linked").select("a", "b").distinct()
        edges = edges.union(new_edges)
        pairs = child_pairs.join(new_edges, ["a", "b"], "left_anti").drop("linked")
        if not n_unresolved or pairs.isEmpty():
            return edges


def _compare_children(
    pairs: DataFrame, children: DataFrame, reach: Tolerances
) -> DataFrame:
    """Expand each box pair into the pairs of child boxes that are within tolerance."""
    for side, box_col in (("x", "box_a"), ("y", "box_b")):
        pairs = pairs.join(
            children.withColumnRenamed("parent", box_col).alias(side), box_col
        )
    return _compare_boxes(pairs, reach, "a", "b", "x.box AS box_a", "y.box AS box_b")
