"""Iterative graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to the workspace, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame

from slotsync.functions.sql import quoted
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach
from slotsync.workspace import Workspace


def build_edges_by_shared_value(
    memberships: DataFrame, member_col: str, shared_col: str
) -> DataFrame:
    """Build ``(node, other)`` edges that connect all members with the same ``shared_col`` value.

    Each member is connected only to the smallest in its group, so a value shared by n members
    produces n - 1 edges instead of one per pair.
    """
    min_members = aggregate(
        memberships, [shared_col], other=f"min({quoted(member_col)})"
    )
    edges = select_columns(
        attach(memberships, min_members, [shared_col], "inner"),
        node=quoted(member_col),
        other="other",
    )
    return edges.filter("node <> other")


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each step is a per-node minimum and a join, so the neighbors of
    a high-degree node are never collected in a single task.
    """
    oriented = select_columns(
        input_edges, node="greatest(node, other)", other="least(node, other)"
    )
    edges, metrics = workspace.save(
        oriented.filter("node <> other").distinct(), moved="count(1)"
    )
    while metrics["moved"]:
        # Large-star: redirect each edge to the smallest node that its target points to.
        min_neighbors = aggregate(edges, ["node"], low="min(other)").withColumnRenamed(
            "node", "other"
        )
        large_star = attach(edges, min_neighbors, ["other"])
        large_star = select_columns(
            large_star, "node", other="coalesce(low, other)", moved="low IS NOT NULL"
        )

        # Small-star: connect each node and its other neighbors to its smallest neighbor.
        min_neighbors = aggregate(large_star, ["node"], low="min(other)")
        small_star = select_columns(
            attach(large_star, min_neighbors, ["node"], "inner"),
            node="if(other = low, node, other)",
            other="low",
            moved="moved OR other <> low",
        )
        deduplicated = aggregate(small_star, ["node", "other"], moved="bool_or(moved)")
        edges, metrics = workspace.save(deduplicated, moved="count_if(moved)")
    return select_columns(edges, "node", root="other")


def find_terminal_nodes(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Follow ``successor`` edges from each ``node`` to its terminal node ``last``, counting ``hops``.

    Each node must have at most one outgoing edge. Additional columns describe the successor in
    the input and the terminal node in the output. Uses pointer jumping, which doubles the length
    of unresolved paths on each iteration.

    Raises:
        ValueError: The graph contains a cycle.
    """
    attribute_cols = [
        name for name in edges.columns if name not in ("node", "successor")
    ]
    initial_paths = select_columns(
        edges, "node", *attribute_cols, last="successor", hops="1L", open="true"
    )
    paths, metrics = workspace.save(initial_paths, open="count(1)", longest="max(hops)")
    while metrics["open"]:
        if metrics["longest"] > metrics["rows"]:
            raise ValueError("The links form a cycle")
        next_paths = select_columns(paths, last="node", onward="struct(*)")
        extended_paths = with_column_exprs(
            attach(paths.filter("open"), next_paths, ["last"]),
            last="coalesce(onward.last, last)",
            hops="hops + coalesce(onward.hops, 0)",
            open="coalesce(onward.open, false)",
            **{
                name: f"if(onward IS NULL, {quoted(name)}, onward.{quoted(name)})"
                for name in attribute_cols
            },
        )
        paths, metrics = workspace.save(
            extended_paths.drop("onward").unionByName(paths.filter("NOT open")),
            open="count_if(open)",
            longest="max(hops)",
        )
    return paths.drop("open")
