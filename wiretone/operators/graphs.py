"""Graph algorithms on edge-list DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.operators.joins import salted_join
from wiretone.workspace import checkpoint_to_parquet


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions by adding a copy with `src_col` and `dst_col` swapped."""
    swapped = F.struct(F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col))
    other_cols = [name for name in edges.columns if name not in (src_col, dst_col)]
    return edges.select(
        F.inline(F.array(F.struct(src_col, dst_col), swapped)), *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the neighbour
    with the lowest hash, which shrinks the graph by a constant factor, so even a long chain takes
    a logarithmic number of iterations. The first iteration uses the smallest neighbour instead,
    which collapses cliques immediately. A node with only a self-loop is its own component. Every
    join is salted to handle skew from hubs and giant components.
    """
    # Materialize to Parquet because a regular checkpoint would retain the joins' size estimate,
    # which every iteration would cube.
    remaining_edges = checkpoint_to_parquet(edges.toDF("node", "other"), "links")
    leader_maps = []
    while not (leader_maps and remaining_edges.isEmpty()):
        seed = len(leader_maps)
        min_priority = F.min(F.least(_priority("node", seed), _priority("other", seed)))
        neighbours = symmetrize_edges(remaining_edges, "node", "other").groupBy("node")
        leader_map = checkpoint_to_parquet(
            neighbours.agg(min_priority["name"].alias("leader")), "moves"
        )
        remaining_edges = checkpoint_to_parquet(
            _contract_edges(remaining_edges, leader_map), "links"
        )
        leader_maps.append(leader_map)

    roots = leader_maps.pop().withColumnRenamed("leader", "root")
    for leader_map in reversed(leader_maps):
        leader_roots = roots.withColumnRenamed("node", "leader")
        joined = salted_join(leader_map, leader_roots, ["leader"], ["node"], "left")
        roots = checkpoint_to_parquet(
            joined.select("node", F.coalesce("root", "leader").alias("root")), "roots"
        )

    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return salted_join(roots, component_ids, ["root"], ["node"]).select(
        "node", "component"
    )


def _priority(node_col: str, seed: int) -> Column:
    node_hash = F.xxhash64(node_col, F.lit(seed)) if seed else F.lit(0)
    return F.struct(node_hash.alias("draw"), F.col(node_col).alias("name"))


def _contract_edges(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabeled = edges
    for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
        leaders = leader_map.withColumnRenamed("node", endpoint)
        joined = salted_join(
            relabeled, leaders, [endpoint], [other_endpoint], counted=edges
        )
        relabeled = joined.withColumnRenamed("leader", f"{endpoint}_leader")
    leader_cols = ("node_leader", "other_leader")
    canonical = relabeled.select(
        F.least(*leader_cols).alias("node"), F.greatest(*leader_cols).alias("other")
    )
    return canonical.filter(F.col("node") != F.col("other")).distinct()
