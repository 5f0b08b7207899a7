"""Connected components and reachability, for graphs such as files that share order lines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.scratch import iterate, materialize
from orderloom.skew import prepare_skew_join_lookup, fan_out_join

# Maximum number of nodes a task holds in memory while merging components.
NODES_PER_TASK = 500_000

# Limits on the candidate paths in a path-doubling step, per known pair and through any single node.
MAX_PATHS_PER_PAIR = 16
MAX_PATHS_PER_NODE = 1_000_000


def component_roots(edges: DataFrame, near: str) -> DataFrame:
    """Map each ``node`` with an edge to the smallest node in its connected component, as ``parent``.

    ``edges`` has ``node`` and a smaller ``parent``; roots are excluded from the result.
    Edges with the same ``near`` value tend to share components. A union-find within each partition
    usually resolves them fully; large-star and small-star iterations (Kiveris et al., 2014) then
    merge components that span partitions, in a number of iterations logarithmic in component size.
    """
    max_nodes = NODES_PER_TASK
    schema = edges.select("node", "parent").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_partition_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = node = parents.get(parents[node], parents[node])
            return node

        def flush_edges() -> pa.RecordBatch:
            columns = {
                "node": list(parents),
                "parent": [find_root(node) for node in parents],
            }
            parents.clear()
            return pa.RecordBatch.from_pydict(columns, arrow_schema)

        for batch in batches:
            for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
                smaller, larger = sorted(map(find_root, edge))
                if smaller != larger:
                    parents[larger] = smaller
                if len(parents) >= max_nodes:
                    yield flush_edges()
        yield flush_edges()

    merged = edges.hint("rebalance", near).mapInArrow(
        merge_partition_components, schema
    )
    return iterate(
        merged, lambda df: _small_star(_large_star(df)), _is_star_forest, "stars"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(neighbour < node) AS is_inner"))
    )
    return degrees.where("is_inner").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    adjacency = _symmetrize_edges(edges)
    min_neighbours = prepare_skew_join_lookup(
        adjacency.groupBy("node").agg(F.expr("least(node, min(neighbour)) AS parent"))
    )
    return (
        adjacency.where("neighbour > node")
        .join(min_neighbours, "node")
        .selectExpr("neighbour AS node", "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_parents = prepare_skew_join_lookup(
        edges.groupBy("node").agg(F.expr("min(parent) AS least"))
    )
    reparented = edges.join(min_parents, "node").selectExpr(
        "explode(array(node, parent)) AS node", "least AS parent"
    )
    return reparented.where("node != parent").distinct()


def find_reachable_successors(members: DataFrame) -> DataFrame:
    """Return every ``origin`` and ``node`` connected by a path, with the shortest distance in ``hops``.

    ``members`` has a ``clique`` and a ``node``; a hop leads to any greater node in a shared clique.
    Each iteration either doubles the path length, which is fast on long chains, or advances one hop
    through the cliques, which avoids enumerating the many parallel paths of a dense graph.
    """
    seeds = members.selectExpr("node AS origin", "clique", "node AS entry")
    known_paths = new_paths = materialize(
        _expand_frontier(seeds, members).withColumn("hops", F.lit(1)), "paths"
    )
    depth = 1
    while True:
        endpoints = known_paths.selectExpr(
            f"stack(2, origin, 0, 1, node, int(hops = {depth}), 0) AS (node, arrives, leaves)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("arrives").alias("arriving"), F.sum("leaves").alias("leaving")
        )
        path_counts = degrees.selectExpr(
            "double(arriving) * leaving AS paths", "leaving"
        )
        total_paths, max_node_paths, pair_count = path_counts.selectExpr(
            "sum(paths)", "max(paths)", "sum(leaving)"
        ).first()
        if not total_paths:
            return known_paths
        frontier = new_paths.where(f"hops = {depth}").selectExpr(
            "origin", "node AS via"
        )
        if (
            total_paths <= MAX_PATHS_PER_PAIR * pair_count
            and max_node_paths <= MAX_PATHS_PER_NODE
        ):
            extensions = known_paths.selectExpr(
                "origin AS via", "node", f"hops + {depth} AS hops"
            )
            reached = (
                frontier.join(extensions, "via")
                .groupBy("origin", "node")
                .agg(F.min("hops").alias("hops"))
            )
            depth *= 2
        else:
            frontier_cliques = fan_out_join(
                frontier, members.withColumnRenamed("node", "via"), "via", "origin"
            )
            entry_nodes = frontier_cliques.groupBy("origin", "clique").agg(
                F.min("via").alias("entry")
            )
            depth += 1
            reached = _expand_frontier(entry_nodes, members).withColumn(
                "hops", F.lit(depth)
            )
        new_paths = materialize(
            reached.join(known_paths, ["origin", "node"], "left_anti"), "paths"
        )
        known_paths = known_paths.unionByName(new_paths)


def _expand_frontier(entry_nodes: DataFrame, members: DataFrame) -> DataFrame:
    return (
        fan_out_join(entry_nodes, members, "clique", "origin")
        .where("node > entry")
        .select("origin", "node")
        .distinct()
    )
