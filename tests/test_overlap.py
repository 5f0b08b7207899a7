"""Test detection of files with overlapping order lines against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations, pairwise

from orderloom import skew
from orderloom.operators import graphs
from orderloom.queries import auditing
from tests.support import by_hand
from tests.support.samples import assert_same_rows, collect_rows


def group_lines_by_file(sample) -> dict[tuple, set]:
    lines_by_file = {}
    for (source, file_id, kind), payloads in by_hand.extract_payloads(
        sample["sheet_rows"]
    ).items():
        line_keys = {
            (payload.get("order_name"), payload.get("lineitem_id"))
            for payload in (payloads or {}).values()
        }
        if kind == "order" and (
            non_null_keys := {key for key in line_keys if None not in key}
        ):
            lines_by_file[source, file_id] = non_null_keys
    return lines_by_file


def compute_shortest_distances(start, edges) -> dict:
    distances, hops = {start: 0}, 0
    while frontier := {
        dst for src, dst in edges if distances.get(src) == hops and dst not in distances
    }:
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def build_overlap_graph(sample) -> tuple[list, list]:
    """Return target files as ``(source, month, id)`` and edges between files sharing a line, earlier file first."""
    lines = group_lines_by_file(sample)
    targets = by_hand.get_target_files(sample["drive_files"]).items()
    files = {
        (file[0], target["source_yyyymm"], file[1]): lines.get(file, set())
        for file, target in targets
    }
    return list(files), [
        (a, b)
        for a, b in combinations(sorted(files), 2)
        if a[0] == b[0] and files[a] & files[b]
    ]


def test_reload_groups(spark, sample):
    files, edges = build_overlap_graph(sample)
    expected = []
    for file in files:
        group = sorted(
            compute_shortest_distances(file, edges + [(dst, src) for src, dst in edges])
        )
        group_id = min(file_id for _, _, file_id in group)
        group_fields = {
            "group_id": group_id,
            "group_size": len(group),
            "reload_position": group.index(file) + 1,
        }
        expected.append({"source": file[0], "source_file_id": file[2]} | group_fields)
    assert_same_rows(auditing.file_reload_groups(spark, sample.folder), expected)


def test_reload_cascade(spark, sample):
    files, edges = build_overlap_graph(sample)
    expected = [
        dict(
            source=file[0],
            source_file_id=file[2],
            affected_file_id=affected[2],
            affected_yyyymm=affected[1],
            hops=hops,
        )
        for file in files
        for affected, hops in compute_shortest_distances(file, edges).items()
        if hops
    ]
    assert_same_rows(auditing.reload_cascade(spark, sample.folder), expected)


def test_exact_duplicates(spark, sample):
    lines = group_lines_by_file(sample)
    expected = [
        {
            "source": source,
            "source_file_id": file_id,
            "first_file_id": min(files)[1],
            "copies": len(files),
        }
        for files in by_hand.group_by(
            lines, lambda file: (file[0], frozenset(lines[file]))
        ).values()
        for source, file_id in files
        if len(files) > 1
    ]
    assert_same_rows(auditing.exact_copy_files(spark, sample.folder), expected)


def test_near_duplicates(spark, sample):
    lines = group_lines_by_file(sample)
    pairs = [(a, b) for a, b in combinations(sorted(lines), 2) if a[0] == b[0]]
    jaccard = {
        (*a, b[1]): len(lines[a] & lines[b]) / len(lines[a] | lines[b])
        for a, b in pairs
    }
    rows = collect_rows(auditing.near_duplicate_files(spark, sample.folder))
    estimates = {
        (row["source"], row["file_a"], row["file_b"]): row["similarity_estimate"]
        for row in rows
    }
    assert len(estimates) == len(rows)
    assert all(
        jaccard[pair] >= 0.6 and abs(jaccard[pair] - estimate) <= 0.15
        for pair, estimate in estimates.items()
    )
    similar_pairs = {pair for pair, similarity in jaccard.items() if similarity >= 0.8}
    assert len(similar_pairs - set(estimates)) <= math.ceil(0.05 * len(similar_pairs))
    assert all(jaccard[pair] < 1 for pair in similar_pairs - set(estimates))


def test_connected_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "NODES_PER_TASK", 2)
    nodes = random.Random(1).sample([f"n{number:02}" for number in range(24)], 24)
    chains = [nodes[:16], nodes[16:]]
    edges = sorted(
        ("shop", max(pair), min(pair)) for chain in chains for pair in pairwise(chain)
    )
    roots_df = graphs.component_roots(
        spark.createDataFrame(edges, "source string, node string, parent string"),
        "source",
    )
    assert_same_rows(
        roots_df,
        [
            {"node": node, "parent": min(chain)}
            for chain in chains
            for node in sorted(chain)[1:]
        ],
    )


def test_shortest_paths_with_large_clique_and_long_chain(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(graphs, "MAX_PATHS_PER_PAIR", 2)
    cliques = [(0, 5), range(1, 21), *pairwise(range(20, 29)), (22, 25)]
    members = [(clique, node) for clique, nodes in enumerate(cliques) for node in nodes]
    edges = [pair for nodes in cliques for pair in combinations(nodes, 2)]
    expected = [
        {"origin": origin, "node": node, "hops": hops}
        for origin in range(29)
        for node, hops in compute_shortest_distances(origin, edges).items()
        if hops
    ]
    assert_same_rows(
        graphs.find_reachable_successors(
            spark.createDataFrame(members, "clique int, node int")
        ),
        expected,
    )
