"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within a small Hamming distance are even closer in at least one segment. Distinct
fingerprints are therefore indexed in one table per segment, each bucket probes a small Hamming ball
around its value, and candidates are verified on all 64 bits. There are no false negatives. Each task
reduces its edges to a spanning forest, so a group of near duplicates never emits all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ragged,
    offsets_to_row_indices,
    row_sums,
    normalize_words,
)
from orderloom.llm.corpus import KEY_BYTES, document_key, map_column, row_struct
from orderloom.operators.graphs import component_roots
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup, broadcast_if_small

SHINGLE_SEED = 42

# Larger buckets are split into slices of about this size, and each pair of slices is verified separately.
FINGERPRINTS_PER_SLICE = 512

# Approximate cost of shuffling one probe, relative to filtering out one false-positive bucket match.
_PROBE_COST = 10

# A task flushes its edge buffer at this size; each buffered array adds a few edges' worth of overhead.
_LINKS_HELD, _LINKS_PER_ARRAY = 1 << 19, 8


class Segment(NamedTuple):
    """``width`` fingerprint bits starting at bit ``shift``, searched within Hamming distance ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]

    def cost(self, n_fingerprints: int) -> float:
        n_probes = sum(math.comb(self.width, count) for count in range(self.radius + 1))
        return n_probes * (_PROBE_COST + n_fingerprints / 2**self.width)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Shingles are word n-grams with A-Z lowercased; a shorter text is a single shingle. Fingerprints
    are connected if their Hamming distance is at most ``max_distance``, and grouping is transitive.
    A null or blank text has fingerprint 0 and is matched like any other. A group whose ids are
    all null has a null ``component_id``. ``n_segments`` affects only performance; by
    default it is chosen from the number of fingerprints.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, n_segments)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, dropping exact duplicates too."""
    grouped = _with_representatives(docs, shingle_words, max_distance, None)
    key_counts = grouped.groupBy("key", F.expr("key = leader AS leads")).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"), "surplus")
    keyed = docs.select(document_key(), row_struct())
    repeated_representatives = duplicate_keys.filter("leads")
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys, str(KEY_BYTES)), "key", "left_anti"
    )
    if not repeated_representatives.isEmpty():
        exact_duplicates = keyed.join(
            broadcast_if_small(repeated_representatives, str(KEY_BYTES)),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, n_segments: int | None = None
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that span each group of near duplicates.

    ``fingerprints`` should be distinct and materialized.
    """
    if not 0 <= max_distance < 32 or not (n_segments is None or 2 <= n_segments <= 32):
        raise ValueError(
            "max_distance must be between 0 and 31, and segments between 2 and 32"
        )
    if n_segments is None:
        size = fingerprints.count()
        # More segments would be so short that random collisions fill the buckets.
        choices = range(2, max(max_distance, 3))
        n_segments = min(
            choices,
            key=lambda count: sum(
                seg.cost(size) for seg in _split(count, max_distance)
            ),
        )
    segments = _split(n_segments, max_distance)
    entries = fingerprints.select(
        "fingerprint", F.explode(_buckets(segments)).alias("bucket")
    )
    slice_counts = entries.groupBy("bucket").agg(
        F.expr(f"ceil(count(*) / {FINGERPRINTS_PER_SLICE}) AS slices")
    )
    skewed_buckets = broadcast_if_small(
        materialize(slice_counts.filter("slices > 1"), "crowded"), "32"
    )

    def with_slice_count(df: DataFrame) -> DataFrame:
        return df.join(skewed_buckets, "bucket", "left").fillna(1, ["slices"])

    by_slice = with_slice_count(entries).groupBy(
        "bucket", F.expr("pmod(xxhash64(fingerprint), slices) AS slice")
    )
    tables = materialize(
        by_slice.agg(F.collect_list("fingerprint").alias("members")), "tables"
    )

    # Probe only from the lower-numbered of two neighbouring slices, so each pair is compared once.
    flip_masks = F.array(*[F.lit(np.array(seg.ball(), np.int64)) for seg in segments])
    flips = tables.select(
        "*", F.explode(flip_masks[F.expr("int(bucket >> 32)")]).alias("flip")
    )
    probes = flips.filter("(bucket ^ flip) >= bucket").selectExpr(
        "bucket ^ flip AS bucket",
        "if(flip = 0, slice, 0) AS first",
        "members AS seekers",
    )
    probes = with_slice_count(probes).selectExpr(
        "bucket", "explode(sequence(first, slices - 1)) AS slice", "seekers"
    )
    # Nearly all false-positive matches involve tiny buckets, so filter those out inside the join.
    may_match = f"""size(seekers) * size(members) > 256
        OR exists(seekers, one -> exists(members, other -> bit_count(one ^ other) BETWEEN 1 AND {max_distance}))"""
    candidates = (
        probes.join(tables.hint("shuffle_hash"), ["bucket", "slice"])
        .filter(may_match)
        .select("seekers", "members")
    )
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, parent long",
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, n_segments: int | None
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    kernel = partial(_fingerprints, shingle_words=shingle_words)
    hashed = materialize(
        map_column(
            docs.select(document_key(), "text"), "text", kernel, "fingerprint long"
        ),
        "simhash",
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints"
    )
    roots = component_roots(
        fingerprint_links(distinct, max_distance, n_segments), near="parent"
    )
    components = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    components = components.select(
        "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
    )
    representatives = components.join(
        prepare_skew_join_lookup(
            components.groupBy("root").agg(F.min("first").alias("leader"))
        ),
        "root",
    )
    return hashed.join(representatives.select("fingerprint", "leader"), "fingerprint")


def _split(count: int, max_distance: int) -> list[Segment]:
    """Split the fingerprint into segments so that any match is within the radius of at least one.

    This holds by the pigeonhole principle, since the sum of ``radius + 1`` exceeds ``max_distance``.
    """
    bounds = [64 - 64 * (count - i) // count for i in range(count + 1)]
    radii = [(max_distance - i) // count for i in range(count)]
    return [
        Segment(low, high - low, radius)
        for (low, high), radius in zip(pairwise(bounds), radii)
        if radius >= 0
    ]


def _buckets(segments: list[Segment]) -> Column:
    """Return the fingerprint's bucket key for each table, packing the segment index and value into one long."""
    values = [
        F.shiftrightunsigned("fingerprint", seg.shift).bitwiseAND((1 << seg.width) - 1)
        for seg in segments
    ]
    return F.array(*[value + (i << 32) for i, value in enumerate(values)])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges = [np.zeros((2, 0), np.int64)]
    buffer_size = 0
    for batch in batches:
        for probes, members in zip(
            *[
                np.split(values, offsets[1:-1])
                for values, offsets in map(ragged, batch.columns)
            ]
        ):
            probe_idx, member_idx = np.nonzero(
                np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
                <= max_distance
            )
            edges.append(np.stack([probes[probe_idx], members[member_idx]]))
            buffer_size += len(probe_idx) + _LINKS_PER_ARRAY
            if buffer_size >= _LINKS_HELD:
                yield _spanning_forest(np.hstack(edges))
                edges, buffer_size = edges[:1], 0
    yield _spanning_forest(np.hstack(edges))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root fingerprint to the smallest in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _fingerprints(texts: RaggedArray, shingle_words: int) -> dict[str, np.ndarray]:
    words, text_offsets = normalize_words(texts)
    n_words = np.diff(text_offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    offsets = lengths_to_offsets(n_shingles)
    text_idx = offsets_to_row_indices(offsets)
    first_word = np.arange(offsets[-1]) + (text_offsets - offsets)[text_idx]
    starts = words.offsets[first_word]
    ends = (
        words.offsets[
            np.minimum(first_word + shingle_words, text_offsets[text_idx + 1])
        ]
        - 1
    )
    data = words.values.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(data[a:b], SHINGLE_SEED)
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        np.uint64,
    )
    fingerprints = np.zeros(len(n_shingles), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * row_sums(hashes.view(np.int64) >> bit & 1, offsets) > n_shingles
        ).astype(np.int64) << bit
    return {"fingerprint": fingerprints}
