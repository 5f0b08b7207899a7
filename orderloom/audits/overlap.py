"""Audits of files that share order lines: near-duplicates and files that must be reloaded together.

Merges are last-write-wins and ignore modification times. Reloading an old month on its own
therefore overwrites the lines it shares with newer files, until those are reloaded too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.config import LINE_FIELDS, DEFAULT_CONVENTIONS, Conventions
from orderloom.operators.graphs import component_roots, find_reachable_successors
from orderloom.operators.records import select_fields
from orderloom.operators.running import running_row_number, with_running
from orderloom.schemas import FILE_KEY, LINE_KEY
from orderloom.scratch import materialize
from orderloom.skew import prepare_skew_join_lookup, distinct_keys, fan_out_join

# MinHash signatures of 256 values. Files with similarity 0.8 share an LSH band 99.7% of the time, and
# the 0.73 threshold is about three standard errors below 0.8 and more than four above 0.6.
BANDS = 32
HASHES_PER_BAND = 8
MIN_SIMILARITY = 0.73


def file_lines(
    grid: DataFrame,
    targets: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return the distinct lines of each readable order tab; ``targets`` filters the files and adds their month."""
    target_files = (
        None if targets is None else targets.select(*FILE_KEY, "source_yyyymm")
    )
    lines = select_fields(
        grid.filter("sheet_kind = 'order'"), LINE_FIELDS, target_files, conventions
    )
    lines = materialize(
        lines.drop("sheet_kind", "source_row_number").distinct(), "file-lines"
    )
    unreadable_files = distinct_keys(lines.filter("NOT readable"), *FILE_KEY)
    return lines.dropna().join(unreadable_files, FILE_KEY, "left_anti").drop("readable")


def _set_digest(*member_cols: str) -> Column:
    """Aggregate distinct members into an order-independent 128-bit digest, scoped by source."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), *member_cols)).alias(seed)
        for seed in ("high", "low")
    ]
    return F.struct("source", *hash_halves)


def _group_files_by_content(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file with its ``content`` digest, and each digest with its lowest file ID and ``copies`` count."""
    file_digests = materialize(
        lines.groupBy(FILE_KEY).agg(_set_digest(*LINE_FIELDS).alias("content")),
        "contents",
    )
    first_file_id = F.min("source_file_id").alias("source_file_id")
    return file_digests, file_digests.groupBy("source", "content").agg(
        first_file_id, F.count("*").alias("copies")
    )


def exact_copies(lines: DataFrame) -> DataFrame:
    """Return files with exactly the same lines as another file, one row per file rather than per pair."""
    file_digests, content_groups = _group_files_by_content(lines)
    duplicate_groups = content_groups.filter("copies > 1").selectExpr(
        "content", "source_file_id AS first_file_id", "copies"
    )
    return file_digests.join(duplicate_groups, "content").drop("content")


def near_duplicates(
    lines: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return near-duplicate file pairs within each source, with the estimated Jaccard similarity of their lines.

    Exact copies are deduplicated by content digest first, so a large group of them adds no cost
    until it is expanded into pairs. Files are compared only if their signatures share an LSH band.
    """
    file_digests, content_groups = _group_files_by_content(lines)
    similar_pairs = _find_similar_pairs(
        _minhash_signatures(lines.join(content_groups, FILE_KEY))
    ).filter(F.col("similarity") >= min_similarity)
    identical_pairs = content_groups.filter("copies > 1").selectExpr(
        "content", "content AS other", "1D AS similarity"
    )
    left_files = similar_pairs.unionByName(identical_pairs).join(
        file_digests.withColumnRenamed("source_file_id", "one"), "content"
    )
    right_files = file_digests.selectExpr(
        "content AS other", "source_file_id AS another"
    )
    pair_exprs = ["least(one, another) AS file_a", "greatest(one, another) AS file_b"]
    return (
        fan_out_join(left_files, right_files, "other", "one")
        .filter("content != other OR one < another")
        .selectExpr("source", *pair_exprs, "similarity AS similarity_estimate")
    )


def _minhash_signatures(lines: DataFrame) -> DataFrame:
    min_hashes_sql = ", ".join(
        f"min(xxhash64(line, band, {index}))" for index in range(HASHES_PER_BAND)
    )
    signatures = (
        lines.select("content", F.xxhash64(*LINE_FIELDS).alias("line"))
        .withColumn("band", F.expr(f"explode(sequence(1, {BANDS}))"))
        .groupBy("content", "band")
        .agg(F.expr(f"array({min_hashes_sql}) AS minima"))
        .groupBy("content")
        .agg(F.expr("sort_array(collect_list(struct(band, minima))).minima AS bands"))
    )
    return materialize(signatures, "signatures")


def _find_similar_pairs(signatures: DataFrame) -> DataFrame:
    """Score each LSH candidate pair once, in its first shared band, using the low byte of each MinHash value."""
    sketches = signatures.selectExpr(
        "content",
        "transform(bands, band -> xxhash64(content.source, band)) AS buckets",
        "transform(flatten(bands), minimum -> tinyint((minimum & 255) - 128)) AS sketch",
    )
    buckets = sketches.select("*", F.posexplode("buckets").alias("band", "bucket"))
    shared_buckets = buckets.groupBy("bucket").count().filter("count > 1")
    bucket_members = buckets.select("content", "band", "bucket").join(
        prepare_skew_join_lookup(shared_buckets), "bucket", "left_semi"
    )
    candidates = bucket_members.join(sketches, "content").selectExpr(
        "bucket", "content", "sketch", "slice(buckets, 1, band) AS earlier"
    )
    candidates = materialize(candidates, "buckets")
    match_ratio_sql = "array_size(array_remove(zip_with(sketch, other_sketch, (a, b) -> a = b), false)) / array_size(sketch)"
    return (
        fan_out_join(
            candidates,
            candidates.toDF("bucket", "other", "other_sketch", "other_earlier"),
            "bucket",
            "content",
        ).filter(
            "content < other AND content.source = other.source AND NOT arrays_overlap(earlier, other_earlier)"
        )
        # Correct for collisions: 1 in 256 differing MinHash values match on the low byte by chance.
        .selectExpr(
            "content", "other", f"(256 * {match_ratio_sql} - 1) / 255 AS similarity"
        )
    )


def reload_groups(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Group target files into connected components by shared lines and assign each file its reload position."""
    files_per_line = lines.groupBy(LINE_KEY).agg(
        F.min("source_file_id").alias("parent"), F.count("*").alias("files")
    )
    edges = (
        lines.join(
            prepare_skew_join_lookup(files_per_line.filter("files > 1")), LINE_KEY
        )
        .selectExpr("source", "source_file_id AS node", "parent")
        .filter("node != parent")
        .distinct()
    )
    roots = component_roots(edges, near="source").withColumnRenamed(
        "node", "source_file_id"
    )
    files = targets.join(roots, "source_file_id", "left").selectExpr(
        *FILE_KEY, "source_yyyymm", "coalesce(parent, source_file_id) AS group_id"
    )
    group_sizes = roots.groupBy(F.expr("parent AS group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    return (
        with_running(
            files,
            ["group_id"],
            ["source_yyyymm", "source_file_id"],
            reload_position=running_row_number(),
        )
        .join(prepare_skew_join_lookup(group_sizes), "group_id", "left")
        .fillna(1, ["group_size"])
        .select(*FILE_KEY, "group_id", "group_size", "reload_position")
    )


def reload_cascade(lines: DataFrame) -> DataFrame:
    """For each file, return the later files that must be reloaded after it, with their distance in hops.

    Lines shared by the same set of files produce the same edges, so each such clique is processed once.
    """
    files_per_line = lines.groupBy(LINE_KEY).agg(
        _set_digest("source_file_id").alias("clique"), F.count("*").alias("files")
    )
    clique_members = (
        lines.join(
            prepare_skew_join_lookup(files_per_line.filter("files > 1")), LINE_KEY
        )
        .select(
            "clique",
            F.struct("source", "source_yyyymm", "source_file_id").alias("node"),
        )
        .distinct()
    )
    return find_reachable_successors(materialize(clique_members, "cliques")).selectExpr(
        "origin.source",
        "origin.source_file_id",
        "node.source_file_id AS affected_file_id",
        "node.source_yyyymm AS affected_yyyymm",
        "hops",
    )
