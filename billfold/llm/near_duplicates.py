"""Cluster near-duplicate documents using LSH on DartMinHash signatures, followed by exact comparison.

Identical texts map to one node. Nodes that share an LSH band are candidates, and a cluster is a connected component
of the candidate pairs verified as similar. Bucket sizes are not capped and a bucket's pairs are never materialized:

1. Compare each bucket's members with its pivot, the best-connected member. This resolves a group of near duplicates
   in linear time, regardless of its size.
2. Where a pivot group still spans multiple clusters, count its shingles and prune texts that share too few with
   other clusters to have another edge. This excludes texts that only quote a common passage.
3. Compare the remaining texts in tiles of bounded size. Each tile emits only the edges that merge two clusters.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from billfold.llm.darts import band_keys, dart_signatures, shingle_bags
from billfold.llm.frames import (
    with_working_columns,
    restore_columns,
    row_hash,
    make_text_udf,
)
from billfold.llm.texts import Bags, run_offsets
from billfold.operators.components import connected_components
from billfold.operators.relations import broadcast_if_small, join_skew_aware
from billfold.session import materialize

# Approximate (min, max) block size in bytes. Each tile holds one block of probes and one block of members.
_BLOCK_BYTES = (2**16, 2**20)
# Per-text overhead in bytes, added when sizing blocks.
_NODE_BYTES = 256
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Texts match if the weighted Jaccard similarity of their word shingles is at least `threshold`. A shingle's weight
    is its count raised to `repeat_power`; 0 compares unweighted sets. A pair with similarity s shares no band with
    probability (1 - s**band_rows)**bands: by default 5e-5 at 0.8 and 2e-10 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    repeat_power: float = 1.0
    bands: int = 25
    band_rows: int = 5

    def bags(self, texts: list[str]) -> Bags:
        """Return the weighted shingles of each text."""
        return shingle_bags(texts, self.shingle_words, self.repeat_power)


def cluster_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the lowest `doc_id` in each document's cluster of direct and transitive matches.

    Matching ignores case and whitespace differences. A text shorter than a shingle is treated as one shingle. Texts
    without words match only if identical, with null treated as empty. IDs may be duplicated or null; a cluster with
    only null IDs has a null `class_id`. The result does not depend on row order or partitioning.
    """
    clusters_df = _build_clusters(docs_df, config).select("node", "class_id")
    return restore_columns(
        join_skew_aware(
            with_working_columns(docs_df, node=_fingerprint()), clusters_df, "node"
        ),
        docs_df,
        "class_id",
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last), unchanged, from each `cluster_near_duplicates` cluster.

    Ties are broken by hash, and identical rows are deduplicated.
    """
    dropped_nodes_df = materialize(
        _build_clusters(docs_df, config).where(~col("is_kept")).select("node")
    )
    working_df = with_working_columns(
        docs_df, node=_fingerprint(), id=col("doc_id"), order=row_hash(0)
    )
    # Spark also applies this window limit before the shuffle, so each duplicate group sends one row per task.
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(col("id").asc_nulls_last(), "order")
    )
    deduped_df = working_df.withColumn("place", row_number).where(col("place") == 1)
    return restore_columns(
        deduped_df.join(
            broadcast_if_small(dropped_nodes_df, dropped_nodes_df.count()),
            "node",
            "left_anti",
        ),
        docs_df,
    )


def _fingerprint() -> Column:
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _build_clusters(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `class_id` and an `is_kept` flag marking the cluster's representative."""
    keyed_df = docs_df.select(_fingerprint().alias("node"), "doc_id", "text")
    sketches_df = materialize(_compute_sketches(keyed_df, config))
    candidates_df = materialize(_find_candidates(sketches_df))
    texts_df = materialize(_get_candidate_texts(keyed_df, candidates_df))
    groups_df = materialize(_build_pivot_groups(candidates_df))

    is_pivot = col("node") == col("pivot")
    members_df = groups_df.withColumns({"label": col("node"), "is_probe": is_pivot})
    roots_df = connected_components(
        _find_similarity_edges(members_df, texts_df, config), "one", "other"
    )
    labelled_df = (
        groups_df.where(~is_pivot)
        .join(roots_df, "node", "left")
        .withColumn("label", coalesce("root", "node"))
    )
    unresolved_df = materialize(_filter_mixed_groups(labelled_df.drop("root")))
    remaining_df = materialize(
        _with_probes(
            materialize(_filter_by_shared_weight(unresolved_df, texts_df, config))
        )
    )
    merged_roots_df = connected_components(
        _find_similarity_edges(remaining_df, texts_df, config), "one", "other"
    ).toDF("root", "late_root")

    nodes_df = sketches_df.join(roots_df, "node", "left").select(
        "node", "doc_id", coalesce("root", "node").alias("root")
    )
    nodes_df = join_skew_aware(nodes_df, merged_roots_df, "root", "left")
    nodes_df = nodes_df.select(
        "node", "doc_id", coalesce("late_root", "root").alias("root")
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "node")
    clustered_df = join_skew_aware(
        nodes_df, nodes_df.groupBy("root").agg(F.min(sort_key).alias("kept")), "root"
    )
    is_representative = col("node") == col("kept.node")
    return clustered_df.select(
        "node", col("kept.doc_id").alias("class_id"), is_representative.alias("is_kept")
    )


def _compute_sketches(keyed_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's lowest ID, size in bytes and LSH buckets (one per band)."""

    def compute_buckets(texts: list[str]) -> dict[str, list[np.ndarray]]:
        bags = config.bags(texts)
        bucket_keys = band_keys(
            dart_signatures(bags, config.bands * config.band_rows), config.bands
        )
        return {
            "buckets": [
                keys if num_shingles else keys[:0]
                for keys, num_shingles in zip(bucket_keys, bags.totals(), strict=True)
            ]
        }

    sketches_df = keyed_df.withColumns(
        {
            "bytes": coalesce(octet_length("text"), lit(0)) + _NODE_BYTES,
            "buckets": make_text_udf(compute_buckets, "buckets array<bigint>")(
                col("text")
            )["buckets"],
        }
    )
    return sketches_df.groupBy("node", "bytes", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )


def _find_candidates(sketches_df: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared `buckets` and the total size of those buckets (`reach`)."""
    members_df = sketches_df.select("node", explode("buckets").alias("bucket"))
    collisions_df = join_skew_aware(
        members_df,
        members_df.groupBy("bucket").count().where(col("count") > 1),
        "bucket",
    )
    candidates_df = collisions_df.groupBy("node").agg(
        F.sum("count").alias("reach"), collect_list("bucket").alias("buckets")
    )
    return candidates_df.join(sketches_df.drop("buckets"), "node")


def _get_candidate_texts(keyed_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Look up each candidate's text. The join key includes `doc_id` to avoid skew from duplicate texts."""
    join_key = struct("node", "doc_id").alias("first_copy")
    candidate_keys_df = broadcast_if_small(
        candidates_df.select(join_key), candidates_df.count()
    )
    matched_df = keyed_df.select(join_key, "text").join(
        candidate_keys_df, "first_copy", "left_semi"
    )
    return matched_df.select("first_copy.node", "text").dropDuplicates(["node"])


def _build_pivot_groups(candidates_df: DataFrame) -> DataFrame:
    """Return (pivot, node, bytes) rows grouping the members of all buckets with the same pivot, including the pivot."""
    members_df = candidates_df.select(
        "node", "bytes", "reach", explode("buckets").alias("bucket")
    )
    pivots_df = members_df.groupBy("bucket").agg(
        F.max(struct("reach", "node"))["node"].alias("pivot")
    )
    return (
        join_skew_aware(members_df, pivots_df, "bucket")
        .select("pivot", "node", "bytes")
        .distinct()
    )


def _filter_mixed_groups(members_df: DataFrame) -> DataFrame:
    mixed_df = (
        members_df.groupBy("pivot")
        .agg((F.min("label") != F.max("label")).alias("is_mixed"))
        .where("is_mixed")
    )
    return join_skew_aware(members_df, mixed_df, "pivot").drop("is_mixed")


def _filter_by_shared_weight(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingle weight with other clusters for a match to be possible.

    In a pair with similarity t, both texts share at least a fraction t of their weight, and the lower-weight text at
    least 2t / (1 + t). The `may_be_lighter` column flags members that meet this stricter bound.
    """

    def compute_shingle_weights(texts: list[str]) -> dict[str, list[np.ndarray]]:
        bags = config.bags(texts)
        normalized_weights = bags.weights / bags.totals(bags.weights)[bags.owner]
        return {
            "shingle": bags.split(bags.elements.view(np.int64)),
            "share": bags.split(normalized_weights),
        }

    weights_udf = make_text_udf(
        compute_shingle_weights, "shingle array<bigint>, share array<double>"
    )
    nodes_df = (
        members_df.select("node", "label")
        .dropDuplicates(["node"])
        .join(texts_df, "node")
    )
    nodes_df = nodes_df.select(
        "node", xxhash64("label").alias("mark"), weights_udf(col("text")).alias("bag")
    )
    shingles_df = nodes_df.select(
        "node", "mark", inline(arrays_zip("bag.shingle", "bag.share"))
    )
    shingle_flags_df = shingles_df.groupBy("shingle").agg(
        (F.min("mark") != F.max("mark")).alias("is_contested")
    )
    shared_weights_df = (
        join_skew_aware(shingles_df, shingle_flags_df.where("is_contested"), "shingle")
        .groupBy("node")
        .sum("share")
    )
    shared_fraction = col("sum(share)") + _ROUNDING_TOLERANCE
    threshold = config.threshold
    may_be_lighter = (shared_fraction >= 2 * threshold / (1 + threshold)).alias(
        "may_be_lighter"
    )
    return members_df.join(
        shared_weights_df.where(shared_fraction >= threshold).select(
            "node", may_be_lighter
        ),
        "node",
    )


def _with_probes(members_df: DataFrame) -> DataFrame:
    """Return pivot groups that may have more edges, with `is_probe` set on at least one endpoint of each such edge.

    Both the members outside the largest cluster and those flagged `may_be_lighter` are valid probe sets, so the
    smaller set by bytes is used.
    """
    lighter_bytes = F.sum(col("bytes") * col("may_be_lighter").cast("int"))
    cluster_sizes_df = members_df.groupBy("pivot", "label").agg(
        F.sum("bytes").alias("bytes"), lighter_bytes.alias("lighter")
    )
    group_stats_df = cluster_sizes_df.groupBy("pivot").agg(
        F.max(struct("bytes", "label"))["label"].alias("largest"),
        (F.sum("bytes") - F.max("bytes")).alias("outside"),
        F.sum("lighter").alias("lighter"),
    )
    is_outside_largest = col("label") != col("largest")
    is_probe = when(col("lighter") < col("outside"), col("may_be_lighter")).otherwise(
        is_outside_largest
    )
    unresolved_df = join_skew_aware(
        members_df, group_stats_df.where(least("outside", "lighter") > 0), "pivot"
    )
    return unresolved_df.select(
        "pivot", "node", "bytes", "label", is_probe.alias("is_probe")
    )


def _find_similarity_edges(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with all its members; return enough edges between labels to connect all matches."""
    min_block_bytes, max_block_bytes = _BLOCK_BYTES
    probe_bytes = F.sum(col("bytes") * col("is_probe").cast("int"))
    # Sizing member blocks to match the probes increases parallelism while at most doubling the shuffled data.
    member_block_bytes = least(
        greatest(probe_bytes, lit(min_block_bytes)), lit(max_block_bytes)
    )
    grids_df = members_df.groupBy("pivot").agg(
        ceil(probe_bytes / max_block_bytes).alias("rows"),
        ceil(F.sum("bytes") / member_block_bytes).alias("columns"),
    )
    tile_row = pmod(xxhash64("node", lit(0)), "rows")
    tile_column = pmod(xxhash64("node", lit(1)), "columns")

    def build_tiles(count_col: str, make_tile: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), make_tile)

    member_tiles = build_tiles("rows", lambda index: array(index, tile_column))
    probe_tiles = build_tiles("columns", lambda index: array(tile_row, index))
    node_tiles = when(
        col("is_probe"), array_union(member_tiles, probe_tiles)
    ).otherwise(member_tiles)
    exploded_df = (
        join_skew_aware(members_df, grids_df, "pivot")
        .join(texts_df, "node")
        .withColumn("tile", explode(node_tiles))
    )
    tiled_df = exploded_df.select(
        "pivot",
        "tile",
        "label",
        col("text").cast("binary"),
        (col("is_probe") & (col("tile")[0] == tile_row)).alias("is_probe"),
    )
    by_tile = tiled_df.groupBy("pivot", "tile")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, config), "one binary, other binary"
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe with the whole tile in one vectorized pass, merging clusters as edges are found."""
    bags = config.bags(
        [text.decode(errors="replace") for text in tile["text"].to_pylist()]
    )
    lengths = bags.totals()
    total_weights = bags.totals(bags.weights)
    offsets = run_offsets(lengths)
    unique_shingles, shingle_ids = np.unique(bags.elements, return_inverse=True)
    encoded_labels = tile["label"].combine_chunks().dictionary_encode()
    cluster_ids = encoded_labels.indices.to_numpy().copy()

    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        in_other_cluster = cluster_ids != cluster_ids[probe]
        if not in_other_cluster.any():
            break
        probe_slice = slice(offsets[probe], offsets[probe] + lengths[probe])
        probe_weights = np.zeros(len(unique_shingles))
        probe_weights[shingle_ids[probe_slice]] = bags.weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_weights[shingle_ids], bags.weights), offsets
        )
        is_similar = (
            overlap / (total_weights + total_weights[probe] - overlap)
            + _ROUNDING_TOLERANCE
            >= config.threshold
        )
        matched_ids = np.unique(cluster_ids[in_other_cluster & is_similar])
        edges += [(cluster_ids[probe], matched_id) for matched_id in matched_ids]
        cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_ids[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "one": encoded_labels.dictionary.take(src),
            "other": encoded_labels.dictionary.take(dst),
        }
    )
