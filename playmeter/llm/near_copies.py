"""Near-duplicate detection using min-max hashing, LSH banding and exact Jaccard verification.

Each permutation yields two signature values, its minimum and its maximum (Ji et al., "Min-Max Hash
for Jaccard Similarity", 2013). Each matches between two sets with probability equal to their Jaccard
similarity, so half the permutations give the same signature length, at a slightly lower variance.

The candidate pairs within an LSH bucket are never fully materialized:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with the *leader* (the member with the smallest row key) of each of its
   buckets. This already connects most of a duplicate cluster.
3. A leader's *followers* (the other members) that are still in different components are compared block by
   block within tasks, which emit only edges that merge components. Pairs within the largest component are
   skipped, since they are already connected. When followers span several blocks, those with too many
   unique shingles to match any other are pruned first. No candidate match is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmeter.llm import words as W
from playmeter.llm.frames import (
    MAX_HOT_KEYS,
    broadcast_if_few_rows,
    join_skewed,
    join_sparse,
    join_salted_groups,
    select_retained_docs,
    row_key,
    stored,
    get_column_type,
)
from playmeter.operators.components import connected_components
from playmeter.operators.keys import union_by_name

SAMPLE_ONE_IN = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. The number of bands, each of ``band_size`` values, is chosen so that a pair at
    the threshold is missed with probability at most ``miss_rate``. A task compares two blocks of about
    ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 250_000

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_size) > 0
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def permutations(self) -> int:
        """Number of hash permutations, which is half the signature length."""
        band_miss_prob = max(1 - (self.percent / 100) ** self.band_size, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_miss_prob) / 2) * self.band_size

    def links(self, intersection_size, size, other_size):
        """Check whether the given set sizes meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to its connected component of near-duplicates.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    uses its whole word sequence as its only shingle. A null or blank text has no shingles and matches
    nothing. Every match is verified on the full sets, with shingles represented as 64-bit hashes.

    Returns, per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component,
    nulls last) and ``kept``, which is true for that document. Identical rows get identical results.
    """
    return _flag_duplicates(docs, similarity).select(
        F.col("row.id").alias("doc_id"),
        "n_shingles",
        F.col("component.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return select_retained_docs(docs, _flag_duplicates(docs, similarity))


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = W.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    ngrams = W.ngram_hashes(
        np.insert(W.hash_words(words), np.repeat(offsets[1:], padding), 0), shingle_size
    )
    starts = W.sizes_to_offsets(word_counts + padding)[:-1]
    ends = starts + np.maximum(word_counts + padding - shingle_size + 1, 0)
    sorted_shingles = (
        np.sort(ngrams[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [shingles[W.change_mask(shingles)] for shingles in sorted_shingles]


def compute_min_max_signatures(
    shingle_sets: list[np.ndarray], permutations: int
) -> np.ndarray:
    """Return one signature per set: the minima under all permutations, then the maxima. Sets must be non-empty."""
    hashes = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).astype(np.uint32)
    starts = W.sizes_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    coefficients = (
        W.mix64(np.arange(1, permutations + 1, dtype=np.uint64) * W.GOLDEN_RATIO_64)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    signatures = np.empty((2, permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for i, (multiplier, shift) in enumerate(coefficients):
        np.multiply(hashes, multiplier | 1, out=permuted)
        permuted += shift
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * permutations, len(shingle_sets)).T


def _flag_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key(docs), "text")
    schema = f"row {get_column_type(texts, 'row')}, n_shingles long, digest binary, buckets array<long>"
    signatures = stored(
        texts.mapInArrow(partial(_compute_batch_signatures, similarity), schema)
    )
    exact_duplicates = _with_leaders(
        signatures.filter("n_shingles > 0").select("row", "digest"), "digest"
    )
    deduplicated = signatures.join(
        broadcast_if_few_rows(exact_duplicates.select("row")), "row", "left_anti"
    )
    bucket_members = deduplicated.select("row", F.explode("buckets").alias("bucket"))
    candidates = _build_candidate_sets(
        texts, _with_leaders(bucket_members, "bucket"), similarity
    )

    initial_components = connected_components(
        _find_leader_edges(candidates, similarity)
    )
    new_edges = stored(_find_follower_edges(candidates, initial_components, similarity))
    components = (
        initial_components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(initial_components))
    )

    duplicate_nodes = _with_component(exact_duplicates, components, "leader").select(
        F.col("row").alias("node"), "component"
    )
    assignments = _with_component(
        signatures.select("row", "n_shingles"), components.union(duplicate_nodes), "row"
    )
    return assignments.withColumn("kept", F.col("row") == F.col("component"))


def _with_leaders(members: DataFrame, group_col: str) -> DataFrame:
    """Pair each ``row`` with the smallest row key in its group as ``leader``, excluding self-pairs.

    Members are shuffled once, for a window over each group. Hot keys, detected by sampling and limited to
    ``MAX_HOT_KEYS``, get their leader by aggregation instead and are salted to avoid skewed partitions.
    """
    sample = members.filter(F.xxhash64("row") % SAMPLE_ONE_IN == 0)
    counts = stored(sample.groupBy(group_col).count().filter("count > 2"))
    hot_keys = counts.filter(
        F.col("count") > counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS
    ).select(group_col)
    hot_leaders = stored(
        members.join(F.broadcast(hot_keys), group_col)
        .groupBy(group_col)
        .agg(F.min("row").alias("leader"))
    )
    salted_window = Window.partitionBy(
        group_col, F.when(F.isnotnull("leader"), F.hash("row"))
    )
    leader = F.coalesce("leader", F.min("row").over(salted_window)).alias("leader")
    assignments = members.join(F.broadcast(hot_leaders), group_col, "left").select(
        "row", leader
    )
    return stored(assignments.filter("row != leader").distinct())


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``, defaulting to the node itself if unmatched."""
    joined = join_skewed(
        df, components.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _build_candidate_sets(
    texts: DataFrame, followers: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document that shares a bucket, with its ``shingles``, ``leaders`` and ``followers`` count."""
    leader_rows = followers.select(F.col("leader").alias("row"))
    agg_exprs = F.collect_list("leader").alias("leaders"), F.count_if(
        F.isnull("leader")
    ).alias("followers")
    roles = stored(
        union_by_name([followers, leader_rows]).groupBy("row").agg(*agg_exprs)
    )
    schema = f"{roles.schema.toDDL()}, n_shingles long, shingles array<long>"
    candidates = stored(
        join_sparse(texts, roles).mapInArrow(
            partial(_compute_batch_shingles, similarity), schema
        )
    )
    return (
        candidates
        if candidates.count() == roles.count()
        else stored(candidates.dropDuplicates(["row"]))
    )


def _find_leader_edges(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    leaders = (
        candidates.filter("followers > 0")
        .drop("leaders")
        .toDF("leader", "followers", "leader_size", "leader_shingles")
    )
    followers = candidates.select(
        "row", "n_shingles", "shingles", F.explode("leaders").alias("leader")
    )
    pairs = join_salted_groups(followers, leaders, "leader", "followers", ["row"])
    intersection_size = F.size(F.array_intersect("shingles", "leader_shingles")).cast(
        "long"
    )
    overlaps = stored(
        pairs.select(
            "row",
            "leader",
            "n_shingles",
            "leader_size",
            intersection_size.alias("shared"),
        )
    )
    matches = overlaps.filter(
        similarity.links(F.col("shared"), F.col("n_shingles"), F.col("leader_size"))
    )
    return matches.select(F.col("row").alias("a"), F.col("leader").alias("b"))


def _find_follower_edges(
    candidates: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between the components of followers that share a leader.

    Followers outside the largest component are assigned to the first ``stray_blocks`` blocks. Each task
    compares one of those blocks with a block of equal or higher index.
    """
    followers = candidates.select(
        "row", "n_shingles", F.explode("leaders").alias("leader")
    )
    members = stored(_with_component(followers, components, "row"))
    unresolved = _filter_multi_component_groups(members, similarity)
    if not (
        large_groups := unresolved.filter("stray_blocks + other_blocks > 2")
    ).isEmpty():
        unmatchable = stored(
            _find_unmatchable_members(large_groups, candidates, similarity)
        )
        unresolved = _filter_multi_component_groups(
            members.join(unmatchable, ["leader", "row"], "left_anti"), similarity
        )

    is_minor = F.col("component") != F.col("largest")
    n_minor = F.col("stray_blocks")
    n_major = F.col("other_blocks")
    block = F.when(is_minor, F.pmod(F.xxhash64("row"), n_minor)).otherwise(
        n_minor + F.pmod(F.xxhash64("row"), n_major)
    )
    n_tiles = F.when(is_minor, n_minor + n_major).otherwise(n_minor)
    block_assignments = unresolved.select(
        "leader", "row", "component", block.alias("block"), n_tiles.alias("met")
    )
    tiles = (
        candidates.join(broadcast_if_few_rows(block_assignments), "row")
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("met") - 1))
        )
        .select(
            "leader",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") <= F.col("other")).alias("probes"),
            "component",
            "shingles",
        )
    )
    node_type = get_column_type(tiles, "component")
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: _find_spanning_edges(tile, similarity),
        f"a {node_type}, b {node_type}",
    )


def _filter_multi_component_groups(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the follower groups that span multiple components, adding per-leader statistics to each row."""
    component_stats = members.groupBy("leader", "component").agg(
        F.sum("n_shingles").alias("load"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("size"),
    )
    leader_stats = component_stats.groupBy("leader").agg(
        F.sum("size").alias("size"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / similarity.block_shingles).alias(
            "stray_blocks"
        ),
        F.ceil(F.max("load") / similarity.block_shingles).alias("other_blocks"),
    )
    return stored(
        join_salted_groups(
            members,
            stored(leader_stats.filter("stray_blocks > 0")),
            "leader",
            "size",
            ["row"],
        )
    )


def _find_unmatchable_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find members that cannot reach the threshold even if another member had all their non-unique shingles."""
    member_sets = candidates.join(broadcast_if_few_rows(members), "row", "left_semi")
    shingles = member_sets.select("row.*", F.explode("shingles").alias("shingle"))
    owner_key = F.struct(
        *(F.any_value(name).alias(name) for name in shingles.columns[:-1])
    ).alias("row")
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(owner_key, F.count("*").alias("owners"))
        .filter("owners = 1")
    )
    max_overlap = F.col("n_shingles") - F.col("unshared")
    return (
        members.join(
            unique_shingles.groupBy("row").agg(F.count("*").alias("unshared")), "row"
        )
        .filter(
            ~similarity.links(
                max_overlap, F.col("n_shingles"), F.greatest(max_overlap, "smallest")
            )
        )
        .select("leader", "row")
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each probe set with all sets in the tile and return a spanning forest of edges between components."""
    shingles, offsets = W.flatten_lists(tile["shingles"].combine_chunks())
    shingle_ids = shingles.dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    label_map = {}
    labels = np.array(
        [
            label_map.setdefault((*key.values(),), len(label_map))
            for key in tile["component"].to_pylist()
        ]
    )
    # Only shingles that occur at least twice in the tile can contribute to an intersection.
    max_overlaps = np.add.reduceat(
        np.bincount(shingle_ids)[shingle_ids] > 1, offsets[:-1]
    )
    in_probe = np.zeros(len(shingle_ids), bool)
    edges = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        can_match = similarity.links(
            np.minimum(max_overlaps, max_overlaps[probe]), sizes, sizes[probe]
        )
        candidates = np.flatnonzero(can_match & (labels != labels[probe]))
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        positions, starts = W.concat_ranges(offsets[candidates], sizes[candidates])
        in_probe[probe_shingles] = True
        intersection_sizes = np.add.reduceat(
            in_probe[shingle_ids[positions]], starts[:-1]
        )
        in_probe[probe_shingles] = False
        matches = candidates[
            similarity.links(intersection_sizes, sizes[candidates], sizes[probe])
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(probe, match) for match in matches[first_indices]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "a": tile["component"].take(endpoints[:, 0]),
            "b": tile["component"].take(endpoints[:, 1]),
        }
    )


def _compute_batch_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in W.slice_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = compute_min_max_signatures(
            [shingles for shingles in shingle_sets if len(shingles)],
            similarity.permutations,
        )
        # A permutation's minimum and maximum fall into different bands, so the values within a band are independent.
        n_bands = signatures.shape[1] // similarity.band_size
        buckets = np.arange(1, n_bands + 1, dtype=np.uint64)
        for i in range(similarity.band_size):
            buckets = W.mix64(
                buckets * W.GOLDEN_RATIO_64 + signatures[:, i :: similarity.band_size]
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                    pa.binary(),
                ),
                "buckets": W.to_list_array(
                    buckets.ravel().view(np.int64),
                    W.sizes_to_offsets((sizes > 0) * n_bands),
                ),
            }
        )


def _compute_batch_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in W.slice_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = W.to_list_array(
            np.concatenate(shingle_sets).view(np.int64), W.sizes_to_offsets(sizes)
        )
        yield batch.drop_columns("text").append_column(
            "n_shingles", sizes
        ).append_column("shingles", shingles)
