"""Detect benchmark contamination with greedy string tiling, even when parts of an item are reordered.

A *seed* is a token n-gram of the minimum tile length, so every tile consists of shared seeds.

1. Prefilter: one pass reduces each document to an *excerpt*, the tokens covered by seeds found in a
   bitmap of benchmark seeds. The fixed-size bitmap can give false positives but no false negatives.
2. Generate candidates: join excerpt seeds with benchmark seeds. The number of item tokens covered by
   shared seeds is an upper bound on tile coverage, which prunes nearly all pairs.
3. Verify: tile the remaining pairs and compare each item's coverage with the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm import words as W
from playmeter.llm.frames import (
    broadcast_if_few_rows,
    join_salted_groups,
    row_key,
    stored,
    get_column_type,
    exclude_rows,
)
from playmeter.llm.tiling import greedy_tiles
from playmeter.operators.lookup import join_lookup

BITMAP_BLOCKS = 1 << 20
STOCK_PHRASE_USES = 32

_TILES = pa.list_(
    pa.struct({"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()})
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: tiles of ``min_tile`` or more tokens must cover at least ``min_coverage`` of an item."""

    min_tile: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(f"impossible settings: {self}")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all matching pairs of a document and a ``benchmark`` item (``item_id``, ``text``).

    Tokens are whitespace-separated words, lowercased and stripped to letters and digits. Items shorter
    than the minimum tile length, including null ones, never match. Duplicate rows yield a single pair.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``. Tile starts are zero-based token offsets.
    """
    _, matches = _find_excerpts_and_matches(docs, benchmark, config)
    return matches.select(
        F.col("row.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        "coverage",
        "tiles",
    )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Summarize the results of ``find_benchmark_matches`` for each input row.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and ``tiles`` of
    the highest-coverage item (ties broken by smallest id). The last three are null for clean documents.
    """
    excerpts, matches = _find_excerpts_and_matches(docs, benchmark, config)
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("order"), "item", "coverage", "tiles")
    )
    match_summary = matches.groupBy("row").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        excerpts.select("row")
        .join(match_summary, "row", "left")
        .select(
            F.col("row.id").alias("doc_id"),
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.col("best.item.id").alias("item_id"),
            "best.coverage",
            "best.tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    _, matches = _find_excerpts_and_matches(docs, benchmark, config)
    return exclude_rows(docs, matches)


def _find_excerpts_and_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts of all documents and their benchmark matches, both materialized."""
    item_texts = benchmark.select(row_key(benchmark, "item_id"), "text").distinct()
    items = stored(
        _extract_excerpts(item_texts, config, None).select(
            F.col("row").alias("item"), "tokens", "seeds"
        )
    )
    excerpts = stored(
        _extract_excerpts(
            docs.select(row_key(docs), "text"), config, _build_seed_bitmap(items)
        )
    )
    nonempty_excerpts = excerpts.filter(F.size("seeds") > 0)

    pairs = stored(_find_candidate_pairs(nonempty_excerpts, items, config))
    doc_counts = pairs.groupBy("item").agg(F.count("*").alias("documents"))
    patterns = stored(
        items.select("item", F.col("tokens").alias("pattern")).join(doc_counts, "item")
    )
    candidate_docs = (
        nonempty_excerpts.join(
            broadcast_if_few_rows(pairs.select("row")), "row", "left_semi"
        )
        .drop("seeds")
        .distinct()
    )
    scored_pairs = join_salted_groups(
        pairs.join(candidate_docs, "row"), patterns, "item", "documents", ["row"]
    ).mapInArrow(
        lambda batches: _compute_tiles(batches, config.min_tile),
        f"row {get_column_type(pairs, 'row')}, item {get_column_type(pairs, 'item')}, coverage double, "
        "tiles array<struct<item_start: long, doc_start: long, length: long>>",
    )
    return excerpts, stored(
        scored_pairs.filter(F.col("coverage") >= config.min_coverage)
    )


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    block = F.shiftright("seed", 6).bitwiseAND(BITMAP_BLOCKS - 1)
    blocks = (
        seeds.groupBy(block.alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BLOCKS, np.int64)
    bitmap[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the (``row``, ``item``) pairs whose shared seeds could meet the coverage threshold.

    A frequent seed (``stock``) would pair many items with every document that contains it. To avoid this
    fan-out, frequent seeds are excluded from the join and their tokens are assumed to match (``granted``),
    unless they alone could meet the threshold for the item.
    """

    def count_covered_tokens(starts: Column) -> Column:
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + config.min_tile - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def meets_min_coverage(token_count: Column) -> Column:
        return token_count / F.col("length") >= config.min_coverage

    seeds = items.select(
        "item",
        F.size("tokens").alias("length"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    frequent_seeds = stored(
        seeds.groupBy("seed")
        .agg((F.count("*") > STOCK_PHRASE_USES).alias("stock"))
        .filter("stock")
    )
    seeds_by_item = (
        seeds.join(broadcast_if_few_rows(frequent_seeds), "seed", "left")
        .groupBy("item", "length")
        .agg(
            count_covered_tokens(
                F.collect_list(F.when(F.col("stock"), F.col("start")))
            ).alias("granted"),
            F.collect_list(F.struct("seed", "start", "stock")).alias("seeds"),
        )
    )
    needs_all_seeds = meets_min_coverage(F.col("granted"))
    seed_index = stored(
        seeds_by_item.select("item", "length", "granted", F.inline("seeds"))
        .filter(needs_all_seeds | F.col("stock").isNull())
        .select(
            "seed",
            "start",
            "item",
            "length",
            F.when(needs_all_seeds, 0).otherwise(F.col("granted")).alias("granted"),
        )
    )
    doc_seeds = excerpts.select(
        "row", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = join_lookup(doc_seeds, seed_index, ["seed"], spread_by="row").groupBy(
        "row", "item", "length", "granted"
    )
    pair_coverage = pairs.agg(
        count_covered_tokens(F.collect_set("start")).alias("reached")
    )
    return pair_coverage.filter(
        meets_min_coverage(F.col("reached") + F.col("granted"))
    ).select("row", "item")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the normalized tokens and each text's offset into them."""
    words, offsets = W.split_words(texts)
    encoded = words.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", ""
    )
    indices = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[indices]
    return (
        W.hash_strings(normalized)[indices[is_nonempty]],
        W.sizes_to_offsets(is_nonempty)[offsets],
    )


def _extract_excerpts(
    texts: DataFrame, config: OverlapConfig, bitmap: np.ndarray | None
) -> DataFrame:
    """Extract each text's ``seeds``, filtered by ``bitmap`` if given, with their ``tokens`` and token ``positions``."""
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = broadcast_bitmap.value
        for batch in W.slice_batches(batches):
            tokens, offsets = _hash_tokens(batch["text"])
            starts, _ = W.ngram_starts(offsets, config.min_tile)
            seeds = W.ngram_hashes(tokens, config.min_tile)[starts].view(np.int64)
            if blocks is not None:
                in_bitmap = (
                    blocks[(seeds >> 6) & (len(blocks) - 1)] >> (seeds & 63)
                ) & 1 == 1
                starts = starts[in_bitmap]
                seeds = seeds[in_bitmap]
            token_indices = np.unique(starts[:, None] + np.arange(config.min_tile))
            excerpt_offsets = np.searchsorted(token_indices, offsets)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "seeds": W.to_list_array(seeds, np.searchsorted(starts, offsets)),
                    "tokens": W.to_list_array(
                        tokens[token_indices].view(np.int64), excerpt_offsets
                    ),
                    "positions": W.to_list_array(
                        token_indices - offsets[W.parent_indices(excerpt_offsets)],
                        excerpt_offsets,
                    ),
                }
            )

    return texts.mapInArrow(
        extract_partition,
        f"row {get_column_type(texts, 'row')}, seeds array<long>, tokens array<long>, positions array<long>",
    )


def _compute_tiles(
    batches: Iterator[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    for batch in W.slice_batches(batches, "tokens"):
        coverages, tilings = [], []
        for pair in batch.select(["pattern", "tokens", "positions"]).to_pylist():
            doc_tokens, positions = [], []
            for token, position in zip(pair["tokens"], pair["positions"], strict=True):
                if positions and position != positions[-1] + 1:
                    doc_tokens.append(None)
                    positions.append(None)
                doc_tokens.append(token)
                positions.append(position)
            tiles = greedy_tiles(pair["pattern"], doc_tokens, min_tile)
            coverages.append(
                sum(length for _, _, length in tiles) / len(pair["pattern"])
            )
            tilings.append(
                [
                    (item_start, positions[excerpt_start], length)
                    for item_start, excerpt_start, length in tiles
                ]
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "item": batch["item"],
                "coverage": coverages,
                "tiles": pa.array(tilings, _TILES),
            }
        )
