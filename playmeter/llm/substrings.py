"""Substring deduplication: remove repeated word sequences using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is sharded
by content, which puts identical windows in the same shard:

1. A window's *anchor* is its minimizer, the word n-gram with the smallest hash. Consecutive windows with
   the same anchor form a *passage*. Counting anchors shuffles only anchors and positions.
2. A passage with a unique anchor cannot contain a repeat. The remaining passages are extracted,
   deduplicated and partitioned by anchor. To bound shard size, passages with a hot anchor are split
   into distinct single windows, which are partitioned by their full text instead.
3. Each shard builds an FM-index, queries it with its own passages, and returns the spans whose matching
   statistics reach the window length. The spans are joined back to every occurrence of the passage.

N-gram hashes are used only for routing; repeats are detected by comparing the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm import words as W
from playmeter.llm.fm_index import FMIndex
from playmeter.llm.frames import (
    join_salted_groups,
    let,
    row_key,
    stored,
    get_column_type,
)

WINDOW_WORDS = 35
SHARD_WORDS = 250_000
MAX_WINDOWS_PER_PASSAGE = 64
# An anchor is a hot key (the "crowded" column) if its passages could exceed this fraction of a shard.
MAX_SHARE_OF_SHARD = 1 / 8

_SPANS = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including repeats within a document and across duplicate rows. Nothing is removed from text that is null,
    empty or shorter than the window. ``shard_words`` sets the index size and does not affect the result.

    Returns, per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words
    joined by single spaces) and ``removed`` (spans of zero-based word indices, end exclusive).
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    texts = docs.select(row_key(docs), "text")
    passages = stored(_find_candidate_passages(texts, window, shard_words))
    repeats = _find_repeats_by_passage(passages, window, shard_words)
    occurrences = join_salted_groups(
        passages.select("digest", "row", "first"),
        repeats,
        "digest",
        "copies",
        ["row", "first"],
    )
    spans = occurrences.select("row", "first", F.inline("spans"))
    # Pack start and end into one integer, which Spark collects several times faster than a struct.
    packed_span = (
        F.shiftleft(F.col("first") + F.col("start"), 32) + F.col("first") + F.col("end")
    )
    spans_by_doc = stored(
        spans.groupBy("row").agg(F.collect_set(packed_span).alias("spans"))
    )
    texts_with_spans = texts.join(spans_by_doc.hint("shuffle_hash"), "row", "left")
    return texts_with_spans.select(
        F.col("row.id").alias("doc_id"), "text", "spans"
    ).mapInArrow(
        _remove_spans,
        f"doc_id {get_column_type(docs, 'doc_id')}, n_words long, n_removed long, kept_text string, removed {_SPANS}",
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return passages that may contain a repeat, with position, ``text``, ``digest``, ``anchor`` and hot-key flag."""
    row_field = f"row {get_column_type(texts, 'row')}"
    anchor_schema = f"{row_field}, anchor array<long>, first array<long>, windows array<long>, recurring array<long>"
    doc_anchors = stored(
        texts.mapInArrow(partial(_anchor_windows, window), anchor_schema)
    )
    occurrences = doc_anchors.select(
        F.explode(F.concat("anchor", "recurring")).alias("anchor")
    )
    repeated_anchors = stored(
        occurrences.groupBy("anchor").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    passage_anchors = doc_anchors.select(
        "row", F.inline(F.arrays_zip("anchor", "first", "windows"))
    )
    candidates = join_salted_groups(
        passage_anchors, repeated_anchors, "anchor", "uses", ["row", "first"]
    )
    is_hot = (F.col("uses") * window > MAX_SHARE_OF_SHARD * shard_words).alias(
        "crowded"
    )
    ranges = candidates.groupBy("row").agg(
        F.collect_set(F.struct("first", "windows", "anchor", is_hot)).alias("cuts")
    )
    passages = texts.join(
        stored(ranges.withColumn("cuts", F.sort_array("cuts"))).hint("shuffle_hash"),
        "row",
    ).mapInArrow(
        partial(_extract_passages, window),
        f"{row_field}, first long, size long, anchor long, crowded boolean, text string",
    )
    return passages.withColumn("digest", _digest())


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def _find_repeats_by_passage(
    passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the ``digest``, number of ``copies`` and repeated ``spans`` of each distinct passage with repeats."""
    regular_passages = passages.filter("NOT crowded").selectExpr(
        "anchor AS route", "text", "size", "1 AS copies"
    )
    hot_passages = passages.filter("crowded")
    if hot_passages.isEmpty():
        return _search_shards(regular_passages, window, shard_words)

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - window + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window), " ")
        )

    parents = hot_passages.groupBy(F.col("digest").alias("parent"), "text").agg(
        F.count("*").alias("copies")
    )
    exploded_windows = F.posexplode(let(F.split("text", " "), build_windows)).alias(
        "start", "text"
    )
    hot_windows = stored(parents.select("parent", "copies", exploded_windows))
    keyed_windows = hot_windows.select(
        F.xxhash64("text"), "text", F.lit(window), "copies"
    )
    repeats = _search_shards(regular_passages.union(keyed_windows), window, shard_words)

    # A single-window passage has the same digest as its window, so it is already covered by the search results.
    repeat_counts = repeats.select("digest", F.col("copies").alias("uses"))
    repeated_windows = join_salted_groups(
        hot_windows.withColumn("digest", _digest()).drop("text"),
        repeat_counts,
        "digest",
        "uses",
        ["parent"],
    )
    span = F.struct("start", (F.col("start") + window).alias("end"))
    parent_spans = (
        repeated_windows.filter("parent != digest")
        .groupBy("parent", "copies")
        .agg(F.collect_list(span).cast(_SPANS))
    )
    return repeats.union(stored(parent_spans.toDF(*repeats.columns)))


def _search_shards(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    num_shards = (passages.agg(F.sum("size")).first()[0] or 0) // shard_words + 1
    deduplicated = passages.groupBy("route", "text").agg(
        F.sum("copies").alias("copies")
    )
    sharded = deduplicated.select(
        F.pmod(F.xxhash64("route"), F.lit(num_shards)).alias("shard"), "text", "copies"
    )
    repeats = sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window),
        f"text string, copies long, spans {_SPANS}",
    )
    return stored(repeats.select(_digest().alias("digest"), "copies", "spans"))


def _anchor_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group windows into passages. ``recurring`` lists anchors that repeat within a passage, as in periodic text."""
    ngram_size = window // 3 + 1
    for batch in W.slice_batches(batches):
        words, offsets = W.split_words(batch["text"])
        hashes = W.ngram_hashes(W.hash_words(words), ngram_size)
        starts, window_offsets = W.ngram_starts(offsets, window)
        anchor_positions = _leftmost_minimum(hashes, window - ngram_size + 1)[starts]
        row_indices = W.parent_indices(window_offsets)
        anchors = hashes[anchor_positions].view(np.int64)
        window_indices = np.arange(len(starts))
        index_in_run = window_indices - np.maximum.accumulate(
            window_indices * W.change_mask(row_indices, anchors)
        )
        first_windows = np.flatnonzero(index_in_run % MAX_WINDOWS_PER_PASSAGE == 0)
        window_counts = np.diff(first_windows, append=len(starts))
        recurring = first_windows[
            anchor_positions[first_windows]
            != anchor_positions[first_windows + window_counts - 1]
        ]
        passage_offsets = np.searchsorted(first_windows, window_offsets)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "anchor": W.to_list_array(anchors[first_windows], passage_offsets),
                "first": W.to_list_array(
                    starts[first_windows] - offsets[row_indices[first_windows]],
                    passage_offsets,
                ),
                "windows": W.to_list_array(window_counts, passage_offsets),
                "recurring": W.to_list_array(
                    anchors[recurring], np.searchsorted(recurring, window_offsets)
                ),
            }
        )


def _leftmost_minimum(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in W.slice_batches(batches):
        words, offsets = W.split_words(batch["text"])
        ranges, range_offsets = W.flatten_lists(batch["cuts"])
        starts, window_counts, anchors, is_hot = ranges.flatten()
        row_indices = W.parent_indices(range_offsets)
        sizes = window_counts.to_numpy() + window - 1
        positions, passage_offsets = W.concat_ranges(
            offsets[row_indices] + starts.to_numpy(), sizes
        )
        yield pa.record_batch(
            {
                "row": batch["row"].take(row_indices),
                "first": starts,
                "size": sizes,
                "anchor": anchors,
                "crowded": is_hot,
                "text": W.join_words(words.take(positions), passage_offsets),
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    words, offsets = W.split_words(shard["text"].combine_chunks())
    symbols = words.dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, offsets, repeated=shard["copies"].to_numpy() > 1)
    # Every passage matches itself, so a repeat requires at least two occurrences.
    match_lengths = index.matching_statistics(symbols, offsets, occurrences=2)
    starts = np.flatnonzero(match_lengths >= window)
    spans = _mask_to_spans(
        W.coverage_mask(starts, starts + match_lengths[starts], len(symbols)), offsets
    )
    result = pa.table(
        {"text": shard["text"], "copies": shard["copies"], "spans": spans}
    )
    return result.filter(spans.value_lengths().to_numpy() > 0)


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    row_indices, starts, ends = W.find_runs(mask, offsets)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return W.to_list_array(spans, np.searchsorted(row_indices, np.arange(len(offsets))))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slice_batches(batches):
        words, offsets = W.split_words(batch["text"])
        spans, span_offsets = W.flatten_lists(batch["spans"])
        starts, ends = (
            np.divmod(spans.to_numpy(), 1 << 32)
            + offsets[W.parent_indices(span_offsets)]
        )
        removal_mask = W.coverage_mask(starts, ends, len(words))
        output_offsets = W.sizes_to_offsets(~removal_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "kept_text": W.join_words(words.filter(~removal_mask), output_offsets),
                "removed": _mask_to_spans(removal_mask, offsets),
            }
        )
