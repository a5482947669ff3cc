"""Read WARC files in parallel splits, validating record boundaries by following the record chain.

Payloads can contain arbitrary bytes, including whole records, so magic bytes alone do not identify
a boundary. However, each record gives the offset of the next, so the valid records are exactly those
reachable from the start of the file.

1. One task per split finds all candidate records and their successors, and follows the links out of the split.
2. Pointer jumping continues across splits, using self-joins that double each link's hop count per round. This
   finds where the chain from offset 0 enters each split in a logarithmic number of rounds.
3. One task per split reads records starting at that entry point. Payloads are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmeter.llm.frames import stored
from playmeter.llm.warc_records import BLANK_LINE, Split, open_split

SPLIT_BYTES = 4 << 20
MAX_TASKS = 50_000

_POSITION_COLUMNS = ["path", "length", "offset"]
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read records from a WARC file or a directory of WARC files. Empty files produce no rows.

    Files ending in ``.gz`` must contain one gzip member per record, as the standard recommends.

    Returns ``path``, ``offset``, ``headers`` (lowercase names), ``http_head`` (null unless the block
    is an HTTP message) and ``payload`` (the rest of the block). In ``strict`` mode, a corrupt record fails
    the job with its path and offset; otherwise only the records before it are returned for that file.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = stored(files.withColumn("offset", F.explode(split_offsets)))
    num_splits, max_offset = splits.agg(
        F.count("*"), F.zeroifnull(F.max("offset"))
    ).first()
    num_partitions = min(max(num_splits, 1), MAX_TASKS)

    links = splits.repartition(num_partitions).mapInArrow(
        lambda batches: _find_candidate_links(batches, split_bytes),
        "path string, length long, offset long, target long",
    )
    entry_points = find_reachable_positions(
        stored(links), splits.filter("offset = 0"), steps=max_offset // split_bytes
    )
    return entry_points.repartition(num_partitions).mapInArrow(
        lambda batches: _read_records(batches, split_bytes, strict),
        "path string, offset long, headers map<string, string>, http_head string, payload binary",
    )


def find_reachable_positions(
    links: DataFrame, starts: DataFrame, steps: int
) -> DataFrame:
    """Find positions (``path``, ``length``, ``offset``) within ``steps`` hops of ``starts`` by pointer jumping.

    Each position has at most one link, to a later ``target``. After round ``k``, links span ``2 ** k`` hops,
    and all closer positions have been reached.
    """
    reached = starts.select(_POSITION_COLUMNS)
    target_columns = ["path", "length", "target"]
    for iteration in range(steps.bit_length()):
        if iteration == 0:
            links = links.join(
                reached.union(links.select(target_columns)).distinct(),
                _POSITION_COLUMNS,
                "left_semi",
            )
        else:
            links = links.join(
                links.toDF(*target_columns, "beyond"), target_columns
            ).select(*_POSITION_COLUMNS, F.col("beyond").alias("target"))
        links = stored(links)
        reached = stored(
            reached.union(reached.join(links, _POSITION_COLUMNS).select(target_columns))
        )
    return reached


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[Split]:
    for batch in batches:
        for position in batch.to_pylist():
            end = min(
                position["length"],
                (position["offset"] // split_bytes + 1) * split_bytes,
            )
            with open_split(
                position["path"], position["length"], position["offset"], end
            ) as split:
                yield split


def _find_candidate_links(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Link each candidate record to the first offset its chain reaches in a later split, if any."""
    for split in _open_splits(batches, split_bytes):
        candidates = [
            (offset, record.successor)
            for offset in split.magic_offsets()
            if (record := split.record_at(offset))
        ]
        offsets, targets = np.array(candidates, np.int64).reshape(-1, 2).T
        while (in_split := np.isin(targets, offsets)).any():
            targets[in_split] = targets[np.searchsorted(offsets, targets[in_split])]
        exits_split = (targets >= split.end) & (targets < split.length)
        if num_links := np.count_nonzero(exits_split):
            file_columns = {
                "path": [split.path] * num_links,
                "length": [split.length] * num_links,
            }
            yield pa.record_batch(
                file_columns
                | {"offset": offsets[exits_split], "target": targets[exits_split]}
            )


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    for split in _open_splits(batches, split_bytes):
        rows, buffered_bytes, offset = [], 0, split.start
        while offset < split.end and (record := split.record_at(offset)):
            http_head, payload = None, record.block()
            if (
                record.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                raw_head, _, payload = payload.partition(BLANK_LINE)
                http_head = raw_head.decode("latin-1")
            values = split.path, offset, record.headers, http_head, payload
            rows.append(dict(zip(_RECORD_SCHEMA.names, values, strict=True)))
            buffered_bytes = buffered_bytes + len(payload)
            offset = record.successor
            if buffered_bytes >= split_bytes:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if strict and offset < split.end:
            raise ValueError(
                f"{split.path} is damaged: no whole record starts at byte {offset}"
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
