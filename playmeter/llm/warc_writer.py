"""Write web pages as WARC 1.1 archives (ISO 28500), storing duplicate payloads as revisit records.

Records are built in SQL. Tasks gzip each record separately, so a reader can start at any record, and
write them to hidden temp files. Spark commits the list of temp files, and only the listed files are
renamed to their final names. Failed or re-executed tasks therefore add no extra records.
"""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm.frames import join_sparse, join_salted_groups, row_key, stored
from playmeter.llm.warc_records import BLANK_LINE, GZIP_WINDOW, resolve_filesystem
from playmeter.sources.files import Folder

MIN_REVISIT_BYTES = 100
RECORD_ID_PATTERN = r"^<urn:page:(-?[0-9]+):"

_TEMP_FILE_TEMPLATE = "_%s.open"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class WarcFileConfig:
    """Compression and file size settings for WARC output.

    Files are ``.warc.gz`` if ``gzip_level`` is set and plain ``.warc`` if it is ``None``. A task rolls over
    to a new file once the current one reaches ``file_bytes``. Records are never split across files.
    """

    gzip_level: int | None = 3
    file_bytes: int = 1_000_000_000

    @property
    def suffix(self) -> str:
        """The output file extension."""
        return ".warc" if self.gzip_level is None else ".warc.gz"

    def packed(self, record: bytes) -> bytes:
        """Return the bytes to write for a complete record, gzipped if compression is enabled."""
        return (
            record
            if self.gzip_level is None
            else zlib.compress(record, self.gzip_level, GZIP_WINDOW)
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    packing: WarcFileConfig = WarcFileConfig(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a folder that must not exist yet.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id (nulls last) is a response, and the others are revisits that
    refer to it and contain only the HTTP headers. Duplicate rows produce duplicate records. A null URL is written
    as ``about:blank``, and control characters or spaces in a URL as ``%20``. Empty input produces an empty folder.

    Returns one row per file written, with its ``name``, number of ``records`` and size in ``bytes``.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.exists():
        raise FileExistsError(folder)
    records = _with_originals(pages, min_revisit_bytes).select(
        _format_record(captured_at).cast("binary").alias("record")
    )
    output_dir.make()
    path = output_dir.qualified()
    temp_files = stored(
        records.mapInArrow(
            partial(_write_temp_files, path, packing),
            "name string, records long, bytes long",
        )
    )
    return stored(temp_files.mapInArrow(partial(_publish, path), temp_files.schema))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``digest`` and, for revisits, the row key of the ``original`` page."""
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        row_key(pages, "page_id", "html"),
        "url",
        html.alias("html"),
        F.sha2(html, 256).alias("digest"),
    )
    candidates = stored(
        hashed.filter(F.octet_length("html") >= min_revisit_bytes).select(
            "row", "digest"
        )
    )
    groups = candidates.groupBy("digest").agg(
        F.min("row").alias("original"), F.count("*").alias("size")
    )
    duplicates = join_salted_groups(
        candidates, stored(groups.filter("size > 1")), "digest", "size", ["row"]
    )
    revisits = stored(
        duplicates.filter("row != original").select("row", "original").distinct()
    )
    return join_sparse(hashed, revisits, "left")


def _write_temp_files(
    folder: str, packing: WarcFileConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = resolve_filesystem(folder)
    records = (
        packing.packed(record + BLANK_LINE)
        for batch in batches
        for record in batch["record"].to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}{packing.suffix}"
        count = 1
        with fs.open_output_stream(
            f"{base_path}/{_TEMP_FILE_TEMPLATE % name}",
            compression=None,
            buffer_size=1 << 20,
        ) as file:
            size = file.write(first_record)
            while size < packing.file_bytes and (record := next(records, None)):
                size, count = size + file.write(record), count + 1
        yield pa.record_batch({"name": [name], "records": [count], "bytes": [size]})


def _publish(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename temp files to their final names, skipping any that an earlier attempt already renamed."""
    fs, base_path = resolve_filesystem(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not fs.get_file_info(f"{base_path}/{name}").is_file:
                fs.move(
                    f"{base_path}/{_TEMP_FILE_TEMPLATE % name}", f"{base_path}/{name}"
                )
        yield batch


def _format_record(captured_at: datetime) -> Column:
    """Build a WARC record, excluding its two trailing CRLFs."""
    is_revisit = F.col("original").isNotNull()
    http_headers = F.format_string(_HTTP_HEAD, F.octet_length("html"))
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("row")),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.regexp_replace(
            F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_headers) + F.octet_length(payload)).cast(
            "string"
        ),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in warc_headers.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines),
        F.lit("\r\n\r\n"),
        http_headers,
        payload,
    )


def _record_id(row: Column) -> Column:
    return F.format_string("<urn:page:%s:%016x>", row["id"], row["content"])
