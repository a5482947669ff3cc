"""Round-trip tests for WARC archives. The nested and corrupt records are synthetic."""

import gzip
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from playmeter.llm import warc_writer
from playmeter.llm.warc_reader import read_warc
from playmeter.llm.warc_records import open_split
from playmeter.llm.warc_writer import WarcFileConfig, write_warc
from playmeter.sources.inline import create_local_df
from tests.llm.corpus import to_multiset, add_conflicting_columns

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_warc_record(
    block: bytes, claimed: int | None = None, fields: bytes = b""
) -> bytes:
    content_length = len(block) if claimed is None else claimed
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (fields, content_length, block)
    )


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("split_bytes", [257, 1 << 20])
def test_nested_records_are_read_as_payload(spark, tmp_path, split_bytes):
    blocks = [
        b"",
        make_warc_record(b"inner") * 12,
        # This nested record ends exactly where the outer one does, so it chains into the real records.
        b"x" * 300 + make_warc_record(b"tail")[:-4],
        bytes(range(256)) + b"WARC/1.1\r\n" * 30,
        make_warc_record(b"far", claimed=10**15)
        + make_warc_record(make_warc_record(make_warc_record(b"deep"))),
        b"last",
    ]
    records = [make_warc_record(block) for block in blocks]
    records.append(
        make_warc_record(
            b"long head", fields=b"Note: " + b"n" * 1500 + b"\r\n more\r\n"
        )
    )
    (tmp_path / "a b%20.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    rows = sorted(
        read_warc(spark, str(tmp_path), split_bytes).collect(),
        key=lambda row: row.offset,
    )
    assert [bytes(row.payload) for row in rows] == [*blocks, b"long head"]
    assert [row.offset for row in rows] == [
        sum(map(len, records[:i])) for i in range(len(records))
    ]
    assert rows[-1].headers["note"] == "n" * 1500 + " more"


def test_nested_gzip_members_are_read_as_payload(spark, tmp_path):
    blocks = [gzip.compress(make_warc_record(b"inner")) * 9, b"", b"text " * 9_000]
    # At compression level 0, the members nested in the first block appear verbatim in the file.
    members = [
        gzip.compress(make_warc_record(block), compresslevel=level)
        for level, block in enumerate(blocks)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    rows = sorted(
        read_warc(spark, str(tmp_path), split_bytes=400).collect(),
        key=lambda row: row.offset,
    )
    assert [bytes(row.payload) for row in rows] == blocks


def test_non_warc_gzip_is_rejected_without_full_decompression(tmp_path):
    path = tmp_path / "crawl.warc.gz"
    compressed = gzip.compress(bytes(100 << 20), compresslevel=1)
    path.write_bytes(compressed)
    tracemalloc.start()
    try:
        with open_split(f"file:{path}", len(compressed), 0, len(compressed)) as split:
            assert split.record_at(0) is None
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "packing",
    [WarcFileConfig(), WarcFileConfig(gzip_level=None)],
    ids=["gzipped", "plain"],
)
def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path, packing):
    large = "é" * 50
    small = "x" * 99
    nested = make_warc_record(b"inner").decode() * 40
    responses = [
        (3, "http://a.test/", large),
        (4, None, small),
        (5, "u", small),
        (6, "", None),
        (6, "", ""),
    ]
    responses += [
        (7, "u\r\nContent-Length: 1", nested),
        (None, "u", "語" * 300_000),
        (3, "http://a.test/", large),
    ]
    revisits = [(9, "http://b.test/", large), (None, "u", large), (8, "u", nested)]
    write_warc(
        make_pages_df(spark, responses + revisits),
        str(tmp_path / "out"),
        NOON,
        packing=packing,
    )
    rows = read_warc(spark, str(tmp_path / "out"), split_bytes=200_000).collect()

    response_rows = [row for row in rows if row.headers["warc-type"] == "response"]
    assert to_multiset((row.payload.decode(),) for row in response_rows) == to_multiset(
        (html or "",) for _, _, html in responses
    )
    payloads_by_id = {
        row.headers["warc-record-id"]: row.payload for row in response_rows
    }
    revisit_rows = [row for row in rows if row.headers["warc-type"] == "revisit"]
    assert to_multiset(
        (payloads_by_id[row.headers["warc-refers-to"]].decode(), len(row.payload))
        for row in revisit_rows
    ) == to_multiset((html, 0) for _, _, html in revisits)
    for row in rows:
        payload = payloads_by_id[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        assert (
            row.headers["warc-payload-digest"]
            == f"sha256:{sha256(payload).hexdigest()}"
        )
        assert row.http_head.endswith(f"Content-Length: {len(payload)}")
        assert row.headers["warc-date"] == "2025-03-01T12:00:00Z"


def test_files_roll_over_at_size_limit_and_are_valid_gzip(spark, tmp_path):
    output_dir = tmp_path / "a b%20"
    rows = [(i, "u", f"page {i}") for i in range(40)]
    files = write_warc(
        make_pages_df(spark, rows).coalesce(1),
        str(output_dir),
        NOON,
        packing=WarcFileConfig(file_bytes=2_000),
    ).collect()
    assert {path.name: path.stat().st_size for path in output_dir.iterdir()} == {
        file.name: file.bytes for file in files
    }
    assert len(files) > 3 and sum(file.records for file in files) == len(rows)
    for file in files:
        assert file.name.endswith(".warc.gz") and file.bytes < 2_500
        assert (
            gzip.decompress((output_dir / file.name).read_bytes()).count(
                b"WARC/1.1\r\n"
            )
            == file.records
        )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(output_dir), NOON)


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    output_dir = f"file:{tmp_path}"
    batch = pa.record_batch({"record": [make_warc_record(b"once")[:-4]]})
    uncommitted, committed = (
        list(warc_writer._write_temp_files(output_dir, WarcFileConfig(), [batch]))
        for _ in range(2)
    )
    for _ in range(2):
        assert (
            list(warc_writer._publish(output_dir, committed))
            == committed
            != uncommitted
        )
    assert [bytes(row.payload) for row in read_warc(spark, output_dir).collect()] == [
        b"once"
    ]


def test_truncated_file_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut off")[:-6]
    )
    assert [
        bytes(row.payload)
        for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == [b"whole"]
    with pytest.raises(
        PythonException, match=f"at byte {len(make_warc_record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "out"), NOON)
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
