import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from tests.support import assert_rows, create_df
from trialveil.errors import WriteError
from trialveil.llm import jobs
from trialveil.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from trialveil.llm.warc_format import encode_chunked, decode_chunked

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(file_bytes=900, segment_bytes=150, chunk_bytes=7)


def make_record(block: bytes, **fields) -> bytes:
    """Build a WARC record as a third-party tool would write it."""
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items()
    ]
    header = "\r\n".join(["WARC/1.0", *lines, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def make_continuation_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    if segment_number == 1:
        return make_record(
            block, Type="response", Record_ID=origin_id, Segment_Number=1
        )
    length_field = (
        {} if total_length is None else {"Segment_Total_Length": total_length}
    )
    fields = {
        "Record_ID": f"{origin_id}{segment_number}",
        "Segment_Origin_ID": origin_id,
        **length_field,
    }
    return make_record(
        block, Type="continuation", Segment_Number=segment_number, **fields
    )


def test_pages_round_trip_across_chunks_segments_and_files(spark, tmp_path):
    # Synthetic pages, one of which mimics WARC and chunked-encoding delimiters.
    tricky_html = "é漢😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 20
    long_html = "0123456789" * 2000
    rows = [
        (4, "http://example.org/a b\r\nX: y", tricky_html),
        (2, "http://example.org/2", tricky_html),
        (None, None, tricky_html),
        (5, "u", long_html),
        (5, "u", long_html),
        (6, "v", None),
        (7, "w", ""),
    ]
    pages = create_df(spark, PAGES_SCHEMA, *rows).selectExpr(
        "*", "1 AS payload", "2 AS content"
    )
    folder = str(tmp_path / "a folder")
    assert write_archives(pages, folder, layout=SMALL_LAYOUT).count() > 10

    records = resolve_revisits(read_archives(spark, folder).cache(), ["payload"])
    assert_rows(
        records.selectExpr(
            "page_id", "url", "string(payload)", "refers_to", "n_segments > 1"
        ),
        (4, "http://example.org/a%20b%0D%0AX:%20y", tricky_html, 2, False),
        (2, "http://example.org/2", tricky_html, None, True),
        (None, "about:blank", tricky_html, 2, False),
        (5, "u", long_html, None, True),
        (5, "u", long_html, 5, False),
        (6, "v", "", None, False),
        (7, "w", "", 6, False),
    )
    with pytest.raises(WriteError):
        write_archives(pages, folder)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        (1, "a", "x"),
        (2, "b", "x"),
        (3, "c", "xyz"),
        (4, "d", "xyz"),
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    record_types = read_archives(spark, str(tmp_path)).select("page_id", "record_type")
    assert_rows(
        record_types, (1, "response"), (2, "response"), (3, "response"), (4, "revisit")
    )


def test_reassembles_third_party_archives_and_reports_defects(spark, tmp_path):
    # Synthetic records, most of them intentionally malformed.
    http_header = b"HTTP/1.1 404 Gone\r\ntransfer-encoding: Chunked\r\n\r\n"
    payload = bytes(range(256))
    message = http_header + b"100;note=1\r\n" + payload + b"\r\n0\r\nTrailer: x\r\n\r\n"
    blocks = [message[start : start + 30] for start in range(0, len(message), 30)]
    valid_segments = [
        make_continuation_record("ok", i, block)
        for i, block in enumerate(blocks[:-1], 1)
    ]
    records = [
        *valid_segments,
        valid_segments[3],
        make_continuation_record("ok", len(blocks), blocks[-1], len(message)),
        *(
            make_continuation_record("gap", 1, b"a"),
            make_continuation_record("gap", 3, b"c", 2),
        ),
        *(
            make_continuation_record("endless", 1, b"a"),
            make_continuation_record("endless", 2, b"b"),
        ),
        make_continuation_record("headless", 2, b"b", 1),
        *(
            make_continuation_record("short", 1, b"a"),
            make_continuation_record("short", 2, b"b", 3),
        ),
        *(
            make_continuation_record("twice", 1, b"a"),
            make_continuation_record("twice", 2, b"b", 2),
            make_continuation_record("twice", 2, b"c", 2),
        ),
        make_record(http_header + b"5\r\nab", Type="response", Record_ID="chunks"),
        make_record(
            b"abc",
            Type="resource",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    valid_record = make_record(b"abc", Type="resource", Record_ID="plain")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-6])

    assert_rows(
        read_archives(spark, str(tmp_path)).select(
            "record_id", "defect", "http_status", "payload"
        ),
        ("ok", None, 404, payload),
        ("plain", None, None, b"abc"),
        *(
            (name, "missing_segment", None, None)
            for name in ("gap", "endless", "headless")
        ),
        ("short", "wrong_total_length", None, None),
        ("twice", "conflicting_segments", None, None),
        ("chunks", "broken_chunks", None, None),
        ("digest", "wrong_digest", None, None),
        (None, "damaged_file", None, None),
    )


def test_chunked_framing():
    assert (
        encode_chunked(b"abcdefghijkl", 10)
        == b"a\r\nabcdefghij\r\n2\r\nkl\r\n0\r\n\r\n"
    )
    assert decode_chunked(b"2\nab\n0\n") == b"ab"
    for malformed in (
        b"",
        b"x\r\n",
        b"2\r\nabc\r\n0\r\n",
        b"2\r\nab\r\n",
        b"f" * 40 + b"\r\nab",
    ):
        assert decode_chunked(malformed) is None


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert_rows(write_archives(create_df(spark, PAGES_SCHEMA), str(tmp_path / "new")))
    assert_rows(read_archives(spark, str(tmp_path / "new")))


def test_archive_pages_reports_payload_sizes_and_digests(spark, small_sample):
    pages = spark.read.parquet(str(Path(small_sample, "pages.parquet"))).collect()
    payloads = {page.page_id: page.html.encode() for page in pages}
    expected = [
        (
            id_,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
        )
        for id_, payload in payloads.items()
    ]
    report = jobs.archive_pages(spark, small_sample)
    assert_rows(report.select(report.columns[:4]), *expected)
