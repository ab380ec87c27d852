"""Write web pages to WARC archives and read them back, reassembling segmented records.

Archives are streamed record by record, one file per task. A record's segments can be spread across
files in any order, so they are shuffled by origin id. Unsegmented records are not shuffled.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    min_by,
    regexp_extract,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trialveil.llm.files import list_files, create_output_folder, open_file, published
from trialveil.llm.staging import staged
from trialveil.llm.texts import SLICE_BYTES, text_slices
from trialveil.llm.warc_format import (
    GZIP_WINDOW,
    Record,
    base32,
    encode_chunked,
    parse_response,
    payload_digest,
    read_records,
    record_id,
    sanitize_target_uri,
)
from trialveil.operators.joins import lookup_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

# Maps WARC header fields to column names.
FIELD_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-refers-to": "refers_to_id",
    "warc-payload-digest": "stated_digest",
    "page-id": "page_id",
    "warc-segment-origin-id": "origin_id",
    "warc-segment-number": "segment_number",
    "warc-segment-total-length": "total_length",
}
HEADER_COLUMNS = ["file", *list(FIELD_TO_COLUMN.values())[:-3]]
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *FIELD_TO_COLUMN.values(), "defect"], pa.string())
    | {"block": pa.binary()}
)
PAYLOAD_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "payload": pa.binary(), "payload_digest": pa.string()}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sizes of archive files, record segments and HTTP chunks, plus the compression level."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 8 << 10
    chunk_bytes: int = 4 << 10
    gzip_level: int = 1


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. Smaller payloads are always written as
    responses. Returns the ``file``, ``n_records`` and ``n_bytes`` of each archive.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Ties are broken by the smallest URL, and one of any exact duplicate rows becomes the response.
    Other columns are ignored, and empty input produces no files.
    """
    root = create_output_folder(pages_df.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def iter_gzip_members(
        batches: Iterator[pa.RecordBatch], partition_id: str
    ) -> Iterator[bytes]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["payload"])
        )
        for row_idx, page in enumerate(
            page for chunk in chunks for page in chunk.to_pylist()
        ):
            record = _build_page_record(
                page, root, f"{partition_id}-{row_idx}", date, layout
            )
            for segment in record.segments(layout.segment_bytes):
                yield zlib.compress(segment.to_bytes(), layout.gzip_level, GZIP_WINDOW)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = f"{TaskContext.get().partitionId():07d}"
        members = iter_gzip_members(batches, partition_id)
        for file_idx, first_member in enumerate(members):
            name = f"pages-{partition_id}-{file_idx:05d}.warc.gz"
            n_records = 0
            n_bytes = 0
            with published(f"{root}/{name}") as stream:
                for member in itertools.chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= layout.file_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    # Sort deterministically so that a retried task produces the same file boundaries.
    captures_df = _build_captures(pages_df, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "content"
    )
    return staged(
        captures_df.mapInArrow(
            write_partition, "file string, n_records long, n_bytes long"
        )
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    Each row has the record's header fields, ``n_segments``, ``http_status``, the dechunked
    ``payload`` and its ``payload_digest``. The payload is null for revisits (see
    :func:`resolve_revisits`) and for records with a ``defect``, which is one of:

    - ``missing_segment``: segment numbers do not run from 1 to a segment declaring the total length;
    - ``conflicting_segments``: different segments share a number (exact duplicates are allowed);
    - ``wrong_total_length``, ``broken_chunks`` or ``wrong_digest``;
    - ``damaged_file``: the rest of the file is unreadable. Earlier records are still returned.
    """
    files_df = list_files(spark, folder, "*.{warc,warc.gz}")
    unsegmented_df = _scan_records(files_df, segments=False).select(
        *HEADER_COLUMNS, lit(1), "defect", "block"
    )
    return _with_payloads(
        _reassemble_segments(_scan_records(files_df, segments=True)).union(
            unsegmented_df
        )
    )


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page id as ``refers_to``.

    Both stay null if the response is missing. ``records_df`` is evaluated more than once.
    """
    responses_df = records_df.where(col("record_type") == "response")
    originals_df = responses_df.groupBy(col("record_id").alias("original_id")).agg(
        F.max(struct("page_id", *columns)).alias("original")
    )
    resolved_cols = {name: coalesce(name, col("original")[name]) for name in columns}
    resolved_cols["refers_to"] = when(
        col("record_type") == "revisit", col("original.page_id")
    )

    # Responses join on their own id to avoid skew on a null join key.
    keyed_df = records_df.withColumn(
        "original_id", coalesce("refers_to_id", "record_id")
    )
    resolved_df = lookup_join(keyed_df, originals_df, ["original_id"]).withColumns(
        resolved_cols
    )
    return resolved_df.drop("original_id", "original")


def _build_captures(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one response or revisit row per page.

    Only responses have a ``payload``, so duplicate payloads are dropped before any shuffle.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        sha2(payload, 256).alias("content"),
        col("page_id").cast("long"),
        "url",
        sha1(payload).alias("sha1"),
        payload.alias("payload"),
    ).withColumn("is_shared", length("payload") >= min_revisit_bytes)
    eligible_df = hashed_df.where("is_shared")
    keys = ["content", "sha1", "is_shared"]

    def deduplicate_by_content(*columns: str) -> DataFrame:
        first_row = F.min(struct(col("page_id").isNull(), *columns)).alias("first")
        return (
            eligible_df.groupBy(keys)
            .agg(first_row)
            .select(*keys, *(f"first.{c}" for c in columns))
        )

    revisits_df = eligible_df.select(*keys, "page_id", "url").exceptAll(
        deduplicate_by_content("page_id", "url")
    )
    responses_df = deduplicate_by_content("page_id", "url", "payload")
    if min_revisit_bytes > 0:
        responses_df = responses_df.unionByName(hashed_df.where(~col("is_shared")))
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _build_page_record(
    page: dict, root: str, row_key: str, date: str, layout: ArchiveLayout
) -> Record:
    """Build the response or revisit record for a page.

    A deduplicated response's id derives from its content hash, so revisits can reference it
    without a join.
    """
    is_revisit = page["payload"] is None
    content_id = record_id(f"{root}/{page['content']}")
    is_original = page["is_shared"] and not is_revisit
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": content_id if is_original else record_id(f"{root}/{row_key}"),
        "WARC-Date": date,
        "WARC-Target-URI": sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(page['sha1']))}",
        "WARC-Refers-To": content_id if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    body = b"" if is_revisit else encode_chunked(page["payload"], layout.chunk_bytes)
    return Record(fields, HTTP_HEAD + body)


def _scan_records(files_df: DataFrame, segments: bool) -> DataFrame:
    """Read only segments if ``segments`` is true, otherwise only unsegmented records.

    Scanning the files twice avoids materializing all blocks as an intermediate result.
    """

    def read_rows(path: str) -> Iterator[dict]:
        with open_file(path) as stream:
            try:
                for record in read_records(stream):
                    if ("warc-segment-number" in record.fields) == segments:
                        row = {
                            c: record.fields.get(field)
                            for field, c in FIELD_TO_COLUMN.items()
                        }
                        yield row | {"file": path, "block": record.block}
            except ValueError:
                if not segments:
                    yield {"file": path, "block": b"", "defect": "damaged_file"}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in read_rows(path):
                rows.append(row)
                n_bytes += len(row["block"]) + len(path)
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    numeric_cols = {
        c: col(c).try_cast("long")
        for c in ("page_id", "segment_number", "total_length")
    }
    return files_df.mapInArrow(
        scan_partition, from_arrow_schema(RECORD_SCHEMA)
    ).withColumns(numeric_cols)


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Reassemble segments into logical records and flag incomplete or inconsistent ones.

    Segments are deduplicated during aggregation, so a group is no larger than its record.
    """
    segment_number = col("segment_number")
    grouped_df = segments_df.groupBy(
        coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        min_by(struct(*HEADER_COLUMNS), struct(segment_number, "file")).alias("head"),
        sort_array(collect_set(struct(segment_number, "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    segment_numbers = col("parts.segment_number")
    n_segments = size("parts")
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    is_complete = (array_min(segment_numbers) == 1) & (
        array_max(segment_numbers) == n_segments
    )
    defect = (
        when(size(array_distinct(segment_numbers)) < n_segments, "conflicting_segments")
        .when(
            ~is_complete.eqNullSafe(True) | col("total_length").isNull(),
            "missing_segment",
        )
        .when(length("block") != col("total_length"), "wrong_total_length")
    )
    header = col("head").withField("record_id", col("origin"))
    return grouped_df.withColumns({"head": header, "block": block}).select(
        "head.*", n_segments.alias("n_segments"), defect.alias("defect"), "block"
    )


def _with_payloads(records_df: DataFrame) -> DataFrame:
    def parse_block(block: bytes | None) -> dict:
        status, payload = (None, None) if block is None else parse_response(block)
        digest = None if payload is None else payload_digest(payload)
        return {"http_status": status, "payload": payload, "payload_digest": digest}

    @arrow_udf(from_arrow_schema(PAYLOAD_SCHEMA))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blocks in batches:
            for row_slice in text_slices(blocks):
                yield pa.array(
                    map(parse_block, blocks[row_slice].to_pylist()),
                    pa.struct(PAYLOAD_SCHEMA),
                )

    has_payload = col("defect").isNull() & ~col("record_type").eqNullSafe("revisit")
    decoded_df = records_df.withColumn("http", decode(when(has_payload, col("block"))))
    expected_digest = upper(
        regexp_extract("stated_digest", r"(?i)^sha1:([a-z2-7]{32})$", 1)
    )
    defect = (
        when(has_payload & col("http.payload_digest").isNull(), "broken_chunks")
        .when(
            (expected_digest != "") & (expected_digest != col("http.payload_digest")),
            "wrong_digest",
        )
        .otherwise(col("defect"))
    )

    def null_if_defective(name: str) -> Column:
        return when(defect.isNull(), col("http")[name]).alias(name)

    return decoded_df.select(
        *HEADER_COLUMNS,
        "n_segments",
        defect.alias("defect"),
        *map(null_if_defective, PAYLOAD_SCHEMA.names),
    )
