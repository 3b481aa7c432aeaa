"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to
its bundle, its frame and its offset in that frame, so fetching a record decompresses only one frame.
Each task writes its own bundles and renames them to their content hash once complete. Spark commits the
index last and readers rely on it, so failed or retried tasks can't duplicate or drop records.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    length,
    sha2,
    struct,
    unhex,
    when,
)

from recoloom.llm.corpus import sanitize_text, with_findings
from recoloom.llm.seekable import FrameReader, FrameWriter
from recoloom.operators.arrays import ship_module_with_tasks
from recoloom.sources.files import exists, qualify_path

ship_module_with_tasks(__name__)

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset int, length int"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_record string, payload binary"
)
ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
FRAMES_PER_READ = 64


@dataclass(frozen=True)
class ArchiveLayout:
    """Target uncompressed sizes. Smaller frames make single-record reads cheaper but lower the compression ratio."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    level: int = 3


class WarcRecord(NamedTuple):
    record_id: str
    page_id: int | None
    content: bytes


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow filesystem and path."""
    scheme, authority, *_ = urlsplit(uri)
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_target_uri(page['url'])} {page['page_id']} {digest}"
    ).urn


def _serialize_record(page: dict, date: str) -> WarcRecord:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    record_id = _record_id(page, digest)
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    return WarcRecord(
        record_id,
        page["page_id"],
        _serialize_headers("WARC/1.1", warc_headers) + block + BLANK_LINE,
    )


def _parse_record(content: bytes) -> tuple:
    """Parse a WARC record into a row matching :data:`RECORD_SCHEMA`."""
    warc_headers, body = _split_headers_and_body(content)
    http_headers, payload = _split_headers_and_body(
        body[: int(warc_headers["Content-Length"])]
    )
    record_type = warc_headers["WARC-Type"]
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    record_id, refers_to_record = (
        warc_headers.get(name, "").strip("<>") or None
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    size = int(http_headers["Content-Length"])
    if record_type == "response" and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"the payload of {record_id} doesn't match its digest")
    stored_payload = payload if record_type == "response" else None
    return (
        record_id,
        page_id,
        warc_headers["WARC-Target-URI"],
        record_type,
        size,
        digest,
        refers_to,
        refers_to_record,
        stored_payload,
    )


def _group_into_frames(
    records: Iterator[WarcRecord], frame_bytes: int
) -> Iterator[list[WarcRecord]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        if (size := size + len(record.content)) >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    bundle_dir: str, frames: Iterator[list[WarcRecord]], layout: ArchiveLayout
) -> pa.RecordBatch:
    """Write frames until the bundle is full, and return its index entries."""
    fs, path = _resolve_filesystem(bundle_dir)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    checksum = hashlib.sha256()
    size = 0
    entries = []
    with fs.open_output_stream(temp_path, compression=None) as sink:
        writer = FrameWriter(sink, layout.level)
        for records in frames:
            content = b"".join(record.content for record in records)
            checksum.update(content)
            frame_index, offset = writer.add(content), 0
            for record in records:
                entries.append(
                    (
                        record.record_id,
                        record.page_id,
                        frame_index,
                        offset,
                        len(record.content),
                    )
                )
                offset += len(record.content)
            if (size := size + offset) >= layout.bundle_bytes:
                break
        writer.finish()
    filename = f"{checksum.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{path}/{filename}")
    return _to_record_batch(
        [
            (record_id, page_id, filename, *location)
            for record_id, page_id, *location in entries
        ],
        INDEX_SCHEMA,
    )


def _write_bundles(
    bundle_dir: str, date: str, layout: ArchiveLayout, pages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frames = _group_into_frames(
        (
            _serialize_record(page, date)
            for batch in pages
            for page in batch.to_pylist()
        ),
        layout.frame_bytes,
    )
    for first_frame in frames:
        yield _write_bundle(bundle_dir, chain([first_frame], frames), layout)


def _read_frames(
    bundle_dir: str, index_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(bundle_dir)
    for bundle, frames in groupby(
        (row for batch in index_batches for row in batch.to_pylist()),
        lambda row: row["bundle"],
    ):
        with fs.open_input_file(f"{path}/{bundle}") as source:
            reader = FrameReader(source)
            for frame in frames:
                content = reader.frame(frame["frame"])
                yield _to_record_batch(
                    [
                        _parse_record(content[span["offset"] : span["end"]])
                        for span in frame["places"]
                    ],
                    RECORD_SCHEMA,
                )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the canonical page for a duplicate payload, or null. Shuffles digests, not payloads."""
    digest = unhex(sha2("payload", 256))
    candidates = pages.filter(length("payload") >= min_revisit_bytes).groupBy(
        digest.alias("key")
    )
    groups = candidates.agg(
        F.max(struct("page_id", "url")).alias("last"), count("*").alias("copies")
    )

    def add_original(df: DataFrame, canonical: Column) -> DataFrame:
        return df.withColumn(
            "original",
            when(~col("page_id").eqNullSafe(canonical["page_id"]), canonical),
        )

    return with_findings(
        pages,
        digest,
        groups.filter(col("copies") > 1).select("key", "last.*"),
        add_original,
        sift=True,
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``. Fails if one exists.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records. Null ids sort first, and rows tied for the largest
    id are all responses. Exact duplicate rows are all written and share a record id. Null html becomes an
    empty payload, a null or empty url becomes ``about:blank``, and invalid URI characters are percent-encoded.
    Large pages are never split across frames. Other columns are ignored, and empty input gives an empty archive.

    ``archive_dir`` must be accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
    """
    spark = pages.sparkSession
    if exists(spark, f"{archive_dir}/index"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    payload = sanitize_text("html").cast("binary").alias("payload")
    sanitized = pages.select(
        col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_bundles, qualify_path(spark, f"{archive_dir}/bundles"), date, layout
    )
    _with_originals(sanitized, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index, which maps each record to its bundle, frame and offset."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those in the ``record_id`` column of ``record_ids``, decompressing only their frames.

    Every column is parsed from the records themselves, and payloads are verified against their digests. A revisit
    record has the size and digest of the full payload, but the payload is stored only in the record it refers to.
    """
    index = read_index(spark, archive_dir)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    span = struct("offset", (col("offset") + col("length")).alias("end"))
    frames = index.groupBy("bundle", "frame").agg(collect_list(span).alias("places"))
    # Set the count explicitly: AQE would size partitions by these small index rows, not the frames they point to.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned = frames.repartition(
        num_partitions, "bundle", floor(col("frame") / FRAMES_PER_READ)
    )
    read_partition = partial(
        _read_frames, qualify_path(spark, f"{archive_dir}/bundles")
    )
    return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, RECORD_SCHEMA
    )
