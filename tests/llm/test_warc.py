import base64
import hashlib
import shutil
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from recoloom.llm import queries, warc
from recoloom.llm.seekable import FrameReader
from tests.llm.corpora import generate_text, create_dataframe
from tests.support import records

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
SMALL_LAYOUT = warc.ArchiveLayout(frame_bytes=3000, bundle_bytes=12_000)
PAGES = [
    *((n, f"https://site.test/{n}", generate_text(60, n)) for n in range(40)),
    *((n, f"https://copy.test/{n}", "<p>é 😀</p>") for n in range(40, 60)),
    (60, "https://site.test/é\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (61, None, None),
    (62, "", ""),
    (None, "https://site.test/no-id", "<p>é 😀</p>"),
    *[(63, "https://site.test/twice", "twice")] * 2,
    (64, "https://site.test/long", generate_text(300_000, 1)),
]


def build_expected_records(pages, min_bytes=0):
    max_id_by_html = {}
    for page_id, _, html in pages:
        max_id_by_html[html or ""] = max(
            max_id_by_html.get(html or "", -1), page_id or 0
        )
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = len(payload) >= min_bytes and page_id != max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", max_id_by_html[html or ""])
            if is_revisit
            else ("response", None)
        )


def summarize_records(records_df):
    rows = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ).collect()
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a b%20#c"
    warc.write_archive(
        create_dataframe(spark, "pages", PAGES),
        str(archive_dir),
        CAPTURED_AT,
        layout=SMALL_LAYOUT,
    )
    return archive_dir


def test_payloads_round_trip_via_response_records(spark, archive):
    records_df = warc.read_archive(spark, str(archive))
    assert summarize_records(records_df) == sorted(
        build_expected_records(PAGES), key=str
    )
    records_by_id = {row["record_id"]: row for row in records(records_df)}
    payloads = {
        row["page_id"]: records_by_id[row["refers_to_record"] or record_id]["payload"]
        for record_id, row in records_by_id.items()
    }
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in PAGES}
    urls = {row["page_id"]: row["url"] for row in records_by_id.values()}
    assert (urls[60], urls[61]) == (
        "https://site.test/%C3%A9%0D%0AWARC-Type:%20forged",
        "about:blank",
    )


def test_bundles_are_valid_seekable_zstandard_streams(archive):
    frame_counts = []
    for bundle in (archive / "bundles").iterdir():
        with bundle.open("rb") as source, zstandard.open(bundle) as stream:
            reader = FrameReader(source)
            frames = [
                reader.frame(frame_index)
                for frame_index in range(len(reader.offsets) - 1)
            ]
            assert stream.read() == b"".join(frames)
        assert all(
            frame.startswith(b"WARC/1.1\r\n") and b"Date: 2025-01-02T03:04:05Z" in frame
            for frame in frames
        )
        assert (
            bundle.read_bytes()[-9:]
            == len(frames).to_bytes(4, "little") + b"\x00\xb1\xea\x92\x8f"
        )
        frame_counts.append(len(frames))
    assert len(frame_counts) > 3 and max(frame_counts) > 2


def test_reads_only_requested_frames_and_detects_corruption(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive, tmp_path / "damaged")
    requested_df = warc.read_index(spark, str(archive_dir)).filter(
        "frame = 2 and offset > 0"
    )
    for bundle in (archive_dir / "bundles").iterdir():
        with bundle.open("r+b") as file:
            file.seek(20)
            file.write(b"damage")
    fetched_df = warc.read_archive(spark, str(archive_dir), requested_df)
    assert (
        {row.page_id for row in fetched_df.collect()}
        == {row.page_id for row in requested_df.collect()}
        != set()
    )
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_archive(spark, str(archive_dir)).collect()


def test_ignores_orphaned_task_files_and_refuses_to_overwrite_archive(
    spark, archive, tmp_path, no_broadcasts
):
    shutil.copytree(archive / "bundles", tmp_path / "bundles")
    (tmp_path / "bundles" / ".lost.draft").write_bytes(b"cut short")
    pages_df = create_dataframe(spark, "pages", PAGES)
    warc.write_archive(
        pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=1, layout=SMALL_LAYOUT
    )
    assert summarize_records(warc.read_archive(spark, str(tmp_path))) == sorted(
        build_expected_records(PAGES, min_bytes=1), key=str
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path), CAPTURED_AT)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    pages = (
        spark.read.parquet(f"{sample_dir}/pages.parquet")
        .select("page_id", "url", "html")
        .collect()
    )
    assert summarize_records(queries.warc_round_trip(spark, sample_dir)) == sorted(
        build_expected_records(pages), key=str
    )
