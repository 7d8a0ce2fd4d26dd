"""Tests for WARC round trips, and for the capture index against an in-memory sort. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from reelforge.errors import JobError
from reelforge.llm import jobs, warc
from reelforge.llm.capture_index import with_capture_history, index_captures, merge_runs
from reelforge.llm.warc import (
    list_archives,
    read_archives,
    restore_pages,
    write_archives,
)
from reelforge.runtime import local_table
from tests.llm.support import generate_prose, read_table_rows, with_clashing_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def build_expected_records(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    records = []
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_bytes
            else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


@pytest.mark.parametrize(
    ("name", "uri"),
    [
        ("s3a://crawl/may 2026/100%.warc.gz", "s3://crawl/may%202026/100%25.warc.gz"),
        ("hdfs://node.test:8020/a#b.warc.gz", "hdfs://node.test:8020/a%23b.warc.gz"),
    ],
)
def test_remote_archive_paths_are_converted_to_arrow_uris(monkeypatch, name, uri):
    monkeypatch.setattr(
        warc,
        "FileSystem",
        SimpleNamespace(from_uri=lambda requested_uri: requested_uri),
    )
    assert warc._resolve_filesystem(name) == uri


def test_edge_case_pages_round_trip(spark, either_plan, tmp_path):
    adversarial_html = "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [(page_id, f"http://a.test/{page_id}", "same") for page_id in range(20)] + [
        (19, "http://a.test/19", "same")
    ]
    pages += [
        (-5, None, None),
        (30, "x", ""),
        (None, "y", "same"),
        (None, "z", "own"),
        (31, "t", adversarial_html),
        (32, "u", generate_prose(1, 90_000)),
    ]
    output_dir = str(tmp_path / "a folder")
    archives = write_archives(
        with_clashing_columns(local_table(spark, pages, PAGES_SCHEMA)),
        output_dir,
        file_bytes=1500,
    )
    assert_rows(
        read_archives(archives).select(*RECORD_COLUMNS), build_expected_records(pages)
    )
    assert_rows(
        restore_pages(archives).drop("fetched_at"),
        [(page_id, url, html or "") for page_id, url, html in pages],
    )
    with pytest.raises(JobError, match="new folder"):
        write_archives(local_table(spark, pages, PAGES_SCHEMA), output_dir)


def test_records_follow_warc_spec_and_are_readable_by_offset(spark, tmp_path):
    pages = [
        (1, "http://a.test/é x\r\nEvil: 1", "long enough"),
        (2, "http://b.test/", "long enough"),
        (3, "c", "s"),
        (4, "d", "s"),
    ]
    captures_df = read_archives(
        write_archives(
            local_table(spark, pages, PAGES_SCHEMA).coalesce(1),
            str(tmp_path),
            min_revisit_bytes=2,
        )
    )
    assert_rows(
        captures_df.select(*RECORD_COLUMNS), build_expected_records(pages, min_bytes=2)
    )
    revisit, response, *_ = captures_df.orderBy("page_id").collect()
    assert (revisit.url, revisit.refers_to_record) == (
        "http://a.test/%C3%A9%20x%0D%0AEvil:%201",
        response.record_id,
    )
    archive_bytes = Path(response.file.removeprefix("file:")).read_bytes()
    header, _, block = gzip.decompress(
        archive_bytes[response.offset : response.offset + response.length]
    ).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 1970-01-01T00:00:00Z\r\n" in header and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nlong enough\r\n\r\n"
    )


def test_ignores_failed_task_output_and_reports_corrupt_file_name(spark, tmp_path):
    write_archives(
        local_table(spark, [(1, "a", generate_prose(1, 99))], PAGES_SCHEMA),
        str(tmp_path / "good"),
    )
    (archive_path,) = (tmp_path / "good").glob("*.warc.gz")
    (tmp_path / "bare").mkdir()
    # Truncate the file to simulate a partial write from a lost executor.
    for dir_name in ("good", "bare"):
        (tmp_path / dir_name / "lost.warc.gz").write_bytes(
            archive_path.read_bytes()[:-20]
        )
    assert read_archives(list_archives(spark, str(tmp_path / "good"))).count() == 1
    with pytest.raises(PythonException, match="lost.warc.gz is damaged"):
        read_archives(list_archives(spark, str(tmp_path / "bare"))).collect()


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_capture_history_is_ordered_across_runs_and_range_partitions(
    spark, either_plan, tmp_path
):
    keys_by_url = {
        "https://WWW.hot.test/": "test,hot)",
        "http://hot.test#top": "test,hot)",
        "http://b.a.test/x?z=1&y=2": "test,a,b)/x?y=2&z=1",
        None: "",
    }
    start = datetime(2024, 1, 1, tzinfo=UTC)
    pages = [
        (
            page_id,
            list(keys_by_url)[page_id % 4],
            str(page_id % 7),
            start + timedelta(seconds=page_id * 37 % 11 / 4),
        )
        for page_id in range(120)
    ]
    pages_df = local_table(
        spark, pages, f"{PAGES_SCHEMA}, fetched_at timestamp"
    ).repartition(5)
    index_df = index_captures(
        read_archives(write_archives(pages_df, str(tmp_path))), range_rows=10
    )
    sorted_captures = sorted(
        (keys_by_url[url], fetched_at, page_id) for page_id, url, _, fetched_at in pages
    )
    sorted_keys = [key for key, _, _ in sorted_captures]
    expected = [
        (page_id, key, i + 1, i + 1 - sorted_keys.index(key), sorted_keys.count(key))
        for i, (key, _, page_id) in enumerate(sorted_captures)
    ]
    assert_rows(
        with_capture_history(index_df).select(
            "page_id", "url_key", "position", "capture_no", "n_captures"
        ),
        expected,
    )


def test_archive_job_returns_a_record_for_every_page(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    assert_rows(
        jobs.archive_pages(spark, sample_dir).select(*RECORD_COLUMNS),
        build_expected_records(pages),
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives = write_archives(local_table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert with_capture_history(index_captures(read_archives(archives))).isEmpty()
