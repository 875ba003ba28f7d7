"""Tests that WARC archives round-trip exactly and their merged index matches an in-memory sort."""

import gzip
from collections import Counter
from datetime import datetime, timedelta
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import capture_index, jobs
from orderloom.llm.capture_index import capture_histories, url_key
from orderloom.llm.loser_tree import merge_runs
from orderloom.llm.warc import extract_page_id, read_archives, write_archives
from tests.helpers import assert_rows_equal, dicts, create_df, collect_tuples
from tests.llm.helpers import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURES_SCHEMA = "url string, captured_at timestamp_ntz, n int"
SHARED, SHORT = "é" * 50, "s" * 99
# Synthetic pages; one payload contains a fake WARC record boundary.
EDGE_CASE_PAGES = [
    (9, "http://a.example/9", SHARED),
    (-3, "http://a.example/x y\r\nWARC-Type: revisit", SHARED),
    (4, None, SHARED),
    (5, "", SHORT),
    (6, "http://a.example/9", SHORT),
    (7, "http://b.example", None),
    (8, "http://b.example", ""),
    (10, "http://b.example/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (11, "http://b.example/long", Random(0).randbytes(2_000_000).hex()),
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab", max_size=3)), max_size=20))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs([sorted(run) for run in runs])) == sorted(sum(runs, []))


def test_job_round_trips_response_and_revisit_records(spark, tmp_path):
    with_conflicting_columns(
        create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest())
        + (("revisit", -3) if page_id in (4, 9) else ("response", None))
        for page_id, _, html in EDGE_CASE_PAGES
        for payload in [(html or "").encode()]
    ]
    result = jobs.archived_captures(spark, str(tmp_path))
    assert_rows_equal(result.select(result.columns[:5]), expected)


def test_every_record_can_be_fetched_by_offset(spark, drop):
    pages = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, None, SHARED)]
    captured_at = F.lit("2025-03-09 02:30:00").cast("timestamp_ntz")
    pages_df = create_df(spark, pages, PAGES_SCHEMA)
    files_df = write_archives(
        pages_df, str(drop), captured_at=captured_at, archive_bytes=600
    )
    assert_rows_equal(
        files_df.drop("records"), [(f.name, f.stat().st_size) for f in drop.iterdir()]
    )

    records_df = read_archives(spark, str(drop), payloads=True)
    expected = [
        (page_id, None if page_id in (4, 9) else (html or "").encode())
        for page_id, _, html in pages
    ]
    assert_rows_equal(
        records_df.select(extract_page_id("record_id"), "payload"), expected
    )
    for record in dicts(records_df):
        gzip_member = (drop / record["archive"]).read_bytes()[record["offset"] :][
            : record["length"]
        ]
        assert record["record_id"].encode() in gzip.decompress(gzip_member)
        assert record["captured_at"] == datetime(2025, 3, 9, 2, 30)


def test_reader_reports_truncated_archive_and_ignores_temp_file(spark, drop):
    write_archives(create_df(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA), str(drop))
    [file] = drop.iterdir()
    (drop / "_lost-task.warc.gz.open").write_bytes(file.read_bytes())
    assert read_archives(spark, str(drop)).count() == 1
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match=f"{file.name} is damaged"):
        read_archives(spark, str(drop)).count()


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://user@example.org/a?a=1&b=2": "org,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert_rows_equal(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"run_rows": 300, "range_rows": 700, "fan_in": 3}]
)
def test_capture_histories_match_in_memory_sort_with_skewed_urls(spark, sizes):
    rng, start = Random(1), datetime(2025, 1, 1)
    urls = [
        f"http://h.example/{rng.choice([500, rng.randrange(100, 999)])}"
        for _ in range(4000)
    ]
    timestamps = [start + timedelta(seconds=rng.randrange(900) / 4) for _ in urls]
    rows = list(zip(urls, timestamps, range(1000, 5000)))
    rows += [*rows[:600:2], (urls[0], None, 0)]
    capture_counts, expected = Counter(), []
    for position, row in enumerate(
        sorted(rows, key=lambda r: (r[0], r[1] or datetime.min, r[2]))
    ):
        capture_counts[row[0]] += 1
        expected.append((position, capture_counts[row[0]], *row, "x"))
    captures_df = with_conflicting_columns(
        create_df(spark, rows, CAPTURES_SCHEMA)
    ).withColumn("position", F.lit(-1))
    index_df = capture_histories(captures_df.repartition(3), **sizes)
    assert_rows_equal(
        index_df.select("position", "capture_no", "url", "captured_at", "n", "part"),
        expected,
    )


def test_merge_buffers_about_one_block_per_run():
    runs = [[f"{number:06d}" for number in range(run, 40_000, 4)] for run in range(4)]
    blocks = [
        block
        for run in range(4)
        for block in capture_index._split_into_blocks(0, run, runs[run])
    ]
    blocks.sort(key=lambda block: block["follows"] or "")
    block_iter = iter(blocks)
    for row_index, _ in enumerate(
        merge_runs(capture_index._demultiplex_runs(block_iter))
    ):
        assert len(blocks) - block_iter.__length_hint__() <= row_index // 256 + 6
    assert row_index == 39_999


def test_empty_input_returns_no_captures(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_tuples(jobs.archived_captures(spark, str(tmp_path))) == []
