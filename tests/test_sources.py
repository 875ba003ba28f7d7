"""Tests for reading folders, CSV text and JSON bodies. Malformed inputs are synthetic."""

import json
import os
from random import Random

import pyarrow as pa
import pytest

from orderloom import schemas
from orderloom.sources import file_pieces
from orderloom.sources.csv_records import bind_fields, split_into_records
from orderloom.sources.drop_folder import DropFolder
from orderloom.sources.file_archive import FileArchive
from orderloom.sources.folder_stream import FolderReader, stream_entries
from orderloom.sources.json_posts import scan_posts
from orderloom.sources.listing import FileListing
from tests import slow_importer as slow
from tests.helpers import (
    HEADER,
    NOON,
    assert_rows_equal,
    create_df,
    posts,
    collect_tuples,
)


def scan(spark, folder, **options):
    drop_folder = DropFolder(spark, str(folder), **options)
    return bind_fields(drop_folder.records()).drop("submitted")


def test_lists_only_non_empty_top_level_csv_files(spark, drop):
    expected_names = [
        "Z.CSV",
        "_k=v.csv",
        "_late.csv",
        "a.csv",
        "day_10.csv",
        "day_2.csv",
    ]
    for name in [
        *expected_names,
        "a.csv.old",
        "a_csv",
        "readme",
        "sub/b.csv",
        "day=1/c.csv",
        "d.csv/e.csv",
    ]:
        (drop / name).parent.mkdir(exist_ok=True)
        (drop / name).write_text(HEADER)
    (drop / "empty.csv").touch()
    files = DropFolder(spark, str(drop)).listing().numbered().files
    assert_rows_equal(
        files.select("file_seq", "file_name"), enumerate(expected_names, 1)
    )


def test_older_files_excluded_from_listing_are_not_opened(spark, drop):
    for name, mtime in {"a.csv": 2000, "b.csv": 1000, "c.csv": 2000}.items():
        (drop / name).write_text(f"sku\n{name}")
        os.utime(drop / name, (0, mtime))
    folder = DropFolder(spark, str(drop))
    newer_files = FileListing.of(folder.listing().files.where("file_name <> 'b.csv'"))
    (drop / "b.csv").unlink()
    assert_rows_equal(
        bind_fields(folder.records(newer_files)).select("sku"), [("a.csv",), ("c.csv",)]
    )


def test_large_listing_is_numbered_in_parallel_and_reports_size_stats(strained, drop):
    names = sorted(f"{number}.csv" for number in range(300))
    for name in names:
        (drop / name).write_text(name)
    listing = DropFolder(strained, str(drop)).listing().numbered(after=10)
    assert_rows_equal(
        listing.files.select("file_seq", "file_name"), enumerate(names, 11)
    )
    sizes = listing.largest_bytes, listing.total_bytes
    assert (listing.count, listing.numbers, sizes) == (300, range(11, 311), (7, 1990))


def test_folder_source_delivers_new_files_with_limited_redelivery(drop):
    reader = FolderReader(drop.as_uri())
    offsets = [reader.initialOffset()]

    def add_files_and_poll(*names: str) -> set[str]:
        for name in names:
            (drop / name).write_text(HEADER)
            os.utime(drop / name, (0, 0))
        offsets.append(reader.latestOffset())
        [partition] = reader.partitions(*offsets[-2:])
        return {
            name
            for batch in reader.read(partition)
            for name in batch["file_name"].to_pylist()
        }

    initial_files = [f"a{n}.csv" for n in range(5000)]
    new_files = [f"b{n}.csv" for n in range(60)]
    assert add_files_and_poll(*initial_files) == set(initial_files)
    assert add_files_and_poll("notes.txt") == set() and offsets[-1] == offsets[-2]
    assert add_files_and_poll(".hidden.csv", "_late.CSV") == {
        ".hidden.csv",
        "_late.CSV",
    }
    assert (
        set(new_files) <= (delivered := add_files_and_poll(*new_files))
        and len(delivered) < 200
    )
    for name in initial_files:
        (drop / name).rename(drop / f"{name}.done")
    assert "c.csv" in add_files_and_poll("c.csv")
    assert len({len(json.dumps(offset)) for offset in offsets}) == 1


def test_multiple_sessions_can_stream_a_folder(spark, drop):
    for session in (spark, spark.newSession(), spark):
        assert stream_entries(session, str(drop)).isStreaming


def test_missing_folder_returns_no_rows(spark, tmp_path):
    assert scan(spark, tmp_path / "missing").count() == 0


def test_special_characters_in_folder_names_are_literal(spark, tmp_path):
    folder = tmp_path / "in [1] 100%"
    folder.mkdir()
    (folder / "a.csv").write_text("sku\nBOLT")
    assert collect_tuples(scan(spark, f"{folder}/"), "file_name", "sku") == [
        ("a.csv", "BOLT")
    ]


@pytest.mark.parametrize("whole_file_bytes", [1, 10_000])
def test_parses_csv_records_and_fields(spark, drop, whole_file_bytes):
    text = '\ufeff qty ,"sku",sku\r\n1,  " a,""b""\r\nc "  ,x\r\n\r\n"",\t\n2\n3,d,e,f'
    (drop / "a.csv").write_bytes(text.encode())
    (drop / "b.csv").write_bytes(b"sku\ncaf\xe9\n")
    result = scan(spark, drop, whole_file_bytes=whole_file_bytes)
    expected = [
        ("a.csv", 1, "1", ' a,"b"\r\nc '),
        ("a.csv", 2, None, None),
        ("a.csv", 3, None, "\t"),
        ("a.csv", 4, "2", None),
        ("a.csv", 5, "3", "d"),
        ("b.csv", 1, None, "caf\ufffd"),
    ]
    assert_rows_equal(result.select("file_name", "row_pos", "qty", "sku"), expected)


def test_split_reads_match_whole_file_reads(strained, awkward_tables, drop):
    FileArchive(strained.read.parquet(f"{awkward_tables}/drop_files.parquet")).restore(
        str(drop)
    )
    expected = [
        row | {"file_name": file["file_path"]}
        for file in slow.order_files(awkward_tables)
        for row in slow.parse_csv_fields(file["file_text"])
    ]
    assert_rows_equal(scan(strained, drop, whole_file_bytes=600), expected)


def test_unescaped_quote_does_not_corrupt_other_records(spark, drop):
    (drop / "a.csv").write_text('sku,qty\n5" pipe,1\nBOLT,2\n"a"b",3\n"x\ny",4\n')
    expected = [(1, "1"), (2, "2"), (3, "3"), (4, "4")]
    assert_rows_equal(scan(spark, drop).select("row_pos", "qty"), expected)


@pytest.mark.parametrize("whole_file_bytes", [4, 12, 100, 10_000])
def test_random_text_parses_identically_across_split_sizes_and_encodings(
    spark, drop, whole_file_bytes
):
    rng, files = Random(3), []
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "\ufeff",
        "😀",
        "\u0a22",
        "\u2c0a",
    ]
    for number in range(150):
        header = rng.choice(["sku,qty,currency\n", '"a\n",sku,qty\r\n', "sku,"])
        random_text = "".join(rng.choices(tokens, k=rng.randint(0, 90)))
        files.append((f"{number}.csv", header + random_text))
        encoding = rng.choice(
            ["utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be"]
        )
        bom = "" if encoding == "utf-8" and number % 2 else "\ufeff"
        (drop / f"{number}.csv").write_bytes((bom + files[-1][1]).encode(encoding))
    expected = split_into_records(
        create_df(spark, files, "file_name string, file_text string")
    )
    folder = DropFolder(spark, str(drop), whole_file_bytes=whole_file_bytes)
    assert_rows_equal(
        folder.records().select(expected.columns), collect_tuples(expected)
    )


@pytest.mark.parametrize("whole_file_bytes", [4, 10_000])
def test_tolerates_invalid_bytes_and_bare_carriage_return(
    spark, drop, whole_file_bytes
):
    (drop / "a.csv").write_bytes(
        "sku\n\ud800\nok\n".encode("utf-16", "surrogatepass") + b"x"
    )
    (drop / "b.csv").write_bytes(b"sku\nZAR\r")
    (drop / "c.csv").write_bytes("".encode("utf-32"))
    result = scan(spark, drop, whole_file_bytes=whole_file_bytes).orderBy(
        "file_name", "row_pos"
    )
    assert collect_tuples(result, "sku") == [
        ("\ufffd",),
        ("ok",),
        ("\ufffd",),
        ("ZAR\r",),
    ]


def test_unclosed_quote_in_large_file_raises_error_with_file_name():
    size = 2 * file_pieces.MAX_CHUNK_BYTES
    transitions = file_pieces._compute_state_transitions(b'sku\n"x\ny', 0, 1)
    split = {
        "file_name": "open.csv",
        "size_bytes": size,
        "start": 0,
        "outcomes": transitions,
    }
    with pytest.raises(ValueError, match="open.csv"):
        file_pieces._resolve_chunk_boundaries(pa.Table.from_pylist([split]))


def test_long_field_does_not_overflow_the_stack(spark, drop):
    value = 'x"\n,' * 200_000
    (drop / "a.csv").write_text('sku\n"' + value.replace('"', '""') + '"\n')
    assert collect_tuples(scan(spark, drop), "sku") == [(value,)]


def test_single_large_file_is_parsed_by_all_cores(spark, drop):
    (drop / "a.csv").write_text(
        "qty\n" + "".join(f"{n:030d}\n" for n in range(1, 50_001))
    )
    rows = scan(spark, drop)
    assert rows.where("row_pos = int(qty)").count() == 50_000
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_archive_restore_rejects_path_traversal(spark, drop):
    archive = FileArchive(
        create_df(spark, [("../escape.csv", NOON, "x")], schemas.DROP_FILES)
    )
    with pytest.raises(Exception, match="leaves the folder"):
        archive.restore(str(drop))
    assert not (drop.parent / "escape.csv").exists()


def test_request_body_must_be_a_single_json_array(spark):
    invalid_bodies = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        "[{}",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
    ]
    invalid_bodies += [
        "[{'sku': 'a'}]",
        '[{"qty": NaN}]',
        '[{"qty": 01}]',
        '[{"sku": "a\nb"}]',
        '["a\\',
    ]
    result = scan_posts(posts(spark, dict(enumerate([*invalid_bodies, " [ ] "]))))
    expected = [
        (request_id, 0, "bad_body", body)
        for request_id, body in enumerate(invalid_bodies)
    ]
    assert_rows_equal(
        result.select("request_id", "row_pos", "status", "submitted"), expected
    )


def test_json_array_elements_are_validated_independently(spark):
    valid = {
        "{}": (None, None),
        '{"qty": "+07", "sku": " ~\\u00e9\\"\\\\"}': (7, ' ~é"\\'),
        '{"\\u0071ty": 2, "QTY": true, "note": {"sku": 5}}': (2, None),
        '{"qty": 4, "qty": 4, "sku": null}': (4, None),
    }
    invalid = [
        "null",
        "7",
        "[{}]",
        json.dumps('{"qty": 1}'),
        '{"sku": 7}',
        '{"sku": ["a"]}',
    ]
    invalid += [
        '{"qty": 3.0}',
        '{"qty": 2e2}',
        '{"qty": ""}',
        '{"qty": 2147483648}',
        '{"qty": true}',
    ]
    invalid += ['{"order_date": 20250304}', '{"order_date": ""}']
    result = scan_posts(
        posts(spark, {1: "[" + ",".join([*valid, *invalid]) + "]"})
    ).orderBy("row_pos")
    expected = [("ok", *values) for values in valid.values()]
    expected += [("parse_error", None, None)] * len(invalid)
    assert collect_tuples(result, "status", "qty", "sku") == expected
