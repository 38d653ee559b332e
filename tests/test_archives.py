"""Tests for scanning archives and manifests. The corrupt files are synthetic."""

import gzip
import hashlib
import io
import random
import zlib
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from linkloom.jobs.archives import (
    audit_download,
    count_range,
    export_domain_archives,
    index_archives,
    list_records,
)
from linkloom.runtime.session import sql_settings
from linkloom.sinks.archives import write_records
from linkloom.sources.archives import (
    list_archives,
    look_up_records,
    read_crawl,
    read_manifest,
)
from linkloom.sources.stores import Store
from linkloom.sources.warc import archive_rows, iter_warc_records, iter_record_batches
from tests.crawls import (
    JSON,
    make_archive,
    framed,
    read_output_lines,
    make_wat_body,
    write_crawl,
)
from tests.helpers import assert_rows, frame

ONE, TWO = framed(b"one"), framed(b"two")


@settings(database=None, deadline=None)
@given(st.lists(st.binary() | st.just(ONE)))
def test_warc_framing_round_trips_arbitrary_bodies(bodies):
    stream = io.BytesIO(b"".join(map(framed, bodies)))
    assert [body for *_, body in iter_warc_records(stream)] == bodies


@pytest.mark.parametrize(
    ("content", "records", "status"),
    [
        pytest.param(make_archive(b"one", b"two"), 2, "ok", id="a member per record"),
        pytest.param(gzip.compress(ONE + TWO), 2, "ok", id="one member"),
        pytest.param(
            gzip.compress(ONE[:20]) + gzip.compress(ONE[20:]),
            1,
            "ok",
            id="a record in two members",
        ),
        pytest.param(b"", 0, "damaged", id="empty"),
        pytest.param(ONE, 0, "damaged", id="not gzip"),
        pytest.param(
            make_archive(b"one", b"two")[:-4],
            2,
            "damaged",
            id="cut in the gzip trailer",
        ),
        pytest.param(
            make_archive(b"one", b"two")[:-30], 1, "damaged", id="cut in a record"
        ),
        pytest.param(
            gzip.compress(ONE + TWO, 0)[:-20], 1, "damaged", id="one member, cut"
        ),
        pytest.param(
            make_archive(b"one", b"two")[:-8] + bytes(8),
            2,
            "damaged",
            id="a wrong checksum",
        ),
        pytest.param(
            make_archive(b"one") + b"junk",
            1,
            "damaged",
            id="junk after the last member",
        ),
        pytest.param(gzip.compress(ONE + TWO[:-3]), 2, "damaged", id="no record end"),
        pytest.param(
            gzip.compress(ONE + b"\r\n" + TWO), 1, "damaged", id="a stray line"
        ),
        pytest.param(
            gzip.compress(ONE + TWO.replace(b"1.0", b"1.1")),
            1,
            "damaged",
            id="another version",
        ),
        pytest.param(
            gzip.compress(ONE.replace(b"Length: 3", b"Length: -3")),
            0,
            "damaged",
            id="negative length",
        ),
        pytest.param(
            gzip.compress(ONE.replace(b": 3", b": " + b"9" * 30)),
            0,
            "damaged",
            id="absurd length",
        ),
        pytest.param(
            gzip.compress(ONE.replace(b"Content-Length", b"Size")),
            0,
            "damaged",
            id="no length",
        ),
    ],
)
def test_keeps_records_before_corruption(tmp_path, content, records, status):
    (tmp_path / "a.gz").write_bytes(content)
    *record_rows, status_row = archive_rows(LocalFileSystem(), str(tmp_path), "a.gz")
    assert [row["payload"] for row in record_rows] == [b"one", b"two"][:records]
    assert status_row == {
        "archive_path": "a.gz",
        "archive_status": status,
        "file_bytes": len(content),
    }


def test_reads_large_records_intact_in_bounded_batches(tmp_path):
    bodies = [bytes(9 << 20), random.Random(0).randbytes(100_000), b""]
    (tmp_path / "a.gz").write_bytes(make_archive(*bodies))
    batches = iter_record_batches(
        archive_rows(LocalFileSystem(), str(tmp_path), "a.gz"),
        pa.schema({"payload": pa.binary()}),
    )
    assert [batch["payload"].to_pylist() for batch in batches] == [
        bodies[:1],
        [*bodies[1:], None],
    ]


@pytest.mark.parametrize("body_bytes", [10, 1_000])
def test_recovers_all_records_before_corrupt_deflate_block(tmp_path, body_bytes):
    bodies = [random.Random(seed).randbytes(body_bytes) for seed in range(40)]
    compressor = zlib.compressobj(wbits=31)
    valid_prefix = compressor.compress(
        b"".join(map(framed, bodies))
    ) + compressor.flush(zlib.Z_FULL_FLUSH)
    (tmp_path / "a.gz").write_bytes(valid_prefix + b"\xff" * 50)
    *record_rows, status_row = archive_rows(LocalFileSystem(), str(tmp_path), "a.gz")
    assert [row["payload"] for row in record_rows] == bodies and status_row[
        "archive_status"
    ] == "damaged"


def test_parses_very_long_header_lines():
    stream = io.BytesIO(ONE + framed(b"", url="u" * (9 << 20)) + TWO)
    assert [
        len(headers.get("WARC-Target-URI", ""))
        for _, headers, _ in iter_warc_records(stream)
    ] == [0, 9 << 20, 0]


def test_list_records_returns_one_row_per_record(spark, tmp_path):
    crawl = write_crawl(
        tmp_path, {"x/a b%20[1].gz": make_archive(ONE, b""), "_SUCCESS": b""}
    )
    expected = [
        (
            "x/a b%20[1].gz",
            record_no,
            "metadata",
            None,
            JSON,
            len(body),
            hashlib.md5(body).hexdigest(),
        )
        for record_no, body in enumerate([ONE, b""])
    ]
    assert_rows(list_records(spark, crawl.prefix), expected)


def test_preserves_manifest_line_numbers_across_file_splits(
    spark, tmp_path, as_if_large
):
    names = [f"archive-{i * 37 % 500}.gz" for i in range(500)]
    crawl = write_crawl(tmp_path, {}, names)
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert_rows(
            read_manifest(spark, replace(crawl, first=3, last=490)),
            list(enumerate(names))[3:491],
        )
    assert_rows(read_crawl(spark, replace(crawl, first=3, last=2)), [])


def test_range_counts_and_audit_cover_every_path(spark, tmp_path):
    archives = {
        "a": make_archive(b"{}") + gzip.compress(framed(b"", "text/plain")),
        "b": make_archive(b"{}"),
        "unlisted": b"",
    }
    crawl = write_crawl(tmp_path, archives, ["b", "a", "gone", "a"])
    assert_rows(
        count_range(spark, replace(crawl, first=1)),
        [(1, "a", True, 2, 1), (2, "gone", False, 0, 0), (3, "a", True, 2, 1)],
    )
    assert_rows(
        audit_download(spark, crawl),
        [
            ("a", 2, "ok", len(archives["a"]), 2),
            ("b", 1, "ok", len(archives["b"]), 1),
            ("gone", 1, "missing", None, 0),
            ("unlisted", 0, "damaged", 0, 0),
        ],
    )


def test_reports_non_canonical_paths_as_missing(spark, tmp_path):
    aliases = [
        "./x/a.gz",
        "x//a.gz",
        "/x/a.gz",
        "x/../x/a.gz",
        "x/a.gz/",
        "../manifest.txt",
        "x",
        "",
    ]
    crawl = write_crawl(tmp_path, {"x/a.gz": make_archive(b"{}")}, [*aliases, "x/a.gz"])
    expected = [("x/a.gz", True), *((alias, False) for alias in aliases)]
    assert_rows(count_range(spark, crawl).select("archive_path", "found"), expected)
    assert_rows(
        audit_download(spark, crawl).selectExpr("archive_path", "status != 'missing'"),
        expected,
    )


def test_lists_large_directory_tree_across_multiple_tasks(spark, tmp_path):
    contents = {
        f"{a}/{b}/.{c}": bytes(c) for a in range(3) for b in range(4) for c in range(2)
    }
    with patch("linkloom.sources.archives.FOLDERS_PER_TASK", 2):
        archives_df = list_archives(spark, write_crawl(tmp_path, contents).prefix)
    assert_rows(archives_df, [(name, len(data)) for name, data in contents.items()])


def test_store_uses_session_filesystem_config(spark):
    # These are dummy credentials.
    options = {
        "access.key": "anyone",
        "secret.key": "hush",
        "bucket.crawl.access.key": "me",
        "endpoint": "s3.test",
    }
    with sql_settings(
        spark, {f"fs.s3a.{name}": value for name, value in options.items()}
    ):
        store = Store.of(spark, "s3a://crawl/wat")
    with patch("pyarrow.fs.S3FileSystem") as mock_s3:
        assert store.fs is mock_s3.return_value
    mock_s3.assert_called_once_with(
        access_key="me", secret_key="hush", endpoint_override="s3.test", anonymous=False
    )
    assert store.path(
        "s3a://crawl/wat/a.gz"
    ) == "crawl/wat/a.gz" and "hush" not in repr(store)
    with sql_settings(spark, {"dfs.nameservices": "main"}):
        assert Store.of(spark, "hdfs://main/wat").options["dfs.nameservices"] == "main"
    with pytest.raises(ValueError, match="cannot open"):
        Store.of(spark, "ftp://host/wat")


def test_record_lookup_reads_only_indexed_byte_ranges(spark, tmp_path, output):
    a, b, c = (framed(name.encode(), url=name) for name in "abc")
    members = [
        gzip.compress(part) for part in (ONE, a + b[:30], b"", b[30:-4], b[-4:] + c + a)
    ]
    offsets = [sum(map(len, members[:i])) for i in range(6)]
    truncated = gzip.compress(c + a)[:-6]
    misframed = gzip.compress(b + b"junk" * 9_000)
    contents = {
        "x": b"".join(members),
        "cut": truncated,
        "misframed": misframed + members[0],
        "empty": b"",
    }
    crawl = write_crawl(tmp_path, contents)
    assert index_archives(spark, crawl.prefix, output) == {"records": 7}
    index_df = spark.read.parquet(f"{output}/index")
    expected = [
        ("x", 1, "a", offsets[1], len(members[1]), 0),
        ("x", 2, "b", offsets[1], offsets[4] - offsets[1], len(a)),
        ("x", 3, "c", offsets[4], len(members[4]), 4),
        ("x", 4, "a", offsets[4], len(members[4]), 4 + len(c)),
        ("cut", 0, "c", 0, len(truncated), 0),
        ("cut", 1, "a", 0, len(truncated), len(c)),
        ("misframed", 0, "b", 0, len(misframed), 0),
    ]
    assert_rows(index_df, expected)

    Path(crawl.prefix, "x").write_bytes(bytes(offsets[1]) + b"".join(members[1:]))
    records_df = look_up_records(
        index_df, frame(spark, [(url,) for url in "aabc?"], "url string"), crawl.prefix
    )
    assert_rows(
        records_df.select("archive_path", "record_no", "payload"),
        [(*row[:2], row[2].encode()) for row in expected],
    )


def test_domain_export_writes_each_matching_record_once_unchanged(
    spark, tmp_path, output
):
    matching_body = make_wat_body("http://a.org/?b.org", None)
    other_body = make_wat_body("http://c.org/", ["http://a.org/"])
    content = (
        make_archive(matching_body, other_body, b"{", matching_body)
        + gzip.compress(framed(matching_body, "text/plain"))
        + b"junk"
    )
    crawl = write_crawl(
        tmp_path,
        {"x": content, "unlisted": make_archive(matching_body)},
        ["x", "gone", "x"],
    )
    report = export_domain_archives(spark, output, crawl, ["a.org", "b.org"])
    assert report == {
        "archives": 2,
        "missing_archives": 1,
        "damaged_archives": 1,
        "records": 2,
    }
    [name] = read_output_lines(f"{output}/manifest")
    archive_bytes = Path(output, "archives", name).read_bytes()
    assert (
        gzip.decompress(archive_bytes)
        == 2 * framed(matching_body)
        == 2 * zlib.decompressobj(31).decompress(archive_bytes)
    )


def test_failed_write_leaves_no_visible_part_files(spark, output):
    failing_expr = "if(id < 40000, 'text', raise_error('planned stop')) AS record"
    records_df = spark.range(50_000, numPartitions=1).selectExpr(failing_expr)
    with pytest.raises(Exception, match="planned stop"):
        write_records(records_df, output, gzip_level=None)
    assert not list(Path(output).glob("part-*"))
