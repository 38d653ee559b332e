"""Tests for scratch tables and crash-safe persistent tables."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkloom.runtime import files, scratch
from linkloom.runtime.session import sql_settings
from linkloom.sinks.tables import KeyedTable, VersionedTable
from tests.helpers import assert_rows, frame


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    outer_scope_df = scratch.materialize(spark.range(3))
    with scratch.cleaned_up():
        snapshot = scratch.snapshot(spark.range(5), total=F.sum("id"))
        [path, *_] = snapshot.df.inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert files.qualify_path(spark, path).startswith(
        files.qualify_path(spark, checkpoint_dir)
    )
    assert (snapshot.rows, snapshot.metrics) == (5, {"total": 10})
    assert not files.exists(spark, path)
    assert outer_scope_df.count() == 3


def test_tidy_deletes_intermediate_tables_not_referenced_by_result(spark):
    tables = [scratch.materialize(spark.range(3))]

    @scratch.tidy
    def self_union_twice(df):
        for _ in range(2):
            tables.append(df := scratch.materialize(df.union(df)))
        return df.filter("id > 0")

    with scratch.cleaned_up():
        assert self_union_twice(tables[0]).count() == 8
        assert [files.exists(spark, table.inputFiles()[0]) for table in tables] == [
            True,
            False,
            True,
        ]
    assert not files.exists(spark, tables[2].inputFiles()[0])


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)


def test_settings_are_restored_after_a_failure(spark):
    with pytest.raises(KeyError), sql_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.linkloom.other": 1}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.linkloom.other", None),
    ) == ("8", None)


def test_readers_see_only_published_versions(spark, output):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, output).read()
    table = VersionedTable(spark, output, "src long, dst long")
    assert_rows(table.read(), [])
    table.append(frame(spark, [(1, 2)]), step=1)
    previous_snapshot = table.read()
    staged_folder = table.stage(frame(spark, [(8, 9)]))
    assert_rows(VersionedTable(spark, output).read(), [(1, 2)])

    table.replace(previous_snapshot.withColumn("dst", F.col("dst") + 1))
    reopened = VersionedTable(spark, output)
    assert_rows(reopened.read(), [(1, 3)])
    assert_rows(previous_snapshot, [(1, 2)])
    assert reopened.progress == {"step": 1}
    assert staged_folder in {Path(path).name for path in reopened.unused_folders()}


def test_concurrent_write_is_rejected(spark, output):
    first_writer = VersionedTable(spark, output)
    second_writer = VersionedTable(spark, output)
    first_writer.append(frame(spark, [(1, 2)]))
    with pytest.raises(FileExistsError):
        second_writer.append(frame(spark, [(3, 4)]))
    assert_rows(VersionedTable(spark, output).read(), [(1, 2)])


def test_merge_applies_upserts_and_deletes_across_compactions(spark, output):
    expected = {}
    for changes in [[(1, 1), (2, 1)], [(2, 5), (3, 1)], [(1, 0)], [(3, 0)], [(1, 7)]]:
        table = KeyedTable(spark, output, ["src"], compact_after=2)
        table.merge(frame(spark, changes), delete_where=F.col("dst") == 0)
        expected = {
            key: value for key, value in (expected | dict(changes)).items() if value
        }
        assert_rows(table.read(), expected.items())
        assert len(table.folders) <= 2
    assert_rows(table.read(frame(spark, [(2,), (2,), (3,)], "src long")), [(2, 5)])


def test_partial_compaction_preserves_tombstones(spark, output):
    table = KeyedTable(spark, output, ["src"], compact_after=2)
    for change in [(1, 1), (2, 1), (3, 1), (4, 1), (1, 0), (2, 9)]:
        table.merge(frame(spark, [change]), delete_where=F.col("dst") == 0)
    assert len(table.folders) == 2
    assert_rows(table.read(), [(2, 9), (3, 1), (4, 1)])


def test_appends_are_compacted_and_latest_version_is_loaded(spark, output):
    rows = [(["", "a"][i % 2], i) for i in range(10)]
    for version, row in enumerate(rows):
        table = VersionedTable(spark, output, partition_by=["part"], compact_after=3)
        assert table.version == version
        table.append(frame(spark, [row], "part string, no long"))
    assert len(table.folders) == 2
    assert_rows(table.read(), rows)


def test_key_lookup_avoids_full_table_scan(spark, output):
    table = KeyedTable(spark, output, ["src"])
    table.merge(
        spark.range(600_000, numPartitions=1).selectExpr("id * 7919 % 600000 AS src")
    )
    matched_df = table.read(
        frame(spark, [(key,) for key in [*range(15), 599_999]], "src long")
    )
    with sql_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert len(matched_df.collect()) == 16
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 60_000
    )
