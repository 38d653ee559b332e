"""Streaming tests: each query gets a second batch of late and duplicate rows, fails before publishing, and restarts."""

import os
from datetime import date
from functools import partial
from itertools import chain
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from linkloom.runtime.session import sql_settings
from linkloom.sinks.tables import KeyedTable
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming import backlinks, graphs, pages, records, repeats
from linkloom.streaming.feeds import FileStreamSource, start_foreach_batch
from tests import brute_force
from tests.crawls import (
    make_archive,
    day,
    make_page_row,
    make_record_row,
    make_wat_body,
)
from tests.helpers import arrow_table, assert_rows, collect_rows, stop_before_publishing

A = "http://a.org/"
B = "http://b.org/"
C = "http://c.org/"


@pytest.fixture
def replay(spark, tmp_path, output):
    """Return a function that runs a stream over two batches, with a failure and restart on the second.

    Each batch holds rows of ``source_table`` or, if that is None, maps file names to their contents.
    """
    input_dir = tmp_path / "feed"
    input_dir.mkdir()

    def write_batch(source_table, batch_id, batch):
        if source_table:
            pq.write_table(
                arrow_table(batch, SCHEMAS[source_table]),
                input_dir / f"{batch_id}.parquet",
            )
            return
        for name, content in batch.items():
            (input_dir / name).write_bytes(content)
            if batch_id:
                os.utime(input_dir / name, (86_400, 86_400))

    def run_with_restart(
        start_query, source_table, first_batch, second_batch, failing_table, **options
    ):
        with sql_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": 2,
                "spark.sql.session.timeZone": "America/Lima",
            },
        ):
            write_batch(source_table, 0, first_batch)
            start_query(
                spark, FileStreamSource(str(input_dir)), output, **options
            ).awaitTermination()
            write_batch(source_table, 1, second_batch)
            with stop_before_publishing(failing_table):
                start_query(
                    spark, FileStreamSource(str(input_dir)), output, **options
                ).awaitTermination()
            start_query(
                spark, FileStreamSource(str(input_dir)), output, **options
            ).awaitTermination()

    return run_with_restart


def test_edge_counts_deduplicate_records(spark, replay, output):
    duplicate = make_record_row(1, make_wat_body(A, [B, B]), day(20))
    late_batch = [
        duplicate,
        make_record_row(2, make_wat_body(A, [B]), day(1)),
        make_record_row(3, make_wat_body(A, [C]), None),
    ]
    replay(
        records.start_host_edge_counts,
        "wat_records",
        [duplicate],
        late_batch,
        "edge_counts",
    )
    expected = [
        ("a.org", "b.org", 3, day(1), day(20)),
        ("a.org", "c.org", 1, None, None),
    ]
    assert_rows(records.edge_count_table(spark, output).read(), expected)


def test_late_records_are_counted_by_utc_event_date(spark, replay, output):
    first_batch = [
        make_record_row(1, make_wat_body(A, [B, C]), day(20, hour=1)),
        make_record_row(2, b"", day(1), content_type=None),
    ]
    late_batch = [
        *first_batch,
        make_record_row(3, b"{", day(1, hour=0)),
        make_record_row(4, make_wat_body(None, [B]), day(1)),
        make_record_row(5, b"{}", None),
    ]
    replay(
        records.start_crawl_counters,
        "wat_records",
        first_batch,
        late_batch,
        "daily_counters",
    )
    expected = [(date(2025, 3, 1), 3, 2, 1, 0, 0), (date(2025, 3, 20), 1, 1, 0, 1, 2)]
    assert_rows(records.daily_counter_table(spark, output).read(), expected)


def test_host_graph_retracts_links_on_recrawl_and_ignores_stale_fetches(
    spark, replay, output
):
    first_batch = [
        make_page_row(1, A, [B, C], day(5)),
        make_page_row(2, A + "x", [B, B], day(5)),
        make_page_row(3, B, [C], day(5)),
    ]
    second_batch = [
        make_page_row(4, A, [B], day(5)),
        make_page_row(5, A + "x", [C], day(1)),
    ]
    second_batch += [make_page_row(6, B, None, day(9)), make_page_row(7, C, [A], None)]
    replay(
        pages.start_current_host_graph, "wat_pages", first_batch, second_batch, "edges"
    )
    assert_rows(
        pages.current_edge_table(spark, output).read(),
        [("a.org", "b.org", 2), ("c.org", "a.org", 1)],
    )


def test_frequent_recrawls_update_edges_without_reading_stored_graph(
    spark, replay, output
):
    first_batch = [make_page_row(2**62 + i, A, [B], day(5)) for i in range(12_000)]
    second_batch = [
        *first_batch,
        make_page_row(2**62 + 12_000, A, [C], day(5)),
        make_page_row(2**62 + 12_001, A, [B], None),
    ]
    with patch.object(
        KeyedTable, "read", side_effect=AssertionError("a batch read the stored graph")
    ):
        replay(
            pages.start_current_host_graph,
            "wat_pages",
            first_batch,
            second_batch,
            "edges",
        )
    assert_rows(pages.current_edge_table(spark, output).read(), [("a.org", "c.org", 1)])


def test_frontier_matches_links_to_fetches_regardless_of_arrival_order(
    spark, replay, output
):
    first_batch = [make_page_row(1, A + "early", ["/late", "/never"], day(5))]
    second_batch = [
        make_page_row(2, A + "late", ["/early", "/never"], None),
        make_page_row(3, A + "unlinked", None, day(2)),
    ]
    replay(
        pages.start_crawl_frontier,
        "wat_pages",
        first_batch,
        second_batch,
        "frontier",
        domains=["a.org"],
    )
    expected = [
        ("a.org/early", None, day(5), False),
        ("a.org/late", day(5), None, False),
        ("a.org/never", day(5), None, True),
    ]
    assert_rows(pages.frontier_table(spark, output).read(), expected)


def test_late_event_moves_backlink_to_earlier_first_seen_date(spark, replay, output):
    first_batch = [("a", "x", day(5)), ("b", "x", day(9)), ("a", "y", day(5))]
    second_batch = [
        ("a", "x", day(2)),
        ("b", "x", day(20)),
        ("c", "x", day(2)),
        ("x", "x", day(1)),
        ("d", "x", None),
    ]
    replay(
        backlinks.start_new_backlinks, "host_links", first_batch, second_batch, "pairs"
    )
    expected = [
        ("x", date(2025, 3, 2), 2, 2),
        ("x", date(2025, 3, 9), 1, 3),
        ("y", date(2025, 3, 5), 1, 1),
    ]
    assert_rows(backlinks.new_backlink_table(spark, output).read(), expected)


def test_late_events_can_move_host_into_window_top_k(spark, replay, output):
    first_batch = [("a", "x", day(5, hour=0))] * 2 + [("a", "y", day(5))]
    replay(
        backlinks.start_backlink_windows,
        "host_links",
        first_batch,
        [("a", "y", day(4))] * 2,
        "leaders",
        days=2,
        k=1,
    )
    expected = [
        (date(2025, 3, 3), 1, "y", 2),
        (date(2025, 3, 4), 1, "y", 3),
        (date(2025, 3, 5), 1, "x", 2),
    ]
    assert_rows(backlinks.window_leader_table(spark, output).read(), expected)


def test_archive_stream_deduplicates_edges_and_reports_corrupt_files(
    spark, replay, output
):
    # The truncated and empty archives are synthetic test data.
    first_batch = {
        "one two.gz": make_archive(make_wat_body(A + "p", ["/q"])),
        "empty.gz": b"",
    }
    second_batch = {
        "cut.gz": make_archive(make_wat_body(A + "p", ["/q", "/r\t"]), b"{}")[:-30]
    }
    second_batch["_hidden.gz"] = make_archive(make_wat_body(A + "p", ["/q", "/s"]))
    replay(
        graphs.start_archive_page_graphs,
        None,
        first_batch,
        second_batch,
        "edges",
        domains=["a.org"],
    )
    expected = [("a.org", "a.org/p", f"a.org/{name}") for name in ("q", "r\t", "s")]
    assert_rows(graphs.page_graph_table(spark, output).read(), expected)
    assert_rows(
        graphs.bad_archive_table(spark, output).read(), [("cut.gz",), ("empty.gz",)]
    )


def test_rank_refresh_uses_edges_from_all_batches(spark, replay, output):
    replay(
        graphs.start_rank_refresh,
        None,
        {"one": b"a b\nb a\n"},
        {"two": b"a b\na c\ndropped\n"},
        "ranks",
    )
    expected = brute_force.fixed_iteration_pagerank(
        [("a", "b"), ("b", "a"), ("a", "c")]
    )
    assert_rows(graphs.ranking_table(spark, output).read(), expected.items())


@pytest.mark.parametrize(
    "drop_repeats", [repeats.new_rows, partial(repeats.first_deliveries, key="line")]
)
def test_removes_duplicates_across_files_and_batches(
    spark, tmp_path, output, drop_repeats
):
    source = FileStreamSource(str(tmp_path / "feed"), files_per_batch=2)
    batches = []
    os.mkdir(source.folder)
    for i in range(6):
        Path(source.folder, str(i)).write_text(
            "everywhere\n" * 1_000 + f"only in {i}\n"
        )
    lines_df = drop_repeats(source.read(spark, "line string", "text"))
    with sql_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        start_foreach_batch(
            lines_df,
            source,
            output,
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
        ).awaitTermination()
    assert [len(rows) for rows in batches] == [3, 2, 2]
    assert_rows(
        chain(*batches), [("everywhere",), *((f"only in {i}",) for i in range(6))]
    )
