"""Tests that the built-in queries match their reference SQL on the sample tables."""

import pyarrow.parquet as pq
import pytest

from linkloom.plans import (
    hosts,
    hosts_sql,
    lines,
    lines_sql,
    links,
    links_sql,
    ranks,
    ranks_sql,
    structure,
    structure_sql,
)
from linkloom.sources.tables import SCHEMAS
from tests.helpers import arrow_table, assert_matches_sql, connect

EXACT_QUERIES = {
    lines.read_edge_lines: lines_sql.PARSED_EDGE_LINES,
    lines.read_arc_lines: lines_sql.PARSED_ARC_LINES,
    lines.read_index_lines: lines_sql.PARSED_INDEX_LINES,
    lines.adjacency_lists: lines_sql.ADJACENCY_LISTS,
    lines.adjacency_chunks: lines_sql.ADJACENCY_CHUNKS,
    lines.index_coverage_audit: lines_sql.INDEX_PROBLEMS,
    links.parse_wat_records: links_sql.PARSED_RECORDS,
    links.wat_link_rows: links_sql.LINK_ROWS,
    links.crawl_counters: links_sql.CRAWL_COUNTERS,
    links.page_keys: links_sql.PAGE_KEYS,
    links.resolve_links: links_sql.RESOLVED_LINKS,
    links.page_link_outcomes: links_sql.LINK_OUTCOMES,
    links.page_graph_skip_bad_links: links_sql.LENIENT_EDGE_COUNTS,
    links.domain_page_graphs: links_sql.DOMAIN_EDGES,
    links.sitewide_links: links_sql.SITEWIDE_LINKS,
    links.page_change_rates: links_sql.CHANGE_RATES,
    links.host_edge_counts: links_sql.HOST_EDGE_COUNTS,
    links.anchor_texts_by_host: links_sql.ANCHOR_TEXTS,
    links.link_churn_between_crawls: links_sql.LINK_CHURN,
    links.broken_links: links_sql.BROKEN_LINKS,
    links.upsert_recrawled_links: links_sql.CURRENT_LINKS,
    links.backlink_history: links_sql.LINK_PERIODS,
    links.domain_list_coverage: links_sql.DOMAIN_COVERAGE,
    structure.vertex_degrees: structure_sql.VERTEX_DEGREES,
    structure.graph_summary: structure_sql.GRAPH_SUMMARY,
    structure.degree_distribution: structure_sql.DEGREE_DISTRIBUTION,
    structure.collapse_to_host_graph: structure_sql.COLLAPSED_HOST_GRAPH,
    structure.orphan_pages: structure_sql.ORPHAN_PAGES,
    structure.click_depth: structure_sql.CLICK_DEPTHS,
    structure.sample_indexed_graph: structure_sql.SAMPLED_ARCS,
    hosts.host_link_profile: hosts_sql.LINK_PROFILES,
    hosts.cocited_hosts: hosts_sql.COCITED_HOSTS,
    hosts.mirror_hosts: hosts_sql.MIRROR_HOSTS,
    hosts.host_triangles: hosts_sql.HOST_TRIANGLES,
    ranks.pagerank_fixed: ranks_sql.FIXED_RANKS,
    ranks.pagerank_converged: ranks_sql.CONVERGED_RANKS,
    ranks.top_ranked_pages: ranks_sql.TOP_RANKED_PAGES,
    ranks.top_pages_per_host: ranks_sql.TOP_PAGES_PER_HOST,
    ranks.host_rank_rollup: ranks_sql.HOST_RANK_ROLLUP,
    ranks.host_rank_balance: ranks_sql.HOST_RANK_BALANCE,
    ranks.split_rank_pages: ranks_sql.SPLIT_RANKS,
    ranks.rank_contributors: ranks_sql.RANK_CONTRIBUTORS,
    ranks.rank_iteration_trace: ranks_sql.ITERATION_TRACE,
    ranks.rank_method_comparison: ranks_sql.METHOD_COMPARISON,
    ranks.damping_sweep: ranks_sql.DAMPING_SWEEP,
    ranks.domain_ranks_converged: ranks_sql.DOMAIN_RANKS,
    ranks.crawl_frontier: ranks_sql.CRAWL_FRONTIER,
    ranks.domain_personalized_rank: ranks_sql.PERSONALIZED_RANKS,
    ranks.host_rank_history: ranks_sql.HOST_RANK_HISTORY,
    ranks.host_trust_rank: ranks_sql.TRUST_RANKS,
    ranks.hubs_and_authorities: ranks_sql.HUBS_AND_AUTHORITIES,
    ranks.rank_crawl_hosts: ranks_sql.CRAWL_HOST_RANKS,
    ranks.rank_registered_domains: ranks_sql.REGISTERED_DOMAIN_RANKS,
    ranks.rank_with_resume: ranks_sql.WEIGHTED_HOST_RANKS,
    ranks.refresh_rank_table: ranks_sql.RANK_TABLE_CHANGES,
}

ITERATIVE_QUERIES = {
    ranks.pagerank_probability: ranks_sql.RANK_PROBABILITIES,
    ranks.pagerank_warm_start: ranks_sql.OLD_AND_NEW_RANKS,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    assert assert_matches_sql(query(spark, data_dir), duck, EXACT_QUERIES[query]) > 0


@pytest.mark.parametrize("query", ITERATIVE_QUERIES)
def test_iterative_query_matches_reference_sql_within_tolerance(
    spark, data_dir, duck, query
):
    assert (
        assert_matches_sql(
            query(spark, data_dir), duck, ITERATIVE_QUERIES[query], tolerance=1e-7
        )
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        ranks.rank_method_comparison,
        ranks.refresh_rank_table,
        structure.graph_summary,
        hosts.cocited_hosts,
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert_matches_sql(
        query(spark, str(tmp_path)), connect(str(tmp_path)), EXACT_QUERIES[query]
    )


def test_discounting_spam_links_demotes_spam_hosts(spark, data_dir, duck):
    ranked_hosts = ranks.rank_without_spam(spark, data_dir)
    converged_sql = ranks_sql.converged_ranks(hosts_sql.HOST_EDGES)
    baseline_sql = f"SELECT id AS host, rank, {ranks_sql.place('id')} AS place FROM ({converged_sql})"
    assert_matches_sql(ranked_hosts.select("host", "rank", "place"), duck, baseline_sql)
    assert ranked_hosts.where(
        "clean_rank > rank + 1e-9 or places_lost != clean_place - place"
    ).isEmpty()
    spam = ranked_hosts.toPandas().merge(
        duck.sql("SELECT host FROM host_labels WHERE is_spam AND fold = 'test'").df()
    )
    assert spam.places_lost.mean() > 0
