"""DuckDB SQL equivalents of :mod:`linkloom.plans.structure`."""

INDEXED_PAGES = (
    "SELECT page_id, page_name, split_part(page_name, '/', 1) AS host FROM page_index"
)

ARCS_WITH_HOSTS = f"""
SELECT src, dst, a.host AS src_host, b.host AS dst_host
FROM page_arcs JOIN ({INDEXED_PAGES}) a ON a.page_id = src JOIN ({INDEXED_PAGES}) b ON b.page_id = dst
"""

VERTEX_DEGREES = """
SELECT id, coalesce(o.arcs, 0) AS out_arcs, coalesce(i.arcs, 0) AS in_arcs,
       coalesce(o.degree, 0) AS out_degree, coalesce(i.degree, 0) AS in_degree
FROM (SELECT src AS id, count(*) AS arcs, count(DISTINCT dst) AS degree FROM page_arcs GROUP BY src) o
FULL JOIN (SELECT dst AS id, count(*) AS arcs, count(DISTINCT src) AS degree FROM page_arcs GROUP BY dst) i USING (id)
"""

GRAPH_SUMMARY = f"""
SELECT (SELECT count(*) FROM page_arcs) AS arc_count,
       (SELECT count(DISTINCT (src, dst)) FROM page_arcs) AS distinct_arcs,
       (SELECT count(DISTINCT src) FROM page_arcs WHERE src = dst) AS self_loops,
       count(*) AS vertices, count(*) FILTER (out_arcs = 0) AS dead_ends, count(*) FILTER (in_arcs = 0) AS unlinked,
       coalesce(max(out_degree), 0) AS max_out_degree, coalesce(max(in_degree), 0) AS max_in_degree
FROM ({VERTEX_DEGREES})
"""

DEGREE_DISTRIBUTION = f"""
WITH degrees AS ({VERTEX_DEGREES}),
directed AS (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
SELECT direction, degree, count(*) AS vertices, max(share) AS tail_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY direction ORDER BY degree DESC) AS share FROM directed)
GROUP BY direction, degree
"""

COLLAPSED_HOST_GRAPH = f"""
SELECT src_host, dst_host, count(*) AS arc_count,
       count(DISTINCT src) AS linking_pages, count(DISTINCT dst) AS linked_pages
FROM ({ARCS_WITH_HOSTS}) WHERE NOT contains(src_host, dst_host) AND NOT contains(dst_host, src_host)
GROUP BY src_host, dst_host
"""

ORPHAN_PAGES = f"""
SELECT *, (SELECT count(DISTINCT src) FROM page_arcs WHERE dst = page_id AND src <> dst) AS outside_sources
FROM ({INDEXED_PAGES})
WHERE contains(page_name, '/')
  AND page_id NOT IN (SELECT dst FROM ({ARCS_WITH_HOSTS}) WHERE src_host = dst_host AND src <> dst)
"""

CLICK_DEPTHS = f"""
WITH RECURSIVE inside AS MATERIALIZED (SELECT DISTINCT src, dst FROM ({ARCS_WITH_HOSTS}) WHERE src_host = dst_host),
reached(page_id, depth) USING KEY (page_id) AS (
    SELECT page_id, 0 FROM page_index WHERE NOT contains(page_name, '/')
    UNION ALL
    SELECT DISTINCT dst, depth + 1 FROM reached JOIN inside ON src = page_id
    WHERE dst NOT IN (SELECT page_id FROM recurring.reached))
SELECT page_id, host, depth FROM ({INDEXED_PAGES}) LEFT JOIN reached USING (page_id)
"""

SAMPLED_ARCS = f"""
SELECT src, dst, count(*) AS arc_count FROM ({ARCS_WITH_HOSTS})
WHERE md5(src_host) < '4' AND md5(dst_host) < '4' GROUP BY src, dst
"""
