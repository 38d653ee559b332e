"""DuckDB reference SQL for :mod:`linkloom.plans.hosts`."""

HOST_EDGES = "SELECT DISTINCT src_host AS src, dst_host AS dst FROM host_links WHERE src_host <> dst_host"

LINK_PROFILES = """
WITH pairs AS (
    SELECT src_host, dst_host, count(*) AS links, min(seen_at) AS first_seen
    FROM host_links WHERE src_host <> dst_host GROUP BY src_host, dst_host),
incoming AS (
    SELECT dst_host AS host, sum(links)::BIGINT AS links, count(*) AS hosts, max(links) AS most,
           min(first_seen) AS first_seen
    FROM pairs GROUP BY dst_host),
outgoing AS (
    SELECT a.src_host AS host, count(*) AS hosts, count(b.links) AS mutual
    FROM pairs a LEFT JOIN pairs b ON a.src_host = b.dst_host AND a.dst_host = b.src_host GROUP BY a.src_host)
SELECT host, coalesce(links, 0) AS in_links, coalesce(incoming.hosts, 0) AS in_hosts,
       coalesce(outgoing.hosts, 0) AS out_hosts,
       coalesce(mutual, 0) AS mutual_hosts, most / links AS top_source_share, first_seen AS first_linked_at
FROM incoming FULL JOIN outgoing USING (host)
"""

COCITED_HOSTS = f"""
WITH edges AS (SELECT *, count(*) OVER (PARTITION BY dst) AS sources FROM ({HOST_EDGES}))
SELECT a.dst AS host, row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INT AS place,
       b.dst AS related_host, count(*) AS shared_sources, count(*) / (max(a.sources + b.sources) - count(*)) AS jaccard
FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY place <= 5
"""

MIRROR_HOSTS = f"""
WITH edges AS (SELECT *, count(*) OVER (PARTITION BY src) AS targets FROM ({HOST_EDGES}) QUALIFY targets >= 5)
SELECT a.src AS host_a, b.src AS host_b, count(*) AS shared_targets,
       count(*) / (max(a.targets + b.targets) - count(*)) AS jaccard
FROM edges a JOIN edges b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src HAVING 9 * count(*) >= 4 * max(a.targets + b.targets)
"""

HOST_TRIANGLES = f"""
WITH edges AS ({HOST_EDGES}),
ties AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
closed AS (
    SELECT a.src, count(*) AS found
    FROM ties a JOIN ties b ON a.src = b.src AND a.dst < b.dst JOIN ties c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src)
SELECT src AS host, k AS neighbor_count, coalesce(found, 0) AS triangles,
       if(k > 1, triangles / (k * (k - 1) / 2), 0) AS clustering
FROM (SELECT src, count(*) AS k FROM ties GROUP BY src) LEFT JOIN closed USING (src)
"""
