"""DuckDB SQL equivalents of :mod:`linkloom.plans.ranks`, using recursive CTEs for iteration."""

from linkloom.plans.hosts_sql import HOST_EDGES
from linkloom.plans.lines_sql import NUMERIC_ARCS
from linkloom.plans.links_sql import (
    DOMAIN_EDGES,
    FETCHED_PAGES,
    PAGE_KEYS,
    RECORD_PAGES,
    cross_site_links,
)
from linkloom.plans.structure_sql import INDEXED_PAGES

PAGE_ARCS = "SELECT src, dst FROM page_arcs"
MONTHLY_HOST_LINKS = """
SELECT src_host AS src, dst_host AS dst, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS month_start
FROM host_links
"""


def fixed_iterations(
    edges: str, iterations: int = 5, graph: str = "0", reset: str = "0.15::DOUBLE"
) -> str:
    """Build SQL for PageRank ``(i, g, id, rank)`` per iteration ``i``; ``graph`` splits ``edges`` into graphs ``g``."""
    return f"""
    WITH RECURSIVE e AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY g, src) AS degree
        FROM (SELECT DISTINCT {graph} AS g, src, dst FROM ({edges}))),
    r(i, g, id, rank) AS (
        SELECT DISTINCT 0, g, src, 1::DOUBLE FROM e
        UNION ALL
        SELECT i + 1, e.g, dst, {reset} + (1 - {reset}) * sum(rank / degree)
        FROM r JOIN e ON r.g = e.g AND id = src WHERE i < {iterations} GROUP BY i, e.g, dst)
    SELECT * FROM r
    """


def fixed_ranks(
    edges: str, iterations: int = 5, graph: str = "0", reset: str = "0.15::DOUBLE"
) -> str:
    """Build SQL for PageRank ``(g, id, rank)`` after a fixed number of iterations."""
    return f"SELECT g, id, rank FROM ({fixed_iterations(edges, iterations, graph, reset)}) WHERE i = {iterations}"


def converged_ranks(
    arcs: str, graph: str = "0", is_seed: str = "true", tolerance: float = 0.0001
) -> str:
    """Build SQL for PageRank ``(g, id, rank)`` run to ``tolerance``, seeded at the ``(g, id)`` matching ``is_seed``."""
    return f"""
    WITH RECURSIVE e AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY g, src) AS degree FROM (SELECT {graph} AS g, src, dst FROM ({arcs}))),
    d(g, id, delta) AS (
        SELECT g, id, 0.15::DOUBLE FROM (SELECT g, src AS id FROM e UNION SELECT g, dst FROM e) WHERE {is_seed}
        UNION ALL
        SELECT e.g, dst, sum(0.85::DOUBLE * delta / degree)
        FROM d JOIN e ON d.g = e.g AND id = src WHERE delta > {tolerance} GROUP BY e.g, dst)
    SELECT g, id, sum(delta) AS rank FROM d GROUP BY g, id
    """


def place(key: str, partition_by: str = "g", order_by: str = "rank") -> str:
    """Build a ``row_number`` window expression sorted by ``order_by`` descending, with ``key`` as the tiebreaker."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({order_by} + 1e-11, 6) DESC, {key})"


FIXED_RANKS = f"SELECT id, rank FROM ({fixed_ranks(PAGE_ARCS)})"

CONVERGED_RANKS = f"""
SELECT id, rank, rank * count(*) OVER () / sum(rank) OVER () AS normalized_rank FROM ({converged_ranks(PAGE_ARCS)})
"""

TOP_RANKED_PAGES = f"""
SELECT {place("page_id")}::INT AS place, page_id, page_name, rank
FROM ({converged_ranks(PAGE_ARCS)}) JOIN page_index ON page_id = id QUALIFY place <= 100
"""

TOP_PAGES_PER_HOST = f"""
SELECT host, {place("page_id", "host")}::INT AS place, page_id, page_name, rank
FROM ({FIXED_RANKS}) JOIN ({INDEXED_PAGES}) ON page_id = id QUALIFY place <= 3
"""

HOST_RANK_ROLLUP = f"""
WITH ranks AS ({FIXED_RANKS})
SELECT host, count(*) AS page_count, count(rank) AS ranked_pages, coalesce(sum(rank), 0) AS total_rank,
       max(rank) AS max_rank, coalesce(sum(rank) / (SELECT sum(rank) FROM ranks), 0) AS rank_share
FROM ({INDEXED_PAGES}) LEFT JOIN ranks ON page_id = id GROUP BY host
"""

HOST_RANK_BALANCE = f"""
WITH flows AS MATERIALIZED (
    SELECT a.host AS giver, b.host AS taker, dst, rank / count(*) OVER (PARTITION BY id) AS amount
    FROM ({converged_ranks(PAGE_ARCS)}) LEFT JOIN page_arcs ON src = id
    LEFT JOIN ({INDEXED_PAGES}) a ON a.page_id = id LEFT JOIN ({INDEXED_PAGES}) b ON b.page_id = dst)
SELECT giver AS host, sum(if(giver = taker, amount, 0)) AS kept,
       sum(if(giver = taker OR dst IS NULL, 0, amount)) AS exported, sum(if(dst IS NULL, amount, 0)) AS lost,
       coalesce(max(received), 0) AS imported
FROM flows
LEFT JOIN (SELECT taker AS receiver, sum(if(giver = taker, 0, amount)) AS received FROM flows GROUP BY taker)
    ON receiver = giver
WHERE giver IS NOT NULL GROUP BY giver
"""

SPLIT_RANKS = rf"""
WITH names AS (
    SELECT *, translate(split_part(page_name, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              || regexp_extract(page_name, '(?s)/.*') AS name
    FROM page_index)
SELECT regexp_replace(regexp_replace(name, '^www\.|/index\.(html?|php)$', '', 'g'), '^([^/]*):(80|443)(/|$)', '\1\3')
           AS canonical_name,
       count(DISTINCT page_name) AS variants, min(page_id) AS first_page_id,
       sum(rank) AS total_rank, max(rank) AS max_rank
FROM names JOIN ({FIXED_RANKS}) ON page_id = id GROUP BY canonical_name HAVING variants > 1
"""

RANK_CONTRIBUTORS = f"""
WITH sent AS (
    SELECT src, dst, rank / count(*) OVER (PARTITION BY src) AS contribution
    FROM (SELECT DISTINCT src, dst FROM page_arcs) JOIN ({fixed_ranks(PAGE_ARCS, 4)}) ON id = src)
SELECT dst, {place("src", "dst", "contribution")}::INT AS place, src, contribution,
       contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM sent QUALIFY place <= 3
"""

ITERATION_TRACE = f"""
WITH states AS MATERIALIZED ({fixed_iterations(PAGE_ARCS, 10)}),
steps AS (SELECT * FROM states FULL JOIN (SELECT i + 1 AS i, id, rank AS earlier FROM states) USING (i, id))
SELECT n::INT AS round_no, count(rank) AS ranked, count(earlier) FILTER (rank IS NULL) AS dropped,
       coalesce(sum(rank), 0) AS total_rank, max(abs(rank - earlier)) AS max_change
FROM range(11) numbers(n) LEFT JOIN steps ON i = n GROUP BY n
"""

METHOD_COMPARISON = f"""
SELECT id, f.rank AS fixed_rank, c.rank AS converged_rank, f.place AS fixed_place, c.place AS converged_place,
       f.place - c.place AS place_shift
FROM (SELECT *, {place("id")} AS place FROM ({converged_ranks(PAGE_ARCS)})) c
LEFT JOIN (SELECT *, {place("id")} AS place FROM ({fixed_ranks(PAGE_ARCS)})) f USING (id)
"""

_ARCS_PER_RESET = (
    f"SELECT *, unnest([5, 15, 30, 50]) AS reset_percent FROM ({NUMERIC_ARCS})"
)
DAMPING_SWEEP = f"""
SELECT g AS reset_percent, id, rank FROM ({fixed_ranks(_ARCS_PER_RESET, graph="reset_percent", reset="e.g / 100")})
"""

RANK_PROBABILITIES = f"""
SELECT id, rank / sum(rank) OVER () AS probability
FROM ({converged_ranks(f"SELECT DISTINCT * FROM ({NUMERIC_ARCS})", tolerance=1e-13)})
"""

DOMAIN_RANKS = f"SELECT g AS domain, id AS page, rank FROM ({converged_ranks(DOMAIN_EDGES, 'domain')})"

CRAWL_FRONTIER = f"""
SELECT domain, page, rank, linking_pages, {place("page", "domain")} AS place
FROM ({DOMAIN_RANKS})
JOIN (SELECT domain, dst AS page, count(*) AS linking_pages FROM ({DOMAIN_EDGES}) GROUP BY domain, dst)
    USING (domain, page)
ANTI JOIN ({PAGE_KEYS}) ON page_key = page
"""

_ARCS_PER_DOMAIN = "SELECT *, unnest((SELECT list(DISTINCT domain_name) FROM crawl_domains)) AS domain FROM page_arcs"
_IN_DOMAIN = (
    "EXISTS (SELECT 1 FROM page_index WHERE page_id = id AND contains(page_name, g))"
)
PERSONALIZED_RANKS = f"SELECT g AS domain, id, rank FROM ({converged_ranks(_ARCS_PER_DOMAIN, 'domain', _IN_DOMAIN)})"

HOST_RANK_HISTORY = f"""
WITH placed AS MATERIALIZED (
    SELECT g AS month_start, id AS host, rank, {place("id")} AS place
    FROM ({converged_ranks(f"SELECT DISTINCT * FROM ({MONTHLY_HOST_LINKS}) WHERE month_start IS NOT NULL", "month_start")}))
SELECT a.*, b.place - a.place AS places_gained
FROM placed a LEFT JOIN placed b ON a.host = b.host AND a.month_start = b.month_start + INTERVAL 1 MONTH
"""

TRUST_RANKS = f"""
SELECT id AS host, a.rank, coalesce(t.rank, 0) AS trust, coalesce(t.rank, 0) / a.rank AS trust_share
FROM ({converged_ranks(HOST_EDGES)}) a
LEFT JOIN ({converged_ranks(HOST_EDGES, is_seed="id IN (SELECT host FROM host_labels WHERE NOT is_spam)")}) t USING (id)
"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE edges AS MATERIALIZED ({HOST_EDGES}),
ways AS MATERIALIZED (SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
scores(half, host, score) AS (
    SELECT DISTINCT 0, src, 1::DOUBLE FROM ways
    UNION ALL
    SELECT half + 1, dst, sum(score) / max(sum(score)) OVER ()
    FROM scores JOIN ways ON src = host AND parity = half % 2 WHERE half < 20 GROUP BY half, dst)
SELECT host, sum(if(half = 20, score, 0)) AS hub, sum(if(half = 19, score, 0)) AS authority FROM scores GROUP BY host
"""

CRAWL_HOST_RANKS = f"""
SELECT id AS host, rank, {place("id")} AS place
FROM ({converged_ranks(f"SELECT DISTINCT src, dst FROM ({cross_site_links(RECORD_PAGES)})")})
"""

WEIGHTED_HOST_RANKS = (
    f"SELECT id AS host, rank FROM ({converged_ranks(MONTHLY_HOST_LINKS)})"
)

_EDGES_PER_CRAWL = f"SELECT crawl, src, dst FROM ({cross_site_links(FETCHED_PAGES)}) JOIN wat_pages USING (record_id)"
RANK_TABLE_CHANGES = f"""
WITH ranks AS MATERIALIZED (SELECT g AS crawl, id AS host, rank FROM ({fixed_ranks(_EDGES_PER_CRAWL, graph="crawl")})),
crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous FROM (SELECT DISTINCT crawl FROM wat_pages)),
earlier AS (SELECT crawls.crawl, host, rank FROM ranks JOIN crawls ON ranks.crawl = previous)
SELECT crawl, host,
       CASE WHEN earlier.rank IS NULL THEN 'insert' WHEN ranks.rank IS NULL THEN 'delete' ELSE 'update' END AS action,
       earlier.rank AS old_rank, ranks.rank AS new_rank
FROM earlier FULL JOIN ranks USING (crawl, host)
"""

_OLD_AND_NEW_EDGES = f"""
SELECT DISTINCT src, dst,
       unnest(if(month_start = (SELECT max(month_start) FROM ({MONTHLY_HOST_LINKS})), ['new'], ['old', 'new'])) AS age
FROM ({MONTHLY_HOST_LINKS})
"""
OLD_AND_NEW_RANKS = f"""
SELECT id AS host, max(rank) FILTER (g = 'old') AS old_rank, max(rank) FILTER (g = 'new') AS new_rank
FROM ({converged_ranks(_OLD_AND_NEW_EDGES, "age", tolerance=1e-13)}) GROUP BY id
"""

REGISTERED_DOMAIN_RANKS = rf"""
WITH cleaned AS (
    SELECT DISTINCT name, regexp_replace(translate(regexp_replace(name, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ':[0-9]+$', '') AS host
    FROM (SELECT unnest([src_host, dst_host]) AS name FROM host_links)),
hosts AS (
    SELECT *, regexp_extract(host, '(?:^|\.)([^.]+\.(?:co\.uk|co\.jp|com\.au|[^.]+))$', 1) AS domain FROM cleaned
    WHERE regexp_full_match(host, '[^. \t-\r:@]+(\.[^. \t-\r:@]+)+') AND NOT regexp_matches(host, '\.(html?|php)$')),
pairs AS MATERIALIZED (
    SELECT a.host AS one, b.host AS other, a.domain AS src, b.domain AS dst
    FROM host_links JOIN hosts a ON a.name = src_host JOIN hosts b ON b.name = dst_host),
counts AS (
    SELECT id, count(*) AS host_count FROM (SELECT src AS id, one FROM pairs UNION SELECT dst, other FROM pairs)
    GROUP BY id)
SELECT id AS domain, host_count, rank, {place("id")} AS place
FROM ({converged_ranks("SELECT DISTINCT src, dst FROM pairs WHERE src <> dst")}) JOIN counts USING (id)
"""
