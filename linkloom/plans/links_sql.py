"""DuckDB reference SQL for :mod:`linkloom.plans.links`."""

from linkloom.plans.lines_sql import PARSED_INDEX_LINES

_LINKS_PATH = (
    '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"."HTML-Metadata".Links'
)
_URL_PATH = '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"'

# DuckDB replaces invalid UTF-8 with a question mark, so JSON-escape literal question marks before decoding.
_BODY = r"replace(decode(replace(payload::VARCHAR, '?', '\x5Cu003f')::BLOB, 'replace'), '?', chr(65533))"

RECORD_PAGES = f"""
WITH bodies AS (
    SELECT DISTINCT record_id, file_name, fetched_at, {_BODY} AS body
    FROM wat_records WHERE content_type = 'application/json'),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc FROM bodies),
fields AS (
    SELECT *, doc ->> '{_URL_PATH}' AS page_url,
           CASE WHEN json_type(doc, '{_LINKS_PATH}') = 'ARRAY'
                THEN [{{'path': e ->> '$.path', 'url': e ->> '$.url'}} FOR e IN json_extract(doc, '{_LINKS_PATH}[*]')]
           END AS links
    FROM objects)
SELECT record_id, file_name, fetched_at, page_url, links,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN page_url IS NULL THEN 'no_url'
            WHEN links IS NULL THEN 'no_links' ELSE 'ok' END AS status
FROM fields
"""

FETCHED_PAGES = "SELECT * FROM wat_pages"


def link_entries(pages_sql: str) -> str:
    """Build SQL that explodes the link arrays of ``pages_sql`` into one row per link."""
    return f"""
    SELECT record_id, page_url, (generate_subscripts(links, 1) - 1)::INT AS pos, unnest(links) AS link FROM ({pages_sql})
    """


def keyed_pages(pages_sql: str) -> str:
    """Build SQL that derives the domain, page key and status for each row of ``pages_sql``."""
    return f"""
    SELECT record_id, domain, nullif(regexp_replace(cut, '/$', ''), '') AS page_key,
           CASE WHEN domain IS NULL THEN 'unmatched' WHEN cut = '' THEN 'error'
                WHEN cut = '/' THEN 'empty' ELSE 'ok' END AS status
    FROM (SELECT record_id, regexp_extract(regexp_replace(page_url, '^https?://', ''), '^[^?#%]*') AS cut,
                 (SELECT arg_min(domain_name, domain_no) FROM crawl_domains
                  WHERE contains(page_url, domain_name)) AS domain
          FROM ({pages_sql}))
    """


def resolved_entries(pages_sql: str) -> str:
    """Build SQL for the source page key, kind and target of each link in ``pages_sql``, treating all as anchors."""
    return rf"""
    WITH entries AS (
        SELECT record_id, pos, link.path AS path, link.url AS href, page_key AS src, domain, status,
               string_split(page_key, '/') AS parts, length(regexp_extract(link.url, '^(\.\./)*')) // 3 AS ups
        FROM ({link_entries(pages_sql)}) JOIN ({keyed_pages(pages_sql)}) USING (record_id)),
    kinds AS (
        SELECT *, CASE WHEN regexp_matches(href, '^(https?:)?//') THEN 'absolute'
                       WHEN regexp_matches(href, '^(#|mailto|javascript)') THEN 'ignored'
                       WHEN starts_with(href, '/') THEN if(len(parts) > 1, 'root', 'error')
                       WHEN regexp_matches(href, '^[^/]*\.(html?|php)$') THEN 'sibling'
                       WHEN ups > 0 AND regexp_matches(src, '\.(html?|php)$')
                           THEN if(len(parts) > ups + 1, 'parent', 'error')
                       ELSE 'other' END AS kind
        FROM entries)
    SELECT *, CASE kind WHEN 'absolute' THEN regexp_replace(href, '^(https?:)?//', '')
                        WHEN 'root' THEN parts[1] || href
                        WHEN 'sibling' THEN regexp_extract(src, '(?s)^.*/') || href
                        WHEN 'parent' THEN array_to_string(parts[1:len(parts) - ups - 1], '/') || '/'
                                           || href[3 * ups + 1:]
                        WHEN 'other' THEN href END AS target
    FROM kinds
    """


def link_outcomes(pages_sql: str) -> str:
    """Build SQL for each link's outcome on in-domain rows of ``pages_sql``; ``own`` ignores earlier failures."""
    return f"""
    WITH cut AS (
        SELECT *, regexp_extract(target, '^[^?#%]*') AS cut_target, regexp_replace(cut_target, '/$', '') AS own_dst
        FROM ({resolved_entries(pages_sql)}) WHERE status = 'ok'),
    judged AS (
        SELECT *, CASE WHEN path IS NULL OR href IS NULL THEN 'abort'
                       WHEN path <> 'A@/href' OR href = '' THEN 'skip'
                       WHEN kind = 'error' THEN 'error'
                       WHEN target IS NULL OR NOT contains(target, domain) THEN 'skip'
                       WHEN cut_target = '' THEN 'error'
                       WHEN own_dst IN ('', src) THEN 'skip' ELSE 'keep' END AS own
        FROM cut),
    ended AS (
        SELECT *, min(pos) FILTER (own IN ('abort', 'error')) OVER (PARTITION BY record_id) AS failed_at FROM judged)
    SELECT record_id, pos, src, if(pos > failed_at, 'lost', own) AS outcome, if(outcome = 'keep', own_dst, NULL) AS dst,
           own, own_dst
    FROM ended
    """


def cross_site_links(pages_sql: str) -> str:
    """Build SQL that selects the cross-site links in ``pages_sql``."""
    return f"""
    WITH hosts AS (
        SELECT *, regexp_extract(regexp_replace(page_url, '^https?://', ''), '^[^?#/]*') AS src,
               regexp_extract(regexp_replace(link.url, '^https?://', ''), '^[^?#/]*') AS dst,
               min(pos) FILTER (link.path IS NULL OR link.url IS NULL) OVER (PARTITION BY record_id) AS failed_at
        FROM ({link_entries(pages_sql)}))
    SELECT record_id, src, dst, link FROM hosts
    WHERE length(page_url) >= 8 AND (failed_at IS NULL OR pos < failed_at) AND link.path = 'A@/href'
      AND NOT regexp_matches(link.url, '^([/.#]|javascript)') AND NOT contains(src, dst) AND NOT contains(dst, src)
    """


def latest_rows(fetches_sql: str, key: str) -> str:
    """Build SQL that selects the latest fetch for each non-null ``key`` in ``fetches_sql``."""
    return f"""
    SELECT * FROM ({fetches_sql}) WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC NULLS LAST, record_id DESC) = 1
    """


PARSED_RECORDS = f"SELECT record_id, status, page_url, len(links)::INT AS link_count FROM ({RECORD_PAGES})"

LINK_ROWS = f"""
SELECT record_id, pos, page_url, link.path AS path, link.url AS href,
       coalesce(link.path = 'A@/href' AND link.url <> '', false) AS is_anchor
FROM ({link_entries(RECORD_PAGES)}) WHERE page_url IS NOT NULL
"""

CRAWL_COUNTERS = f"""
WITH parsed AS MATERIALIZED ({RECORD_PAGES}),
raised AS (
    SELECT record_id FROM ({keyed_pages("FROM parsed")}) WHERE status = 'error'
    UNION SELECT record_id FROM ({link_outcomes("FROM parsed")}) WHERE outcome = 'error')
SELECT file_name, count(status) AS records_in,
       count(*) FILTER (status = 'malformed' OR record_id IN (FROM raised)) AS page_exceptions,
       count(*) FILTER (status = 'malformed' OR length(page_url) < 8 AND page_url <> 'http://') AS host_exceptions
FROM (SELECT DISTINCT file_name FROM wat_records) LEFT JOIN parsed USING (file_name) GROUP BY file_name
"""

PAGE_KEYS = keyed_pages(FETCHED_PAGES)
KEYED_FETCHES = f"SELECT * FROM wat_pages JOIN ({PAGE_KEYS}) USING (record_id)"

RESOLVED_LINKS = f"""
SELECT record_id, pos, kind, target FROM ({resolved_entries(FETCHED_PAGES)})
WHERE src IS NOT NULL AND path = 'A@/href' AND href <> ''
"""

LINK_OUTCOMES = (
    f"SELECT record_id, pos, src, outcome, dst FROM ({link_outcomes(FETCHED_PAGES)})"
)
KEPT_LINKS = f"SELECT record_id, src, dst FROM ({LINK_OUTCOMES}) WHERE outcome = 'keep'"

DOMAIN_EDGES = f"""
SELECT DISTINCT domain_name AS domain, src, dst FROM ({KEPT_LINKS}) JOIN crawl_domains ON contains(src, domain_name)
"""

LENIENT_EDGE_COUNTS = f"""
SELECT domain, src, own_dst AS dst, count(*) AS link_count, count(*) FILTER (outcome = 'keep') AS strict_count
FROM ({link_outcomes(FETCHED_PAGES)})
JOIN (SELECT DISTINCT domain_name AS domain FROM crawl_domains) ON contains(src, domain)
WHERE own = 'keep' GROUP BY domain, src, own_dst
"""

HOST_EDGE_COUNTS = f"""
SELECT src, dst, count(*) AS link_count, count(DISTINCT record_id) AS record_count
FROM ({cross_site_links(FETCHED_PAGES)}) GROUP BY src, dst
"""

SITEWIDE_LINKS = f"""
WITH keyed AS (SELECT * FROM wat_pages JOIN ({PAGE_KEYS}) USING (record_id) WHERE page_key IS NOT NULL),
sizes AS (
    SELECT regexp_extract(regexp_replace(page_url, '^https?://', ''), '^[^?#/]*') AS src,
           count(DISTINCT page_key) AS host_pages
    FROM keyed WHERE links IS NOT NULL AND length(page_url) >= 8 GROUP BY src)
SELECT src, dst, count(DISTINCT page_key) AS linking_pages, host_pages, linking_pages / host_pages AS page_share
FROM ({cross_site_links(FETCHED_PAGES)}) JOIN keyed USING (record_id) JOIN sizes USING (src)
GROUP BY src, dst, host_pages HAVING page_share >= 0.5
"""

LINK_PERIODS = f"""
WITH fetches AS (
    SELECT record_id, page_key AS page, fetched_at FROM wat_pages JOIN ({PAGE_KEYS}) USING (record_id)
    WHERE http_status = 200 AND fetched_at IS NOT NULL AND page IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY page, fetched_at)),
visits AS (
    SELECT *, row_number() OVER own AS visit, lead(fetched_at) OVER own AS next_at
    FROM fetches WINDOW own AS (PARTITION BY page ORDER BY fetched_at)),
runs AS (
    SELECT *, visit - row_number() OVER (PARTITION BY page, dst ORDER BY visit) AS run
    FROM visits JOIN (SELECT DISTINCT record_id, dst FROM ({cross_site_links(FETCHED_PAGES)})) USING (record_id))
SELECT page, dst AS dst_host, min(fetched_at) AS valid_from, arg_max_null(next_at, visit) AS valid_to,
       count(*) AS fetch_count
FROM runs GROUP BY page, dst, run
"""

ANCHOR_TEXTS = rf"""
WITH texts AS (
    SELECT src, dst AS host, translate(trim(regexp_replace(link.text, '[ \t-\r]+', ' ', 'g'), ' '),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS anchor_text
    FROM ({cross_site_links(FETCHED_PAGES)}))
SELECT host, row_number() OVER (PARTITION BY host ORDER BY count(DISTINCT src) DESC, anchor_text)::INT AS place,
       anchor_text, count(DISTINCT src) AS source_hosts, count(*) AS link_count
FROM texts WHERE anchor_text <> '' GROUP BY host, anchor_text QUALIFY place <= 5
"""

LINK_CHURN = f"""
WITH crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS previous FROM (SELECT DISTINCT crawl FROM wat_pages)),
lists AS (
    SELECT crawl, page_key AS page, list_distinct(list(dst)) AS targets
    FROM ({KEYED_FETCHES}) LEFT JOIN ({KEPT_LINKS}) USING (record_id) WHERE status = 'ok' GROUP BY crawl, page_key),
compared AS (
    SELECT a.crawl, a.page, len(a.targets) AS now, len(b.targets) AS earlier,
           len(list_intersect(a.targets, b.targets)) AS kept
    FROM lists a JOIN crawls USING (crawl) JOIN lists b ON b.crawl = previous AND b.page = a.page)
SELECT crawl, page, now - kept AS added, earlier - kept AS removed, kept FROM compared
"""

CHANGE_RATES = f"""
WITH fetches AS (
    SELECT page_key AS page, fetched_at, record_id,
           list_sort(list_distinct([e.url FOR e IN links IF e.path = 'A@/href' AND e.url <> ''])) AS anchors
    FROM ({KEYED_FETCHES}) WHERE page_key IS NOT NULL AND fetched_at IS NOT NULL AND links IS NOT NULL),
compared AS (
    SELECT *, anchors <> lag(anchors) OVER (PARTITION BY page ORDER BY fetched_at, record_id) AS changed FROM fetches)
SELECT page, count(*) - 1 AS revisits, count(*) FILTER (changed) AS changes,
       revisits * ln((revisits + 0.5) / (revisits - changes + 0.5))
           / nullif((max(epoch_us(fetched_at)) - min(epoch_us(fetched_at))) / 86400e6, 0) AS changes_per_day
FROM compared GROUP BY page HAVING revisits > 0
"""

BROKEN_LINKS = f"""
WITH current AS ({latest_rows(KEYED_FETCHES, "page_key")})
SELECT DISTINCT src, dst, http_status, fetched_at AS checked_at
FROM ({KEPT_LINKS}) kept JOIN current ON page_key = dst
WHERE http_status >= 400 AND kept.record_id IN (SELECT record_id FROM current)
"""

CURRENT_LINKS = f"""
SELECT DISTINCT src, dst, record_id, fetched_at
FROM ({latest_rows(f"{KEYED_FETCHES} WHERE status = 'ok'", "page_key")}) JOIN ({KEPT_LINKS}) USING (record_id)
"""

DOMAIN_COVERAGE = f"""
WITH crawl_domains AS MATERIALIZED (
    SELECT name AS domain_name, min(line_id) AS domain_no FROM ({PARSED_INDEX_LINES}) WHERE name <> '' GROUP BY name),
matched AS (SELECT domain_name AS domain, count(*) AS n FROM crawl_domains JOIN wat_pages
            ON contains(page_url, domain_name) GROUP BY ALL),
claimed AS (SELECT domain, count(*) AS n FROM ({PAGE_KEYS}) GROUP BY ALL),
linked AS (SELECT domain, count(*) AS n FROM ({DOMAIN_EDGES}) GROUP BY ALL)
SELECT domain, coalesce(matched.n, 0) AS matched_fetches, coalesce(claimed.n, 0) AS claimed_fetches,
       coalesce(linked.n, 0) AS edge_count
FROM (SELECT domain_name AS domain FROM crawl_domains)
LEFT JOIN matched USING (domain) LEFT JOIN claimed USING (domain) LEFT JOIN linked USING (domain)
"""
