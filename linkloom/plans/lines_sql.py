"""DuckDB reference SQL for :mod:`linkloom.plans.lines`."""


def _parse_integer(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN TRY_CAST({token} AS BIGINT) END"


PARSED_EDGE_LINES = r"""
SELECT line_id, if(len(t) > 1, 'ok', 'dropped') AS status, if(len(t) > 1, t[1], NULL) AS src, t[2] AS dst
FROM (SELECT line_id, regexp_split_to_array(regexp_replace(line_text, '[ \t-\r]+$', ''), '[ \t-\r]+') AS t
      FROM edge_lines)
"""

PARSED_ARC_LINES = rf"""
SELECT line_id,
       CASE WHEN line_text = '' OR starts_with(line_text, '#') THEN 'skipped'
            WHEN a IS NULL OR b IS NULL THEN 'bad' ELSE 'ok' END AS status,
       if(status = 'ok', a, NULL) AS src, if(status = 'ok', b, NULL) AS dst
FROM (SELECT *, {_parse_integer("t[1]")} AS a, {_parse_integer("t[2]")} AS b
      FROM (SELECT *, regexp_split_to_array(line_text, '[ \t-\r]+') AS t FROM arc_lines))
"""

PARSED_INDEX_LINES = rf"""
SELECT line_id, if(id IS NULL, 'bad', 'ok') AS status, id, if(id IS NULL, NULL, t[1]) AS name
FROM (SELECT *, {_parse_integer("t[2]")} AS id
      FROM (SELECT *, regexp_split_to_array(line_text, '[ \t-\r]') AS t FROM index_lines))
"""

URL_EDGES = f"SELECT DISTINCT src, dst FROM ({PARSED_EDGE_LINES}) WHERE status = 'ok'"
NUMERIC_ARCS = f"SELECT src, dst FROM ({PARSED_ARC_LINES}) WHERE status = 'ok'"
INDEX_ENTRIES = f"SELECT id, name FROM ({PARSED_INDEX_LINES}) WHERE status = 'ok'"

ADJACENCY_LISTS = f"""
SELECT src, count(*) AS out_degree, list(dst ORDER BY dst) AS neighbors FROM ({URL_EDGES}) GROUP BY src
"""

ADJACENCY_CHUNKS = f"""
SELECT src, chunk_no, list(dst ORDER BY dst) AS neighbors
FROM (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 100 AS chunk_no FROM ({URL_EDGES}))
GROUP BY src, chunk_no
"""

INDEX_PROBLEMS = f"""
WITH arcs AS ({NUMERIC_ARCS}),
mentions AS (
    SELECT src AS id, NULL AS name FROM arcs
    UNION ALL SELECT dst, NULL FROM arcs WHERE src <> dst
    UNION ALL {INDEX_ENTRIES}),
counted AS (
    SELECT id, count(*) - count(name) AS arc_count, count(name) AS entry_count, min(name) AS first_name
    FROM mentions GROUP BY id)
SELECT id, CASE WHEN entry_count = 0 THEN 'unindexed' WHEN arc_count = 0 THEN 'unused' ELSE 'repeated' END AS problem,
       arc_count, entry_count, first_name
FROM counted WHERE entry_count <> 1 OR arc_count = 0
"""
