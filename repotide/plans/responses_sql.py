"""DuckDB SQL stating what the search-response jobs return."""

# Items: one row per element of every non-null items list, positions from 0.
ITEMS_CTE = """
items AS (
  SELECT response_id, CAST(i - 1 AS INTEGER) AS item_index, poll_id, query_language, observed_at,
         items[i].full_name AS full_name, items[i].language AS language,
         items[i].stargazers_count AS stars, items[i].description AS description,
         CASE WHEN regexp_full_match(items[i].pushed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(items[i].pushed_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AT TIME ZONE 'UTC' END AS pushed_at
  FROM (SELECT *, unnest(generate_series(1, len(items))) AS i FROM search_responses WHERE items IS NOT NULL)),
ranked_items AS (
  SELECT *, CASE query_language WHEN 'Java' THEN 0 WHEN 'Python' THEN 1 WHEN 'CSharp' THEN 2 ELSE 3 END AS page_rank
  FROM items),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id // 4, full_name
      ORDER BY poll_id, pushed_at DESC NULLS LAST, page_rank, query_language, response_id, item_index) AS rn
    FROM ranked_items WHERE language IS NOT NULL) WHERE rn = 1),
ingested AS (
  SELECT response_id, item_index, poll_id, observed_at, full_name, language, stars,
         CASE WHEN description IS NULL THEN ' ' ELSE regexp_replace(description, '[^a-zA-Z ]', '', 'g') END AS description,
         pushed_at, query_language, page_rank
  FROM kept)
"""


def _with(body: str) -> str:
    return "WITH " + ITEMS_CTE.strip() + "\n" + body.strip()


SEARCH_RESPONSE_SCAN_SQL = _with(
    "SELECT response_id, item_index, poll_id, query_language, observed_at, full_name, language, stars, "
    "description, pushed_at FROM items")

UNION_PAGES_SQL = _with("""
SELECT poll_id, row_number() OVER (PARTITION BY poll_id
         ORDER BY page_rank, query_language, response_id, item_index)::BIGINT AS merge_pos,
       response_id, item_index, full_name
FROM ranked_items""")

INGEST_SEARCH_RESPONSES_SQL = _with(
    "SELECT response_id, item_index, poll_id, observed_at, full_name, language, stars, description, pushed_at "
    "FROM ingested")

RESPONSE_HEALTH_SQL = """
SELECT query_language, count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE items IS NULL)::BIGINT AS failed,
       count(*) FILTER (WHERE items IS NOT NULL AND len(items) = 0)::BIGINT AS empty,
       coalesce(sum(len(items)), 0)::BIGINT AS items,
       count(*) FILTER (WHERE status_code = 403)::BIGINT AS rate_limited
FROM search_responses GROUP BY query_language"""

RESPONSES_TO_WIRE_LINES_SQL = _with("""
SELECT row_number() OVER (ORDER BY poll_id, pushed_at DESC NULLS LAST, page_rank, query_language,
                                   response_id, item_index)::BIGINT AS line_no,
       language || ',' || coalesce(CAST(stars AS VARCHAR), '') || ',' || description AS value
FROM ingested""")

# Carry-forward: a failed response shows the latest earlier good page of its language.
CARRY_CTE = """
resolved AS (
  SELECT r.response_id, r.poll_id, r.query_language, r.observed_at,
         CASE WHEN r.items IS NOT NULL THEN r.response_id ELSE (
           SELECT g.response_id FROM search_responses g
           WHERE g.query_language = r.query_language AND g.items IS NOT NULL
             AND (g.poll_id < r.poll_id OR (g.poll_id = r.poll_id AND g.response_id < r.response_id))
           ORDER BY g.poll_id DESC, g.response_id DESC LIMIT 1) END AS source_response_id
  FROM search_responses r),
carried AS (
  SELECT v.response_id, CAST(i - 1 AS INTEGER) AS item_index, v.poll_id, v.query_language, v.observed_at,
         v.source_response_id, src.items[i].full_name AS full_name, src.items[i].language AS language,
         src.items[i].stargazers_count AS stars, src.items[i].description AS description,
         CASE WHEN regexp_full_match(src.items[i].pushed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(src.items[i].pushed_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AT TIME ZONE 'UTC' END AS pushed_at
  FROM resolved v JOIN search_responses src ON src.response_id = v.source_response_id,
       generate_series(1, len(src.items)) AS t(i))
"""

CARRY_FORWARD_PAGES_SQL = "WITH " + CARRY_CTE.strip() + """
SELECT response_id, item_index, poll_id, query_language, source_response_id, full_name FROM carried"""

CARRY_FORWARD_RECORDS_SQL = "WITH " + CARRY_CTE.strip() + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id // 4, full_name
      ORDER BY poll_id, pushed_at DESC NULLS LAST,
               CASE query_language WHEN 'Java' THEN 0 WHEN 'Python' THEN 1 WHEN 'CSharp' THEN 2 ELSE 3 END,
               query_language, response_id, item_index) AS rn
    FROM carried WHERE language IS NOT NULL) WHERE rn = 1)
SELECT response_id, item_index, poll_id, full_name, language, stars,
       CASE WHEN description IS NULL THEN ' ' ELSE regexp_replace(description, '[^a-zA-Z ]', '', 'g') END AS description,
       pushed_at
FROM kept"""

MISSED_UPDATES_SQL = """
WITH updates AS (
  SELECT DISTINCT response_id, query_language, poll_id, i.full_name AS full_name, i.pushed_at AS pushed_at
  FROM (SELECT *, unnest(items) AS i FROM search_responses WHERE items IS NOT NULL) WHERE i.full_name IS NOT NULL),
pages AS (
  SELECT *, lag(response_id) OVER (PARTITION BY query_language ORDER BY poll_id, response_id) AS previous_response_id
  FROM (SELECT response_id, query_language, poll_id, count(*) AS n FROM updates GROUP BY ALL)),
compared AS (
  SELECT *, (SELECT count(*) FROM updates a JOIN updates b
             ON a.full_name = b.full_name AND a.pushed_at IS NOT DISTINCT FROM b.pushed_at
             WHERE a.response_id = pages.response_id AND b.response_id = pages.previous_response_id) AS shared
  FROM pages)
SELECT response_id, query_language, poll_id, previous_response_id, (n - shared)::BIGINT AS new_updates,
       shared::BIGINT AS shared_updates, CASE WHEN previous_response_id IS NOT NULL THEN shared = 0 END AS missed
FROM compared"""

RESPONSES_TO_DASHBOARD_SQL = "WITH " + CARRY_CTE.strip() + """,
batched AS (
  SELECT *, to_timestamp(CAST((epoch_us(observed_at) // 60000000 + 1) * 60 AS DOUBLE)) AS batch_end FROM carried),
records AS (
  SELECT *, CASE WHEN description IS NULL THEN ' '
                 ELSE regexp_replace(description, '[^a-zA-Z ]', '', 'g') END AS cleaned
  FROM (SELECT *, row_number() OVER (PARTITION BY poll_id // 4, full_name
          ORDER BY poll_id, pushed_at DESC NULLS LAST,
                   CASE query_language WHEN 'Java' THEN 0 WHEN 'Python' THEN 1 WHEN 'CSharp' THEN 2 ELSE 3 END,
                   query_language, response_id, item_index) AS rn
        FROM batched WHERE language IS NOT NULL) WHERE rn = 1),
tracked AS (SELECT unnest(['Python', 'Java', 'C#']) AS language),
latest AS (SELECT DISTINCT batch_end FROM records ORDER BY batch_end DESC LIMIT 6),
words AS (
  SELECT language, word, count(*) AS n, row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT language, unnest(string_split(cleaned, ' ')) AS word FROM records WHERE language IN (FROM tracked))
  WHERE word <> '' GROUP BY language, word),
pushed AS (
  SELECT language, batch_end, count(DISTINCT full_name) AS n FROM batched
  WHERE pushed_at >= batch_end - INTERVAL 60 SECOND AND pushed_at < batch_end GROUP BY ALL)
SELECT 'totals' AS section, t.language, NULL::TIMESTAMPTZ AS batch_end, NULL::INTEGER AS rank, NULL::VARCHAR AS word,
       (SELECT count(*) FROM records r WHERE r.language = t.language)::DOUBLE AS value FROM tracked t
UNION ALL
SELECT 'stars', language, NULL, NULL, NULL, avg(stars) FROM records
WHERE language IN (FROM tracked) AND stars IS NOT NULL GROUP BY language
UNION ALL
SELECT 'words', language, NULL, rank::INTEGER, word, n::DOUBLE FROM words WHERE rank <= 10
UNION ALL
SELECT 'pushed', t.language, l.batch_end, NULL, NULL, coalesce(p.n, 0)::DOUBLE
FROM tracked t CROSS JOIN latest l LEFT JOIN pushed p ON p.language = t.language AND p.batch_end = l.batch_end"""
