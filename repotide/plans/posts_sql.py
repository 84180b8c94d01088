"""DuckDB SQL stating what the panel-post jobs return."""

LATEST_SNAPSHOT_SQL = """
SELECT panel, post_id, batch_id, batch_end, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY panel ORDER BY batch_end DESC, posted_at DESC, post_id DESC) AS r
  FROM panel_posts WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')
WHERE r = 1"""

PANEL_STALENESS_SQL = """
WITH cur AS (""" + LATEST_SNAPSHOT_SQL + """)
SELECT panel, batch_id, batch_end,
       ((epoch_us((SELECT max(batch_end) FROM cur)) - epoch_us(batch_end)) // 60000000)::BIGINT AS batches_behind
FROM cur"""


def _lists_ok(*cols: str) -> str:
    """All of a panel's lists present as JSON arrays of one length."""
    first = cols[0]
    conds = [f"json_type(payload, '$.{c}') = 'ARRAY'" for c in cols]
    conds += [f"json_array_length(payload, '$.{c}') = json_array_length(payload, '$.{first}')" for c in cols[1:]]
    return " AND ".join(conds)


SERVE_DASHBOARD_PAGE_SQL = f"""
WITH tracked AS (
  SELECT language, label, CAST(display_order AS INTEGER) AS position FROM query_languages WHERE tracked),
usable AS (
  SELECT * FROM panel_posts
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND CASE panel
      WHEN 'data' THEN {_lists_ok('language', 'count')}
      WHEN 'datacha' THEN {_lists_ok('language', 'count', 'C_time')}
      WHEN 'datastar' THEN {_lists_ok('language', 'star_average')}
      WHEN 'data1' THEN {_lists_ok('Pythonwords', 'count')}
      WHEN 'data2' THEN {_lists_ok('CSharpwords', 'count')}
      WHEN 'data3' THEN {_lists_ok('Javawords', 'count')}
      ELSE false END),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY panel ORDER BY batch_end DESC, posted_at DESC,
                                                post_id DESC) AS r FROM usable) WHERE r = 1),
items AS (
  SELECT panel, batch_end, i,
         json_extract_string(payload, '$.language[' || i || ']') AS language,
         json_extract_string(payload, '$.Pythonwords[' || i || ']') AS py_word,
         json_extract_string(payload, '$.CSharpwords[' || i || ']') AS cs_word,
         json_extract_string(payload, '$.Javawords[' || i || ']') AS ja_word,
         json_extract(payload, '$.count[' || i || ']')::DOUBLE AS cnt,
         json_extract(payload, '$.star_average[' || i || ']')::DOUBLE AS star
  FROM (SELECT *, unnest(range(json_array_length(payload, '$.count')::BIGINT)) AS i FROM cur
        WHERE panel <> 'datastar'
        UNION ALL
        SELECT *, unnest(range(json_array_length(payload, '$.star_average')::BIGINT)) AS i FROM cur
        WHERE panel = 'datastar')),
tot AS (SELECT language, min_by(cnt, i) AS cnt FROM items WHERE panel = 'data' GROUP BY language),
stars AS (SELECT language, min_by(star, i) AS star FROM items WHERE panel = 'datastar' GROUP BY language),
cha_batches AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_end ORDER BY posted_at DESC, post_id DESC) AS r
                 FROM usable WHERE panel = 'datacha') WHERE r = 1),
recent AS (SELECT * FROM cha_batches ORDER BY batch_end DESC LIMIT 6),
cha AS (
  SELECT batch_end, language, min_by(cnt, i) AS cnt FROM (
    SELECT batch_end, i, json_extract_string(payload, '$.language[' || i || ']') AS language,
           json_extract(payload, '$.count[' || i || ']')::DOUBLE AS cnt
    FROM (SELECT *, unnest(range(json_array_length(payload, '$.language')::BIGINT)) AS i FROM recent))
  GROUP BY ALL)
SELECT 'totals' AS section, t.label AS series, t.position, NULL::TIMESTAMPTZ AS batch_end, t.language AS name,
       coalesce(c.cnt, 0)::DOUBLE AS value
FROM tracked t LEFT JOIN tot c USING (language)
UNION ALL
SELECT 'stars', t.label, t.position, NULL, t.language, s.star FROM tracked t JOIN stars s USING (language)
UNION ALL
SELECT 'words', CASE panel WHEN 'data1' THEN 'Python' WHEN 'data2' THEN 'CSharp' ELSE 'Java' END,
       CAST(i + 1 AS INTEGER), NULL, coalesce(py_word, cs_word, ja_word), cnt
FROM items WHERE panel IN ('data1', 'data2', 'data3') AND i < 10
UNION ALL
SELECT 'history', t.label, t.position, r.batch_end, t.language, coalesce(c.cnt, 0)::DOUBLE
FROM recent r CROSS JOIN tracked t LEFT JOIN cha c ON c.batch_end = r.batch_end AND c.language = t.language
"""
