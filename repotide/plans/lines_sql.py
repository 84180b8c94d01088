"""DuckDB SQL stating what the wire-line jobs return."""

PARSED_CTE = """
split AS (SELECT line_id, value, string_split(value, ',') AS parts FROM wire_lines),
checked AS (
  SELECT *, CASE WHEN len(parts) <> 3 THEN 'fields'
                 WHEN NOT regexp_full_match(parts[2], '[+-]?[0-9]{1,19}') THEN 'stars'
                 WHEN TRY_CAST(parts[2] AS BIGINT) IS NULL THEN 'range' END AS reason
  FROM split),
parsed AS (
  SELECT line_id, reason IS NULL AS valid,
         CASE WHEN reason IS NULL THEN parts[1] END AS language,
         CASE WHEN reason IS NULL THEN TRY_CAST(parts[2] AS BIGINT) END AS stars,
         CASE WHEN reason IS NULL THEN parts[3] END AS description
  FROM checked)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_CTE.strip() + "\n" + body.strip()


PARSE_LINES_SQL = _with("SELECT * FROM parsed")

QUARANTINE_BAD_LINES_SQL = _with("SELECT line_id, value, reason FROM checked WHERE reason IS NOT NULL")

LINE_RUNNING_COUNTS_SQL = _with(
    "SELECT language, count(*)::BIGINT AS repo_count FROM parsed WHERE valid GROUP BY language")

LINE_TOP_WORDS_SQL = _with("""
, w AS (SELECT language, unnest(string_split(description, ' ')) AS word FROM parsed
        WHERE valid AND language IN ('Python', 'Java', 'C#') AND description <> ' '),
c AS (SELECT language, word, count(*)::BIGINT AS word_count FROM w WHERE word <> '' GROUP BY ALL)
SELECT language, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY word_count DESC, word) AS rank FROM c)
WHERE rank <= 10""")

DASHBOARD_BATCH_PANELS_SQL = _with("""
, v AS (SELECT p.*, to_timestamp(CAST((epoch_us(w.received_at) // 60000000 + 1) * 60 AS DOUBLE)) AS batch_end
        FROM parsed p JOIN wire_lines w USING (line_id) WHERE p.valid),
span AS (SELECT min(batch_end) AS f, max(batch_end) AS l FROM v),
grid AS (SELECT unnest(generate_series(f, l, INTERVAL 60 SECOND)) AS batch_end FROM span),
stats AS (SELECT batch_end, language, count(*)::BIGINT AS n, sum(stars)::BIGINT AS st FROM v GROUP BY ALL),
tot AS (SELECT g.batch_end, s.language, sum(s.n)::BIGINT AS count
        FROM grid g JOIN stats s ON s.batch_end <= g.batch_end GROUP BY ALL),
wb AS (SELECT language, batch_end, word, count(*) AS n FROM (
         SELECT language, batch_end, unnest(string_split(description, ' ')) AS word FROM v
         WHERE language IN ('Python', 'Java', 'C#') AND description <> ' ') WHERE word <> '' GROUP BY ALL),
cum AS (SELECT g.batch_end, w.language, w.word, sum(w.n)::BIGINT AS c
        FROM grid g JOIN wb w ON w.batch_end <= g.batch_end GROUP BY ALL),
tw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_end, language ORDER BY c DESC, word) AS r
                      FROM cum) WHERE r <= 10)
SELECT batch_end, 'data' AS panel, CAST(row_number() OVER (PARTITION BY batch_end ORDER BY count, language) AS INTEGER) AS position,
       language AS name, count, NULL::DOUBLE AS star_average, NULL::VARCHAR AS time_label FROM tot
UNION ALL
SELECT batch_end, 'datacha', CAST(row_number() OVER (PARTITION BY batch_end ORDER BY 150 - n, language) AS INTEGER),
       language, 150 - n, NULL, strftime(batch_end, '%H:%M:%S') FROM stats
UNION ALL
SELECT batch_end, 'datastar', CAST(row_number() OVER (PARTITION BY batch_end ORDER BY language) AS INTEGER),
       language, NULL, st::DOUBLE / n, NULL FROM stats
UNION ALL
SELECT batch_end, CASE language WHEN 'Python' THEN 'data1' WHEN 'C#' THEN 'data2' ELSE 'data3' END,
       CAST(r AS INTEGER), word, c, NULL, NULL FROM tw""")
