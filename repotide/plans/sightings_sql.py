"""DuckDB SQL stating what the sightings jobs return, over views named after the tables.

Used by the test suite as an independent statement of each job's result.
"""

# Records: one row per seq, null languages dropped, first sighting per
# (poll_id div 4, full_name), description defaulted or cleaned.
RECORDS_CTE = """
s AS (SELECT DISTINCT * FROM repo_sightings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id // 4, full_name
                               ORDER BY poll_id, pushed_at DESC, seq) AS rn
  FROM s WHERE language IS NOT NULL),
records AS (
  SELECT seq, poll_id, observed_at, full_name, language, stars,
         CASE WHEN description IS NULL THEN ' '
              ELSE regexp_replace(description, '[^a-zA-Z ]', '', 'g') END AS description,
         pushed_at
  FROM ranked WHERE rn = 1),
batched AS (
  SELECT *, to_timestamp(CAST((epoch_us(observed_at) // 60000000) * 60 AS DOUBLE)) AS batch_start,
            to_timestamp(CAST((epoch_us(observed_at) // 60000000 + 1) * 60 AS DOUBLE)) AS batch_end
  FROM records),
words AS (
  SELECT language, batch_end, w AS word
  FROM (SELECT language, batch_end, unnest(string_split(description, ' ')) AS w
        FROM batched WHERE language IN ('Python', 'Java', 'C#') AND description <> ' ')
  WHERE w <> ''),
word_counts AS (
  SELECT language, word, count(*)::BIGINT AS word_count FROM words GROUP BY ALL),
top_words AS (
  SELECT language, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY word_count DESC, word) AS rank
    FROM word_counts) WHERE rank <= 10),
batch_stats AS (
  SELECT batch_end, language, count(*)::BIGINT AS repo_count, sum(stars)::BIGINT AS star_sum
  FROM batched GROUP BY ALL),
pushed AS (
  SELECT batch_end, language, count(DISTINCT full_name)::BIGINT AS pushed_count FROM (
    SELECT *, to_timestamp(CAST((epoch_us(observed_at) // 60000000) * 60 AS DOUBLE)) AS batch_start,
              to_timestamp(CAST((epoch_us(observed_at) // 60000000 + 1) * 60 AS DOUBLE)) AS batch_end
    FROM s WHERE language IS NOT NULL)
  WHERE pushed_at >= batch_start AND pushed_at < batch_end GROUP BY ALL)
"""


def _with(body: str) -> str:
    return "WITH " + RECORDS_CTE.strip() + "\n" + body.strip()


SIGHTINGS_TO_RECORDS_SQL = _with("SELECT * FROM records")

EPOCH_DEDUP_SQL = _with("SELECT seq, poll_id // 4 AS epoch, full_name, poll_id FROM ranked WHERE rn = 1")

ORDER_BY_PUSH_TIME_SQL = _with("""
SELECT seq, poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY pushed_at DESC, seq)::BIGINT AS position
FROM s""")

DROP_NULL_LANGUAGE_SQL = _with("SELECT seq, poll_id, full_name, language FROM s WHERE language IS NOT NULL")

PROJECT_RECORD_SQL = _with("SELECT seq, language, stars, description FROM s")

CLEAN_DESCRIPTION_SQL = _with(
    "SELECT seq, regexp_replace(description, '[^a-zA-Z ]', '', 'g') AS cleaned FROM s")

DEFAULT_DESCRIPTION_SQL = _with("SELECT seq, coalesce(description, ' ') AS description_or_blank FROM s")

TOKENIZE_SQL = _with("""
SELECT seq, CAST(i - 1 AS INTEGER) AS token_pos, parts[i] AS token FROM (
  SELECT seq, parts, unnest(generate_series(1, len(parts))) AS i
  FROM (SELECT seq, string_split(description, ' ') AS parts FROM records))""")

DROP_EMPTY_TOKENS_SQL = _with("""
SELECT seq, CAST(i - 1 AS INTEGER) AS token_pos, parts[i] AS word FROM (
  SELECT seq, parts, unnest(generate_series(1, len(parts))) AS i
  FROM (SELECT seq, string_split(description, ' ') AS parts FROM records))
WHERE parts[i] <> ''""")

FILTER_LANGUAGES_SQL = _with("""
SELECT seq, language FROM records
WHERE language IN (SELECT language FROM query_languages WHERE tracked)""")

DROP_BLANK_DESCRIPTION_SQL = _with("""
SELECT seq, language, description FROM records
WHERE language IN (SELECT language FROM query_languages WHERE tracked) AND description <> ' '""")

LANGUAGE_LABEL_SQL = _with("""
SELECT r.language, coalesce(q.label, r.language) AS label
FROM (SELECT DISTINCT language FROM records) r LEFT JOIN query_languages q ON q.language = r.language""")

TUMBLING_BATCHES_SQL = _with("SELECT seq, batch_start, batch_end FROM batched")

BATCH_TIME_LABEL_SQL = _with("""
SELECT DISTINCT batch_end,
  lpad(CAST((epoch(batch_end)::BIGINT % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST((epoch(batch_end)::BIGINT % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(epoch(batch_end)::BIGINT % 60 AS VARCHAR), 2, '0') AS label
FROM batched""")

BATCH_COUNTS_SQL = _with("SELECT batch_end, language, repo_count FROM batch_stats")

BATCH_COMPLEMENT_SQL = _with("SELECT batch_end, language, 150 - repo_count AS complement FROM batch_stats")

BATCH_AVG_STARS_SQL = _with(
    "SELECT batch_end, language, star_sum / repo_count AS avg_stars FROM batch_stats")

RUNNING_COUNTS_SQL = _with("SELECT language, count(*)::BIGINT AS repo_count FROM records GROUP BY language")

RUNNING_AVG_STARS_SQL = _with(
    "SELECT language, sum(stars)::DOUBLE / count(*) AS avg_stars FROM records GROUP BY language")

RECENTLY_PUSHED_COUNTS_SQL = _with("SELECT * FROM pushed")

RUNNING_STATE_HISTORY_SQL = _with("""
, spans AS (SELECT language, min(batch_end) AS first_end FROM batch_stats GROUP BY language),
grid AS (
  SELECT language, unnest(generate_series(first_end, (SELECT max(batch_end) FROM batch_stats),
                                          INTERVAL 60 SECOND)) AS batch_end
  FROM spans)
SELECT g.batch_end, g.language,
       sum(coalesce(b.repo_count, 0)) OVER (PARTITION BY g.language ORDER BY g.batch_end
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS repo_count
FROM grid g LEFT JOIN batch_stats b USING (batch_end, language)""")

ALL_TIME_DEDUP_COUNTS_SQL = _with("""
SELECT language, count(*)::BIGINT AS repo_count FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY poll_id, pushed_at DESC, seq) AS r
  FROM s WHERE language IS NOT NULL) WHERE r = 1 GROUP BY language""")

BATCH_LANGUAGE_METRICS_SQL = _with("""
SELECT coalesce(b.batch_end, p.batch_end) AS batch_end, coalesce(b.language, p.language) AS language,
       b.repo_count, 150 - b.repo_count AS complement, b.star_sum / b.repo_count AS avg_stars,
       coalesce(p.pushed_count, 0)::BIGINT AS pushed_count
FROM batch_stats b FULL OUTER JOIN pushed p ON b.batch_end = p.batch_end AND b.language = p.language""")

RUNNING_WORD_COUNTS_SQL = _with("SELECT * FROM word_counts")

BATCH_WORD_COUNTS_SQL = _with(
    "SELECT batch_end, language, word, count(*)::BIGINT AS word_count FROM words GROUP BY ALL")

TOP_WORDS_SQL = _with("SELECT * FROM top_words")

RANK_WORDS_SQL = _with("""
SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY word_count DESC, word) AS INTEGER) AS rank,
       word, word_count FROM word_counts""")

TOP_WORDS_PER_BATCH_SQL = _with("""
SELECT batch_end, language, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_end, language ORDER BY word_count DESC, word) AS rank
  FROM (SELECT batch_end, language, word, count(*)::BIGINT AS word_count FROM words GROUP BY ALL))
WHERE rank <= 10""")

TOTALS_WIDE_SQL = _with("""
SELECT count(*) FILTER (WHERE language = 'Python')::BIGINT AS Python,
       count(*) FILTER (WHERE language = 'Java')::BIGINT AS Java,
       count(*) FILTER (WHERE language = 'C#')::BIGINT AS CSharp
FROM records""")

FILL_MISSING_LANGUAGES_SQL = _with("""
SELECT q.language, q.label, coalesce(c.n, 0)::BIGINT AS repo_count
FROM query_languages q LEFT JOIN (SELECT language, count(*) AS n FROM records GROUP BY language) c
  ON c.language = q.language
WHERE q.tracked""")

STAR_PANEL_SQL = _with("""
SELECT CAST(q.display_order AS INTEGER) AS position, q.label, a.avg_stars
FROM query_languages q JOIN (SELECT language, sum(stars)::DOUBLE / count(*) AS avg_stars
                             FROM records GROUP BY language) a ON a.language = q.language
WHERE q.tracked""")

_LAST_SIX = "(SELECT DISTINCT batch_end FROM batch_stats ORDER BY batch_end DESC LIMIT 6)"

TRAILING_HISTORY_SQL = _with(f"""
SELECT batch_end, language, 150 - repo_count AS complement FROM batch_stats
WHERE batch_end IN {_LAST_SIX}""")

HISTORY_WIDE_SQL = _with("""
SELECT batch_end,
       coalesce(sum(150 - repo_count) FILTER (WHERE language = 'Python'), 0)::BIGINT AS Python,
       coalesce(sum(150 - repo_count) FILTER (WHERE language = 'Java'), 0)::BIGINT AS Java,
       coalesce(sum(150 - repo_count) FILTER (WHERE language = 'C#'), 0)::BIGINT AS CSharp
FROM batch_stats GROUP BY batch_end""")

Q2_HISTORY_PANEL_SQL = _with(f"""
SELECT batch_end,
       coalesce(sum(150 - repo_count) FILTER (WHERE language = 'Python'), 0)::BIGINT AS Python,
       coalesce(sum(150 - repo_count) FILTER (WHERE language = 'Java'), 0)::BIGINT AS Java,
       coalesce(sum(150 - repo_count) FILTER (WHERE language = 'C#'), 0)::BIGINT AS CSharp
FROM batch_stats WHERE batch_end IN {_LAST_SIX} GROUP BY batch_end""")

PUSHED_HISTORY_PANEL_SQL = _with("""
SELECT batch_end,
       coalesce(sum(pushed_count) FILTER (WHERE language = 'Python'), 0)::BIGINT AS Python,
       coalesce(sum(pushed_count) FILTER (WHERE language = 'Java'), 0)::BIGINT AS Java,
       coalesce(sum(pushed_count) FILTER (WHERE language = 'C#'), 0)::BIGINT AS CSharp
FROM pushed WHERE batch_end IN (SELECT DISTINCT batch_end FROM pushed ORDER BY batch_end DESC LIMIT 6)
GROUP BY batch_end""")

ORDER_BY_COUNT_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY repo_count, language) AS INTEGER) AS position, language, repo_count
FROM (SELECT language, count(*)::BIGINT AS repo_count FROM records GROUP BY language)""")

RECENT_PER_LANGUAGE_SQL = _with("""
SELECT language, CAST(rank AS INTEGER) AS rank, full_name, pushed_at, stars, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY pushed_at DESC, seq) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY language, full_name ORDER BY pushed_at DESC, seq) AS r
    FROM s WHERE language IN ('Python', 'Java', 'C#')) WHERE r = 1)
WHERE rank <= 50""")

LINE_SINK_SQL = _with("SELECT seq, language || ',' || coalesce(CAST(stars AS VARCHAR), '') || ',' || description AS value FROM records")

RUN_SUMMARY_SQL = _with("""
, langs AS (SELECT * FROM (VALUES (0, 'Python', 'Python'), (1, 'Java', 'Java'), (2, 'C#', 'CSharp')) t(i, language, label)),
stats AS (SELECT language, count(*)::BIGINT AS n, sum(stars)::BIGINT AS st FROM records GROUP BY language),
pairs AS (SELECT language, string_agg('(' || word || ',' || CAST(word_count AS VARCHAR) || ')', ',' ORDER BY rank) AS p
          FROM top_words GROUP BY language)
SELECT 1 AS line_no, CAST(floor(epoch(min(observed_at))) AS BIGINT)::VARCHAR || ':' ||
       CAST(floor(epoch(max(observed_at))) AS BIGINT)::VARCHAR AS line FROM records
UNION ALL
SELECT i + 2, label || ':' || CAST(coalesce(n, 0) AS VARCHAR) || ':' ||
       CASE WHEN n IS NULL THEN '0.0' ELSE
         (CASE WHEN st < 0 THEN '-' ELSE '' END) ||
         CAST(((abs(st) * 20 + n) // (2 * n)) // 10 AS VARCHAR) || '.' ||
         CAST(((abs(st) * 20 + n) // (2 * n)) % 10 AS VARCHAR) END
FROM langs LEFT JOIN stats USING (language)
UNION ALL
SELECT i + 5, label || ':' || coalesce(p, '') FROM langs LEFT JOIN pairs USING (language)""")

TOP_WORDS_HISTORY_SQL = _with("""
, span AS (SELECT min(batch_end) AS f, max(batch_end) AS l FROM batched),
grid AS (SELECT unnest(generate_series(f, l, INTERVAL 60 SECOND)) AS batch_end FROM span),
per_batch AS (SELECT language, batch_end, word, count(*) AS n FROM words GROUP BY ALL),
cum AS (SELECT g.batch_end, w.language, w.word, sum(w.n)::BIGINT AS word_count
        FROM grid g JOIN per_batch w ON w.batch_end <= g.batch_end GROUP BY ALL)
SELECT batch_end, language, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_end, language ORDER BY word_count DESC, word) AS rank FROM cum)
WHERE rank <= 10""")

WORD_TRENDS_SQL = _with("""
, per_batch AS (SELECT language, batch_end, word, count(*) AS n FROM words GROUP BY ALL),
cut AS (SELECT min(batch_end) AS c FROM (SELECT DISTINCT batch_end FROM per_batch ORDER BY batch_end DESC LIMIT 15)),
per_word AS (
  SELECT language, word,
         sum(CASE WHEN batch_end >= (SELECT c FROM cut) THEN n ELSE 0 END) AS recent_count,
         sum(CASE WHEN batch_end < (SELECT c FROM cut) THEN n ELSE 0 END) AS earlier_count
  FROM per_batch GROUP BY ALL),
tot AS (SELECT language, sum(recent_count) AS rt, sum(earlier_count) AS et FROM per_word GROUP BY language),
shares AS (
  SELECT p.*, p.recent_count / t.rt AS recent_share,
         CASE WHEN t.et > 0 THEN p.earlier_count / t.et ELSE 0.0 END AS earlier_share
  FROM per_word p JOIN tot t USING (language) WHERE p.recent_count >= 3)
SELECT language, CAST(rank AS INTEGER) AS rank, word, recent_count::BIGINT AS recent_count,
       earlier_count::BIGINT AS earlier_count, recent_share, earlier_share, share_change FROM (
  SELECT *, recent_share - earlier_share AS share_change,
         row_number() OVER (PARTITION BY language ORDER BY recent_share - earlier_share DESC, word) AS rank
  FROM shares WHERE recent_share > earlier_share) WHERE rank <= 10""")

STAR_MOVERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings WHERE language IS NOT NULL),
per_repo AS (
  SELECT full_name,
         arg_min(stars, (observed_at, seq)) AS first_stars, min(observed_at) AS first_seen,
         arg_max(stars, (observed_at, seq)) AS last_stars, max(observed_at) AS last_seen,
         arg_max(language, (observed_at, seq)) AS language
  FROM s GROUP BY full_name),
moved AS (SELECT *, last_stars - first_stars AS gain FROM per_repo
          WHERE language IN ('Python', 'Java', 'C#') AND last_stars - first_stars > 0)
SELECT language, CAST(rank AS INTEGER) AS rank, full_name, first_stars, last_stars, gain, first_seen, last_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY gain DESC, full_name) AS rank FROM moved)
WHERE rank <= 10"""

LANGUAGE_SHARE_HISTORY_SQL = _with("""
SELECT batch_end, language, repo_count,
       repo_count / sum(repo_count) OVER (PARTITION BY batch_end) AS share
FROM batch_stats""")

# One row per repository with a language: its latest sighting's values.
CATALOG_CTE = """
WITH seen AS (SELECT DISTINCT * FROM repo_sightings WHERE language IS NOT NULL),
catalog AS (
  SELECT full_name, language, stars, description, pushed_at, first_seen, observed_at AS last_seen FROM (
    SELECT *, min(observed_at) OVER (PARTITION BY full_name) AS first_seen,
           row_number() OVER (PARTITION BY full_name ORDER BY observed_at DESC, pushed_at DESC, seq) AS rn FROM seen)
  WHERE rn = 1)
""".strip()

REPOSITORY_CATALOG_SQL = CATALOG_CTE + """
SELECT * FROM catalog"""

PUSH_FREQUENCY_SQL = CATALOG_CTE + """
SELECT language, pushes, count(*)::BIGINT AS repositories
FROM catalog JOIN (SELECT full_name, count(DISTINCT pushed_at)::BIGINT AS pushes FROM seen GROUP BY full_name)
     USING (full_name)
GROUP BY language, pushes"""

DISTINCTIVE_WORDS_SQL = CATALOG_CTE + """
, used AS (
  SELECT DISTINCT full_name, language, word FROM (
    SELECT full_name, language,
           unnest(string_split(regexp_replace(description, '[^a-zA-Z ]', '', 'g'), ' ')) AS word
    FROM catalog WHERE language IN ('Python', 'Java', 'C#')) WHERE word <> ''),
sizes AS (SELECT language, count(DISTINCT full_name) AS own FROM used GROUP BY language),
counted AS (
  SELECT u.language, u.word, count(*)::BIGINT AS repo_count, any_value(s.own) AS own,
         (SELECT coalesce(sum(own), 0) FROM sizes o WHERE o.language <> u.language) AS others,
         (SELECT count(*) FROM used o WHERE o.word = u.word AND o.language <> u.language) AS elsewhere
  FROM used u JOIN sizes s USING (language) GROUP BY u.language, u.word)
SELECT language, CAST(rank AS INTEGER) AS rank, word, repo_count, repo_count / own AS share,
       CASE WHEN others > 0 THEN elsewhere / others ELSE 0.0 END AS other_share
FROM (SELECT *, row_number() OVER (PARTITION BY language ORDER BY repo_count DESC, word) AS rank
      FROM counted WHERE repo_count * others >= 3 * elsewhere * own) WHERE rank <= 10"""

REPOSITORY_VERSIONS_SQL = """
WITH s AS (
  SELECT full_name, observed_at, language, description FROM repo_sightings WHERE language IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY full_name, observed_at ORDER BY pushed_at DESC, seq) = 1),
c AS (
  SELECT *, row_number() OVER w = 1 OR language IS DISTINCT FROM lag(language) OVER w
            OR description IS DISTINCT FROM lag(description) OVER w AS changed
  FROM s WINDOW w AS (PARTITION BY full_name ORDER BY observed_at))
SELECT full_name, row_number() OVER w AS version, language, description, observed_at AS valid_from,
       lead(observed_at) OVER w AS valid_to
FROM c WHERE changed WINDOW w AS (PARTITION BY full_name ORDER BY observed_at)"""
