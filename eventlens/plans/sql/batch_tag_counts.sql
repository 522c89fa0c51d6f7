WITH p AS (
  SELECT file, line_no, line, string_split(line, ',') AS f FROM log_lines
), q AS (
  SELECT file, line_no, line, f[2] AS message,
    CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(substr(f[1], 1, 19), '%Y-%m-%dT%H:%M:%S')) END AS time,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS tag,
    len(f) >= 3 AS enough
  FROM p
), g AS (
  SELECT *, coalesce(enough AND time IS NOT NULL AND tag IS NOT NULL, false) AS good FROM q
)
SELECT file, tag, CAST(count(*) AS BIGINT) AS batch_count FROM g WHERE good GROUP BY file, tag
