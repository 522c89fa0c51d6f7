WITH p AS (
  SELECT file, arrived_at, line_no, line, string_split(line, ',') AS f FROM log_lines
), q AS (
  SELECT file, arrived_at, line_no,
    CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(substr(f[1], 1, 19), '%Y-%m-%dT%H:%M:%S')) END AS time,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS tag,
    len(f) >= 3 AS enough
  FROM p
), good AS (
  SELECT * FROM q WHERE enough AND time IS NOT NULL AND tag IS NOT NULL
)
, per_file AS (
  SELECT file, tag, count(*) AS batch_count, min(arrived_at) AS arrived_at FROM good GROUP BY file, tag
)
SELECT file, tag, CAST(batch_count AS BIGINT) AS batch_count,
       CAST(sum(batch_count) OVER (PARTITION BY tag ORDER BY arrived_at, file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_count
FROM per_file
