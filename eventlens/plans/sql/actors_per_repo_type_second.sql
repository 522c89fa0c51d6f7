SELECT repo, type, second, CAST(count(DISTINCT actor) AS BIGINT) AS actors FROM (SELECT *, CAST(CAST(floor(epoch(created_at)) AS BIGINT) % 60 AS INTEGER) AS second FROM repo_events) GROUP BY ALL
