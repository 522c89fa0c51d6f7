SELECT actor, CAST(sum(n) AS BIGINT) AS commits FROM (SELECT *, CAST(CAST(floor(epoch(created_at)) AS BIGINT) % 60 AS INTEGER) AS second, CAST(coalesce(len(payload.commits), 0) AS BIGINT) AS n FROM repo_events) GROUP BY ALL
