SELECT actor, CAST(count(*) AS BIGINT) AS events FROM (SELECT *, CAST(CAST(floor(epoch(created_at)) AS BIGINT) % 60 AS INTEGER) AS second FROM repo_events) GROUP BY ALL
