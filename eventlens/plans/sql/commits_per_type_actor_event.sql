SELECT type, actor, id AS event_id, CAST(sum(CAST(coalesce(len(payload.commits), 0) AS BIGINT)) AS BIGINT) AS commits FROM repo_events GROUP BY ALL
