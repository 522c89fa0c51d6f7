SELECT event_id, type, actor, repo, second, CAST(count(*) OVER (PARTITION BY type, actor, repo, second) AS BIGINT) AS n_events
FROM (SELECT id AS event_id, type, actor, repo, CAST(CAST(floor(epoch(created_at)) AS BIGINT) % 60 AS INTEGER) AS second FROM repo_events)
