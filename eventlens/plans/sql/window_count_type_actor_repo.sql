SELECT id AS event_id, type, actor, repo, CAST(count(*) OVER (PARTITION BY type, actor, repo) AS BIGINT) AS n_events FROM repo_events
