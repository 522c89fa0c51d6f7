SELECT id AS event_id, type, actor, CAST(count(*) OVER (PARTITION BY type, actor) AS BIGINT) AS n_events FROM repo_events
