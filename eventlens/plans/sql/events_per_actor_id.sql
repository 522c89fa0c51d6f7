SELECT actor.id AS actor_id, CAST(count(*) AS BIGINT) AS events FROM repo_events GROUP BY 1
