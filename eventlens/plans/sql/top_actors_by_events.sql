WITH c AS (SELECT actor, CAST(count(*) AS BIGINT) AS events FROM repo_events WHERE actor IS NOT NULL GROUP BY actor)
SELECT actor, events FROM c WHERE events >= (SELECT min(events) FROM (SELECT events FROM c ORDER BY events DESC LIMIT 10))
