SELECT actor, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) * (SELECT coalesce(sum(CAST(coalesce(len(payload.commits), 0) AS BIGINT)), 0) FROM repo_events) AS BIGINT) AS pairs
FROM repo_events GROUP BY actor
