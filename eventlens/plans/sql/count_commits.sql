SELECT CAST(count(*) AS BIGINT) AS commits FROM (SELECT DISTINCT unnest(payload.commits) AS c FROM repo_events)
