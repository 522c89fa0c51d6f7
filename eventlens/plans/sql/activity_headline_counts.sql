SELECT CAST(count(*) AS BIGINT) AS events,
  CAST((SELECT count(*) FROM (SELECT DISTINCT actor FROM repo_events)) AS BIGINT) AS actors,
  CAST((SELECT count(*) FROM (SELECT DISTINCT repo FROM repo_events)) AS BIGINT) AS repos,
  CAST((SELECT count(*) FROM (SELECT DISTINCT type FROM repo_events)) AS BIGINT) AS types,
  CAST(coalesce(sum(CAST(coalesce(len(payload.commits), 0) AS BIGINT)), 0) AS BIGINT) AS commit_entries,
  CAST((SELECT count(*) FROM (SELECT DISTINCT unnest(payload.commits) FROM repo_events)) AS BIGINT) AS commits
FROM repo_events
