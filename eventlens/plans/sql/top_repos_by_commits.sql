WITH c AS (SELECT repo, CAST(sum(CAST(coalesce(len(payload.commits), 0) AS BIGINT)) AS BIGINT) AS commits FROM repo_events GROUP BY repo)
SELECT repo, commits FROM c WHERE commits >= (SELECT min(commits) FROM (SELECT commits FROM c ORDER BY commits DESC LIMIT 10))
