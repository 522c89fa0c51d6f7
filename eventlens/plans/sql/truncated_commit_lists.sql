SELECT repo, CAST(count(*) AS BIGINT) AS truncated_events,
       CAST(sum(payload.size - coalesce(len(payload.commits), 0)) AS BIGINT) AS missing_entries
FROM repo_events WHERE payload.size > coalesce(len(payload.commits), 0)
GROUP BY repo
