SELECT type, CAST(count(*) AS BIGINT) AS events FROM repo_events GROUP BY type
