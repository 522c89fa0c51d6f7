SELECT CAST(count(*) AS BIGINT) AS actors FROM (SELECT DISTINCT actor FROM repo_events)
