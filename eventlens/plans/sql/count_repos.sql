SELECT CAST(count(*) AS BIGINT) AS repos FROM (SELECT DISTINCT repo FROM repo_events)
