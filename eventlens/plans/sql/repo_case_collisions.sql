SELECT lower(repo) AS repo_key, list_sort(list(DISTINCT repo)) AS spellings, CAST(count(*) AS BIGINT) AS events
FROM repo_events GROUP BY lower(repo) HAVING count(DISTINCT repo) > 1
