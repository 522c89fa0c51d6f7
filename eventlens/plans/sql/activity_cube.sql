SELECT grouping(type) = 0 AS by_type, grouping(actor) = 0 AS by_actor, grouping(repo) = 0 AS by_repo, grouping(second) = 0 AS by_second,
       type, actor, repo, second, count(*) AS events
FROM (SELECT type, actor, repo, CAST(extract(second FROM created_at) AS INTEGER) AS second FROM repo_events)
GROUP BY CUBE (type, actor, repo, second)
