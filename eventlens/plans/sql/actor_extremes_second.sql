SELECT CAST(max(m) AS BIGINT) AS max_actors, CAST(min(m) AS BIGINT) AS min_actors FROM (SELECT count(DISTINCT actor) AS m FROM (SELECT *, CAST(CAST(floor(epoch(created_at)) AS BIGINT) % 60 AS INTEGER) AS second, CAST(coalesce(len(payload.commits), 0) AS BIGINT) AS n FROM repo_events) GROUP BY second)
