SELECT CASE WHEN created_at IS NOT NULL
            THEN to_timestamp(CAST(floor(epoch(created_at)) AS BIGINT) - CAST(floor(epoch(created_at)) AS BIGINT) % 3600) END AS hour,
       type, CAST(count(*) AS BIGINT) AS events
FROM repo_events GROUP BY ALL
