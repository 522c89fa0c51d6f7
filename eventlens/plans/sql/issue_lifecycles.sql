WITH e AS (
  SELECT type, repo, payload.number AS number, payload.action AS action, created_at, id FROM repo_events
  WHERE type IN ('IssuesEvent', 'PullRequestEvent') AND payload.action IN ('opened', 'closed', 'reopened')
    AND payload.number IS NOT NULL AND created_at IS NOT NULL
), i AS (
  SELECT type, repo, number, min(created_at) FILTER (action = 'opened') AS opened_at, min(created_at) FILTER (action = 'closed') AS first_closed_at,
         count(DISTINCT id) FILTER (action = 'reopened') AS reopenings, max(created_at) AS latest, max(created_at) FILTER (action = 'closed') AS last_closed
  FROM e GROUP BY type, repo, number
)
SELECT type, repo, number, opened_at, first_closed_at,
       CASE WHEN first_closed_at >= opened_at THEN epoch(first_closed_at) - epoch(opened_at) END AS seconds_to_close,
       reopenings, CASE WHEN last_closed = latest THEN 'closed' ELSE 'open' END AS state
FROM i
