WITH e AS (
  SELECT DISTINCT id, actor.id AS account, repo, created_at FROM repo_events WHERE actor.id IS NOT NULL AND created_at IS NOT NULL
), p AS (
  SELECT a.repo, a.account FROM e a JOIN e b
    ON a.repo = b.repo AND a.account <> b.account AND b.created_at BETWEEN a.created_at - INTERVAL 5 MINUTE AND a.created_at + INTERVAL 5 MINUTE
)
SELECT repo, count(*) // 2 AS pairs, count(DISTINCT account) AS accounts FROM p GROUP BY repo
