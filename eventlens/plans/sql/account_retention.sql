WITH d AS (
  SELECT DISTINCT actor.id AS account, CAST(created_at AS DATE) AS day FROM repo_events WHERE actor.id IS NOT NULL AND created_at IS NOT NULL
), f AS (
  SELECT account, min(day) AS cohort FROM d GROUP BY account
), s AS (
  SELECT cohort, count(*) AS cohort_accounts FROM f GROUP BY cohort
)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days_after, any_value(cohort_accounts) AS cohort_accounts, count(*) AS active_accounts,
       count(*) / any_value(cohort_accounts) AS retention
FROM d JOIN f USING (account) JOIN s USING (cohort) GROUP BY cohort, days_after
