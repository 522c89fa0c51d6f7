SELECT actor.id AS actor_id, list_sort(list(DISTINCT actor.login)) AS logins
FROM repo_events WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT actor.login) > 1
