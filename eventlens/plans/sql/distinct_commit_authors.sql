SELECT DISTINCT c.author AS author FROM (SELECT unnest(payload.commits) AS c FROM repo_events)
