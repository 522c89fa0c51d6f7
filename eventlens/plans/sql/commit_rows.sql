SELECT id AS event_id, repo, CAST(i AS INTEGER) AS position,
       payload.commits[i].author AS author, payload.commits[i]."distinct" AS "distinct",
       payload.commits[i].message AS message, payload.commits[i].sha AS sha, payload.commits[i].url AS url
FROM repo_events, range(1, coalesce(len(payload.commits), 0) + 1) AS r(i)
