SELECT DISTINCT type FROM repo_events
