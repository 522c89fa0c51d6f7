SELECT DISTINCT actor FROM repo_events
