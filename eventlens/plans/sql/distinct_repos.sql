SELECT DISTINCT repo FROM repo_events
