SELECT unnest(payload) FROM repo_events
