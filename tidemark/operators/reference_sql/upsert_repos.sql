SELECT repo_name FROM stored_snapshots UNION SELECT repo_name FROM stored_releases UNION SELECT repo_name FROM repo_registry
