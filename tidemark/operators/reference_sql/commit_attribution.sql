SELECT repo_name, commit_hash, commit_timestamp, release_timestamp, root_name FROM attribution
