SELECT repo_name, root_name, commit_hash, author_ts, root_rank, is_release FROM roots
