SELECT b.repo_name, b.snapshot_id, b.branch_name, b.commit_hash, a.commit_timestamp, a.release_timestamp, a.root_name
FROM (SELECT DISTINCT repo_name, snapshot_id, branch_name, commit_hash FROM stored_branches) b
JOIN attribution a ON a.repo_name = b.repo_name AND a.commit_hash = b.commit_hash
