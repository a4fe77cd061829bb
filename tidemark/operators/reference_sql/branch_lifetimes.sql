SELECT b.repo_name, b.branch_name, min(s.snapshot_timestamp) AS first_seen, max(s.snapshot_timestamp) AS last_seen,
       count(DISTINCT b.snapshot_id) AS snapshot_count, count(DISTINCT b.commit_hash) AS distinct_heads
FROM stored_branches b JOIN stored_snapshots s ON s.repo_name = b.repo_name AND s.snapshot_id = b.snapshot_id
GROUP BY 1, 2
