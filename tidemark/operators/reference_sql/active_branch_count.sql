, new_snapshots AS (
    SELECT repo_name, coalesce((SELECT max(snapshot_id) FROM stored_snapshots), 0) + row_number() OVER (ORDER BY repo_name) AS snapshot_id
    FROM exported
),
all_snapshots AS (
    SELECT repo_name, snapshot_id FROM stored_snapshots UNION ALL SELECT repo_name, snapshot_id FROM new_snapshots
),
all_branches AS (
    SELECT repo_name, snapshot_id, branch_name, commit_hash FROM stored_branches
    UNION ALL
    SELECT r.repo_name, s.snapshot_id, r.ref_name, r.object_id FROM ref_rows r JOIN new_snapshots s ON s.repo_name = r.repo_name WHERE r.is_branch
),
state_commits AS (
    SELECT * FROM attribution WHERE repo_name IN (SELECT repo_name FROM exported)
),
branch_status AS (
    SELECT s.repo_name, s.snapshot_id,
           (SELECT count(*) FROM (SELECT DISTINCT repo_name, snapshot_id, branch_name, commit_hash FROM all_branches) b
              JOIN state_commits c ON c.repo_name = b.repo_name AND c.commit_hash = b.commit_hash
              WHERE b.repo_name = s.repo_name AND b.snapshot_id = s.snapshot_id AND c.release_timestamp IS NOT NULL) AS active_branch_count,
           (SELECT count(*) FROM (SELECT DISTINCT repo_name, snapshot_id, branch_name, commit_hash FROM all_branches) b
              JOIN state_commits c ON c.repo_name = b.repo_name AND c.commit_hash = b.commit_hash
              WHERE b.repo_name = s.repo_name AND b.snapshot_id = s.snapshot_id AND c.release_timestamp IS NULL) AS inactive_branch_count
    FROM all_snapshots s
),
all_repos AS (
    SELECT repo_name FROM stored_snapshots UNION SELECT repo_name FROM stored_branches
    UNION SELECT repo_name FROM stored_releases UNION SELECT repo_name FROM exported
)
SELECT repo_name, snapshot_id, CAST(active_branch_count AS BIGINT) AS active_branch_count FROM branch_status
