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
, fresh_releases AS (
    SELECT r.repo_name, r.ref_name AS release_name FROM ref_rows r
    JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE r.is_release AND c.author_ts IS NOT NULL AND r.repo_name IN (SELECT repo_name FROM exported)
),
counts AS (
    SELECT 'repos' AS table_name, (SELECT count(*) FROM all_repos) AS rows
    UNION ALL SELECT 'snapshots', (SELECT count(*) FROM all_snapshots)
    UNION ALL SELECT 'branches', (SELECT count(*) FROM all_branches)
    UNION ALL SELECT 'releases', (SELECT count(*) FROM fresh_releases) + (SELECT count(*) FROM stored_releases s
         WHERE NOT EXISTS (SELECT 1 FROM fresh_releases f WHERE f.repo_name = s.repo_name AND f.release_name = s.release_name))
    UNION ALL SELECT 'commits', (SELECT count(*) FROM state_commits)
    UNION ALL SELECT 'commits_parent_child', (SELECT count(*) FROM links l JOIN state_commits a ON a.repo_name = l.repo_name AND a.commit_hash = l.child WHERE l.parent IS NOT NULL)
    UNION ALL SELECT 'failed_repos', (SELECT count(*) FROM failed)
)
SELECT table_name, CAST(rows AS BIGINT) AS rows FROM counts
