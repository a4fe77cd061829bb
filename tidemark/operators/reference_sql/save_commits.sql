, latest_snapshot AS (
    SELECT repo_name, snapshot_id FROM stored_snapshots
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY snapshot_timestamp DESC, snapshot_id DESC) = 1
),
earlier_candidates AS (
    SELECT repo_name, release_name AS root_name, commit_hash, true AS is_release FROM stored_releases
    UNION
    SELECT b.repo_name, b.branch_name, b.commit_hash, false FROM stored_branches b
    JOIN latest_snapshot s ON s.repo_name = b.repo_name AND s.snapshot_id = b.snapshot_id
),
earlier_roots AS (
    SELECT r.repo_name, r.root_name, r.commit_hash, c.author_ts, r.is_release,
           row_number() OVER (PARTITION BY r.repo_name ORDER BY r.is_release DESC, c.author_ts, r.root_name) AS root_rank
    FROM earlier_candidates r JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
    WHERE c.author_ts IS NOT NULL
),
earlier_reach AS (
    SELECT repo_name, commit_hash, root_rank FROM earlier_roots
    UNION
    SELECT e.repo_name, e.parent, r.root_rank FROM earlier_reach r JOIN edges e ON e.repo_name = r.repo_name AND e.child = r.commit_hash
),
earlier AS (
    SELECT w.repo_name, w.commit_hash,
           date_trunc('minute', c.author_ts + INTERVAL 30 SECOND) AS commit_timestamp,
           CASE WHEN r.is_release THEN date_trunc('minute', r.author_ts + INTERVAL 30 SECOND) END AS release_timestamp,
           r.root_name
    FROM (SELECT repo_name, commit_hash, min(root_rank) AS root_rank FROM earlier_reach GROUP BY 1, 2) w
    JOIN commits c ON c.repo_name = w.repo_name AND c.commit_hash = w.commit_hash
    JOIN earlier_roots r ON r.repo_name = w.repo_name AND r.root_rank = w.root_rank
)
SELECT repo_name, commit_hash, commit_timestamp, release_timestamp, root_name FROM attribution
UNION ALL
SELECT repo_name, commit_hash, commit_timestamp, release_timestamp, root_name FROM earlier
WHERE repo_name NOT IN (SELECT repo_name FROM attribution)
