, snaps AS (
    SELECT repo_name,
           coalesce((SELECT max(snapshot_id) FROM stored_snapshots), 0) + row_number() OVER (ORDER BY repo_name) AS snapshot_id
    FROM (SELECT DISTINCT repo_name FROM refs)
)
SELECT repo_name, snapshot_id, branch_name, commit_hash FROM stored_branches
UNION ALL
SELECT r.repo_name, CAST(s.snapshot_id AS BIGINT), r.ref_name, r.object_id
FROM ref_rows r JOIN snaps s ON s.repo_name = r.repo_name WHERE r.is_branch
