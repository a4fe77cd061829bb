, snaps AS (
    SELECT repo_name,
           coalesce((SELECT max(snapshot_id) FROM stored_snapshots), 0) + row_number() OVER (ORDER BY repo_name) AS snapshot_id
    FROM (SELECT DISTINCT repo_name FROM refs)
)
SELECT r.repo_name, CAST(s.snapshot_id AS BIGINT) AS snapshot_id, r.ref_name AS branch_name, r.object_id AS commit_hash
FROM ref_rows r JOIN snaps s ON s.repo_name = r.repo_name WHERE r.is_branch
