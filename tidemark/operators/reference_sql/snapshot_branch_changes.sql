, snaps AS (
    SELECT DISTINCT repo_name, snapshot_id, snapshot_timestamp FROM stored_snapshots
),
ordered AS (
    SELECT repo_name, snapshot_id,
           lag(snapshot_id) OVER (PARTITION BY repo_name ORDER BY snapshot_timestamp, snapshot_id) AS previous_snapshot_id
    FROM snaps
),
heads AS (
    SELECT repo_name, snapshot_id, branch_name, count(DISTINCT commit_hash) AS n, min(commit_hash) AS head
    FROM stored_branches GROUP BY 1, 2, 3
)
SELECT o.repo_name, o.snapshot_id, o.previous_snapshot_id,
       (SELECT count(*) FROM heads c WHERE c.repo_name = o.repo_name AND c.snapshot_id = o.snapshot_id
          AND NOT EXISTS (SELECT 1 FROM heads p WHERE p.repo_name = o.repo_name AND p.snapshot_id = o.previous_snapshot_id AND p.branch_name = c.branch_name)) AS added,
       (SELECT count(*) FROM heads p WHERE p.repo_name = o.repo_name AND p.snapshot_id = o.previous_snapshot_id
          AND NOT EXISTS (SELECT 1 FROM heads c WHERE c.repo_name = o.repo_name AND c.snapshot_id = o.snapshot_id AND c.branch_name = p.branch_name)) AS removed,
       (SELECT count(*) FROM heads c JOIN heads p ON p.repo_name = c.repo_name AND p.branch_name = c.branch_name
          WHERE c.repo_name = o.repo_name AND c.snapshot_id = o.snapshot_id AND p.snapshot_id = o.previous_snapshot_id
            AND NOT (c.n = 1 AND p.n = 1 AND c.head = p.head)) AS moved,
       (SELECT count(*) FROM heads c JOIN heads p ON p.repo_name = c.repo_name AND p.branch_name = c.branch_name
          WHERE c.repo_name = o.repo_name AND c.snapshot_id = o.snapshot_id AND p.snapshot_id = o.previous_snapshot_id
            AND c.n = 1 AND p.n = 1 AND c.head = p.head) AS unchanged
FROM ordered o
