, mains AS (
    SELECT repo_name, ref_name AS main_name, object_id AS main_commit FROM refs
    WHERE ref_name IN ('refs/heads/main', 'refs/heads/master')
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY ref_name = 'refs/heads/main' DESC) = 1
),
walkers AS (
    SELECT r.repo_name, r.ref_name AS walker, r.object_id AS commit_hash FROM ref_rows r
    WHERE r.is_branch AND r.repo_name IN (SELECT repo_name FROM mains)
),
walk AS (
    SELECT w.repo_name, w.walker, w.commit_hash FROM walkers w
    JOIN commits c ON c.repo_name = w.repo_name AND c.commit_hash = w.commit_hash
    UNION
    SELECT e.repo_name, w.walker, e.parent FROM walk w JOIN edges e ON e.repo_name = w.repo_name AND e.child = w.commit_hash
)
SELECT b.repo_name, b.walker AS branch_name,
       (SELECT count(*) FROM walk x WHERE x.repo_name = b.repo_name AND x.walker = b.walker
          AND NOT EXISTS (SELECT 1 FROM walk y WHERE y.repo_name = m.repo_name AND y.walker = m.main_name AND y.commit_hash = x.commit_hash)) AS ahead,
       (SELECT count(*) FROM walk y WHERE y.repo_name = m.repo_name AND y.walker = m.main_name
          AND NOT EXISTS (SELECT 1 FROM walk x WHERE x.repo_name = b.repo_name AND x.walker = b.walker AND x.commit_hash = y.commit_hash)) AS behind
FROM walkers b JOIN mains m ON m.repo_name = b.repo_name
WHERE b.walker <> m.main_name
