, rel AS (
    SELECT repo_name, root_name, commit_hash, root_rank FROM roots WHERE is_release
),
walk AS (
    SELECT repo_name, root_name, commit_hash FROM rel
    UNION
    SELECT e.repo_name, w.root_name, e.parent FROM walk w JOIN edges e ON e.repo_name = w.repo_name AND e.child = w.commit_hash
)
SELECT a.repo_name, a.root_name AS release_name, b.root_name AS previous_release,
       (SELECT count(*) FROM walk x WHERE x.repo_name = a.repo_name AND x.root_name = a.root_name
          AND NOT EXISTS (SELECT 1 FROM walk y WHERE y.repo_name = a.repo_name AND y.root_name = b.root_name AND y.commit_hash = x.commit_hash)) AS commit_count
FROM rel a LEFT JOIN rel b ON b.repo_name = a.repo_name AND b.root_rank = a.root_rank - 1
