, range_reach AS (
    SELECT r.repo_name, CASE WHEN r.is_branch THEN r.object_id ELSE r.commit_hash END AS commit_hash,
           CASE WHEN r.is_branch THEN 1 ELSE 0 END AS label
    FROM ref_rows r
    JOIN commits c ON c.repo_name = r.repo_name
                  AND c.commit_hash = CASE WHEN r.is_branch THEN r.object_id ELSE r.commit_hash END
    WHERE r.is_branch OR r.is_release
    UNION
    SELECT e.repo_name, e.parent, h.label FROM range_reach h JOIN edges e ON e.repo_name = h.repo_name AND e.child = h.commit_hash
)
SELECT repo_name, commit_hash FROM range_reach GROUP BY 1, 2 HAVING min(label) = 1
