, head_reach AS (
    SELECT r.repo_name, r.object_id AS commit_hash FROM ref_rows r
    JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.object_id
    WHERE r.is_branch
    UNION
    SELECT e.repo_name, e.parent FROM head_reach h JOIN edges e ON e.repo_name = h.repo_name AND e.child = h.commit_hash
)
SELECT repo_name, commit_hash FROM head_reach
