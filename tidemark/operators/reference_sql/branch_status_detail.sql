SELECT r.repo_name, r.ref_name AS branch_name, r.object_id AS commit_hash, a.root_name, a.release_timestamp
FROM ref_rows r LEFT JOIN attribution a ON a.repo_name = r.repo_name AND a.commit_hash = r.object_id
WHERE r.is_branch
