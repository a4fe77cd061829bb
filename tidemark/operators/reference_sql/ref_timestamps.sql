SELECT r.repo_name, r.ref_name, r.commit_hash, c.author_ts
FROM ref_rows r LEFT JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
