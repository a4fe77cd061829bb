SELECT r.repo_name, CASE WHEN r.is_branch THEN 'branch' ELSE 'tag' END AS kind, r.ref_name, r.commit_hash, c.author_ts,
       row_number() OVER (PARTITION BY r.repo_name, r.is_branch ORDER BY c.author_ts IS NULL, c.author_ts, r.ref_name) AS position
FROM ref_rows r LEFT JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
WHERE r.is_branch OR r.is_tag
