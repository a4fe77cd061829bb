SELECT r.repo_name, r.root_name, r.root_rank, r.is_release, count(a.commit_hash) AS commit_count
FROM roots r LEFT JOIN attribution a ON a.repo_name = r.repo_name AND a.root_name = r.root_name
GROUP BY 1, 2, 3, 4
