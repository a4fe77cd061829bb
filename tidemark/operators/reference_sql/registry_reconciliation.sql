, names AS (SELECT repo_name FROM repo_registry UNION SELECT repo_name FROM commit_log UNION SELECT repo_name FROM refs)
SELECT n.repo_name,
       EXISTS (SELECT 1 FROM repo_registry g WHERE g.repo_name = n.repo_name) AS registered,
       (SELECT count(*) FROM repo_registry g WHERE g.repo_name = n.repo_name) AS registrations,
       EXISTS (SELECT 1 FROM commit_log l WHERE l.repo_name = n.repo_name) AS has_commits,
       EXISTS (SELECT 1 FROM refs r WHERE r.repo_name = n.repo_name) AS has_refs
FROM names n
