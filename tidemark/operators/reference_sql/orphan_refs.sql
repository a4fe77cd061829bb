SELECT repo_name, ref_name, commit_hash,
       CASE WHEN is_branch THEN 'branch' WHEN is_release THEN 'release' ELSE 'tag' END AS kind
FROM ref_rows r
WHERE (is_branch OR is_tag)
  AND NOT EXISTS (SELECT 1 FROM commit_log l WHERE l.repo_name = r.repo_name AND l.commit_hash = r.commit_hash)
