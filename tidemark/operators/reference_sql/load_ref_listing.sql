SELECT repo_name, ref_name,
       CASE WHEN is_branch THEN 'branch' WHEN is_release THEN 'release' WHEN is_tag THEN 'tag' ELSE 'other' END AS kind,
       commit_hash, peeled_id IS NOT NULL AS annotated,
       (is_branch OR is_release) AND length(ref_name) > 100 AS name_too_long,
       EXISTS (SELECT 1 FROM commit_log l WHERE l.repo_name = r.repo_name AND l.commit_hash = r.commit_hash) AS commit_in_log
FROM ref_rows r
