SELECT r.repo_name, r.ref_name AS branch_name, c.author_ts AS head_ts,
       CAST(date_diff('day', CAST(c.author_ts AS DATE), DATE '2026-12-01') AS BIGINT) AS age_days,
       CASE WHEN a.commit_hash IS NULL THEN NULL ELSE a.release_timestamp IS NOT NULL END AS head_released
FROM ref_rows r
LEFT JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.object_id
LEFT JOIN attribution a ON a.repo_name = r.repo_name AND a.commit_hash = r.object_id
WHERE r.is_branch
