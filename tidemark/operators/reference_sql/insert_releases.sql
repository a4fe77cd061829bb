SELECT s.repo_name, s.release_name, s.release_timestamp, s.commit_hash, s.object_id FROM stored_releases s
UNION ALL
SELECT r.repo_name, r.ref_name, date_trunc('minute', c.author_ts + INTERVAL 30 SECOND), r.commit_hash, r.object_id
FROM ref_rows r JOIN commits c ON c.repo_name = r.repo_name AND c.commit_hash = r.commit_hash
WHERE r.is_release AND c.author_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_releases s WHERE s.repo_name = r.repo_name AND s.release_name = r.ref_name)
